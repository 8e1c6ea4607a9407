"""Saved models and published training sets; small samples are made up for the tests."""
import random

import pytest

from thermoflux.plans import model, publish
from thermoflux.sinks import training_sets

NAMES = ["f1", "f2"]


def samples(spark, seed):
    draw = random.Random(seed)
    rows = [(f"k{i}", draw.random(), draw.random() if i % 5 else None, draw.random()) for i in range(80)]
    return spark.createDataFrame([(key, a, b, 36 + a + seed * noise / 10) for key, a, b, noise in rows], "row_key string, f1 double, f2 double, cbt_celsius double")


def test_the_same_rows_give_the_same_model_in_any_partitions(spark):
    settings = model.BoostSettings(rounds=3, depth=2)
    rows = model.apply_fill(samples(spark, 3), {"f2": 0.0})
    trees = [model.fit_boosted(rows.repartition(n), settings, features=NAMES).stages[-1].toDebugString.split("\n", 1)[1] for n in (1, 7)]
    assert trees[0] == trees[1]


def test_publications_stay_as_they_are(spark, tmp_path):
    root, rows = str(tmp_path), samples(spark, 1)
    first = training_sets.publish({"lab": rows, "007": rows.limit(3)}, root, {"note": 1})
    second = training_sets.publish({"lab": rows.where("f1 > 0.5")}, root, {"note": 2})
    rows.write.parquet(f"{root}/99991231T000000000000Z-unfinished/lab")
    keep = lambda sets: {name: sorted(map(str, x.collect())) for name, x in sets.items()}
    sets, metadata = training_sets.load(spark, root)
    assert metadata == {"note": 2} and keep(sets) == keep({"lab": rows.where("f1 > 0.5")})
    sets, metadata = training_sets.load(spark, root, first)
    assert metadata == {"note": 1} and keep(sets) == keep({"lab": rows, "007": rows.limit(3)})
    assert [x.version for x in training_sets.versions(spark, root).collect()] == [second, first]
    with pytest.raises(ValueError):
        training_sets.load(spark, root, "20200101T000000000000Z-none")
    with pytest.raises(Exception, match="(?i)exists"):
        training_sets.publish({"lab": rows}, root, {}, first)


def test_published_study_and_lab_samples_are_those_of_the_jobs(spark, small_dir, tmp_path):
    found = {x.dataset: x for x in publish.publish_sets(spark, small_dir, str(tmp_path)).collect()}
    sets, metadata = training_sets.load(spark, str(tmp_path))
    expected = model.cohort_union(model.lab_samples(spark, small_dir), model.study_samples(spark, small_dir))
    published = model.cohort_union(sets["lab"], sets["study"])
    assert published.exceptAll(expected).count() == expected.exceptAll(published).count() == 0
    assert {name: x.n_samples for name, x in found.items()} == {name: x.count() for name, x in sets.items()}
    assert {"timestamp", "segment", "row_index"} <= set(sets["lab"].columns) and len(metadata["features"]) == 84
