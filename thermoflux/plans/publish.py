"""Publication of the lab and study training sets as one version."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.plans import alignment, lab
from thermoflux.plans.model import LABEL, keyed_lab_samples, keyed_study_samples
from thermoflux.plans.study import StudyInputs
from thermoflux.session import shared_dir, written
from thermoflux.sinks import training_sets
from thermoflux.spec import DEFAULT_SPEC, FEATURES, SEARCH_TOLERANCE_MINUTES, SEARCH_WINDOW_MINUTES


def set_statistics(sets: dict[str, DataFrame]) -> DataFrame:
    """Size and label statistics of each set that has samples."""
    out = None
    for name, rows in sets.items():
        part = rows.agg(F.lit(name).alias("dataset"), F.count("*").alias("n_samples"), F.lit(len(FEATURES)).alias("n_features"), F.avg(LABEL).alias("cbt_mean"),
                        F.stddev_samp(LABEL).alias("cbt_std"), F.min(LABEL).alias("cbt_min"), F.max(LABEL).alias("cbt_max")).where("n_samples > 0")
        out = part if out is None else out.unionByName(part)
    return out


def publish_sets(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Publish both training sets of a study folder under ``root``; returns the statistics of what was published.

    Samples keep their keys, times and labels, lab samples also sheet, row and segment. A set without samples is not published.
    """
    aligned = written(alignment.align_labels(StudyInputs(spark, data_dir)), "aligned-labels")
    sets = {"lab": written(keyed_lab_samples(lab.prepare_lab_training_set(spark, data_dir)), "lab-samples"),
            "study": written(keyed_study_samples(alignment.aligned_samples(aligned)), "study-samples")}
    found = written(set_statistics(sets), "set-statistics")
    statistics = {row.dataset: row.asDict() for row in found.collect()}
    skipped = {row.skip_reason: row["count"] for row in aligned.where("skip_reason is not null").groupBy("skip_reason").count().collect()}
    windows = {key: value for key, value in asdict(DEFAULT_SPEC).items() if key != "signals"}
    search = {"window_minutes": SEARCH_WINDOW_MINUTES, "tolerance_minutes": SEARCH_TOLERANCE_MINUTES}
    if statistics:
        training_sets.publish({name: rows for name, rows in sets.items() if name in statistics}, root,
                              {"features": FEATURES, "label": LABEL, "windows": windows, "search": search, "labels": statistics, "study_labels_skipped": skipped})
    return found


def publish_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lab and study training sets in the shared directory and report on each."""
    return publish_sets(spark, data_dir, f"{shared_dir(spark)}/thermoflux-training-sets")
