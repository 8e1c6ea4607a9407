import datetime as dt

import pytest

from thermoflux.operators import evaluation as ev
from thermoflux.plans.model import recency_weight
from thermoflux.plans.study import grade_confidence
from thermoflux.spec import FEATURES


@pytest.fixture(scope="module")
def five(spark):
    rows = list(zip(["g"] * 5, [36.0, 36.5, 37.0, 37.5, 38.0], [36.0625, 36.375, 37.25, 37.0, 39.0]))
    return spark.createDataFrame(rows, "grp string, y double, p double")


def test_regression_metrics(five):
    r = {x["group"]: x for x in ev.regression_metrics(five, "grp").collect()}["all"]
    assert (r["mae"], r["rmse"], r["r2"], r["mape"], r["explained_variance"]) == pytest.approx(
        (0.3875, 0.516146, 0.4671875, 1.031333, 0.505), abs=1e-6)


def test_error_distribution_and_clinical(five):
    d = ev.error_distribution(five).first()
    assert (d["error_mean"], d["error_std"]) == pytest.approx((0.1375, 0.497494), abs=1e-6)
    assert [d[n] for n in ev.PCT_NAMES] == pytest.approx([0.0875, 0.125, 0.25, 0.5, 0.8, 0.9, 0.98])
    c = ev.clinical_accuracy(five).first()
    assert [c[ev._tol_name(t)] for t in ev.CLINICAL_TOLERANCES] == pytest.approx([20, 40, 60, 80])


def test_band_edges(spark):
    df = spark.createDataFrame([(y, y) for y in (35.0, 36.0, 36.01, 42.0, 42.1)], "y double, p double")
    got = {r["band"]: r["n"] for r in ev.error_by_band(spark, df).collect()}
    assert got == {"<36": 1, "36-36.5": 1, "36.5-37": 0, "37-37.5": 0, "37.5-38": 0, ">38": 1}


def test_histogram_covers_every_row(spark, five):
    h = ev.residual_histogram(spark, five).collect()
    assert len(h) == 50 and sum(r["n"] for r in h) == 5 and h[-1]["n"] == 1


def test_recency_weights(spark):
    t = dt.datetime(2025, 1, 1)
    even = spark.createDataFrame([(t + dt.timedelta(hours=i),) for i in range(3)], "timestamp timestamp")
    assert [r["weight"] for r in recency_weight(even).orderBy("timestamp").collect()] == [1.0, 1.5, 2.0]
    same = spark.createDataFrame([(t,)] * 3, "timestamp timestamp")
    assert [r["weight"] for r in recency_weight(same).collect()] == [1.0, 1.0, 1.0]


def test_confidence_examples(spark):
    full = {c: 1.0 for c in FEATURES}
    sparse = {c: (1.0 if i < 18 else 0.0) for i, c in enumerate(FEATURES)}
    df = spark.createDataFrame([dict(full, n=30), dict(sparse, n=30)])
    got = [(round(r["score"], 2), r["grade"]) for r in grade_confidence(df, df["n"]).collect()]
    assert got == [(0.82, "high"), (0.56, "medium")]


def test_written_report_and_comparison(spark, tmp_path):
    from thermoflux.sinks.report import read_report, write_evaluation_report
    rows = [(37.0, 37.1, 37.0), (36.5, 36.9, 36.6), (38.2, 37.9, 38.1), (36.0, 36.4, 36.1)]
    scores = spark.createDataFrame(rows, "y double, p double, q double")
    out = str(tmp_path / "report")
    metrics = {r["metric"]: r["value"] for r in
               write_evaluation_report(spark, scores, out, {"model": "test"}, second="q").collect()}
    assert metrics["n"] == 4.0
    assert abs(metrics["mae"] - (0.1 + 0.4 + 0.3 + 0.4) / 4) < 1e-9
    rep = read_report(spark, out)
    assert rep["metadata"] == {"model": "test"}
    assert rep["error_bands"].count() == 6
    comp = {r["metric"]: r for r in rep["comparison"].collect()}
    assert abs(comp["mae"]["tuned"] - (0.0 + 0.1 + 0.1 + 0.1) / 4) < 1e-9
