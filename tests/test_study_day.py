"""One made-up day of one subject, and made-up device documents and requests, with results worked out by hand."""
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from thermoflux.plans import device, model, study
from thermoflux.spec import FEATURES

LANDED = dt.datetime(2025, 4, 11)
LABEL = dt.datetime(2025, 4, 10, 15, 59)
EARLY = dt.datetime(2025, 4, 10, 12, 0)


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    """An hour of readings from 15:00 UTC (10:00 Central), a label in its last minute and one before it."""
    root = str(tmp_path_factory.mktemp("day"))
    write = lambda name, columns, rows: spark.createDataFrame(
        [(f"exports/x/user0007_{name}_20250410.csv", i + 1, LANDED, *row) for i, row in enumerate(rows)],
        "source_file string, row_no long, landed_at timestamp, " + ", ".join(f"{c} string" for c in columns)).write.parquet(f"{root}/{name}.parquet")
    write("hr_readings", ["time_text", "bpm_text"], [(f"2025-04-10T15:{m:02}:00Z", str(60 + m)) for m in range(60)] + [("N/A", "70")])
    write("skin_readings", ["recorded_text", "temperature_text"], [(f"2025-04-10T10:{m:02}", "-1.5" if m else "") for m in range(60)])
    write("env_readings", ["time_text", "pm25_text", "temp_text", "humidity_text"], [(f"2025-04-10 10:{m:02}:00", "3", "68.0", "50") for m in range(60)])
    write("cbt_readings", ["date_text", "time_text", "cbt_text"], [("4/10/2025", "10:59 AM", "98.6"), ("4/10/2025", "7:00 AM", "97.7")])
    return root


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_gate_lists_shortfalls_in_order(spark, day):
    early, late = rows(study.sufficiency_gate(spark, day))
    assert early[1:] == (EARLY, 0, 0, 0, 0, False, ["heart_rate (0/30)", "skin_temperature (0/5)", "ambient_temp (0/5)", "humidity (0/5)"])
    assert late[1:] == (LABEL, 60, 59, 60, 60, True, [])


def test_look_back_holds_the_closed_hour(spark, day):
    (found,) = study.lookback_interval_join(spark, day).collect()
    assert (found.timestamp, found.n_wearable, found.n_env) == (LABEL, 60, 60)
    assert (found.first_wearable, found.last_env) == (dt.datetime(2025, 4, 10, 15), LABEL)


def test_match_quality(spark, day):
    assert [tuple(r)[1:] for r in study.asof_match_quality(spark, day).collect()] == [(60, 60, 59, 59, 0)]


DOCUMENTS = {
    "device_lake/u1/2025-04-10/heart_intraday.json": {"activities-heart": [{"dateTime": "2025-04-10"}], "activities-heart-intraday": {"dataset": [{"time": "10:00:00", "value": 61}, {"time": "10:01:00", "value": 62}]}},
    "device_lake/u1/2025-04-10/steps_intraday.json": {"activities-steps": [{"dateTime": "2025-04-10"}], "activities-steps-intraday": {"dataset": [{"time": "10:00:00", "value": 5}]}},
    "device_lake/u1/2025-04-10/heart_daily.json": {"activities-heart": [{"dateTime": "2025-04-10", "value": {"restingHeartRate": 58, "heartRateZones": [{"minutes": 3}, {"minutes": 4}]}}]},
    "device_lake/u1/2025-04-10/activities.json": {"summary": {"steps": 900, "caloriesOut": 2000, "distances": [{"distance": 1.5}], "veryActiveMinutes": 7}},
    "device_lake/u1/2025-04-11/activities.json": {"summary": {}},
    "device_lake/u1/2025-04-11/sleep.json": {"sleep": [{"startTime": "2025-04-10T23:00:00.000", "duration": 3600000, "levels": {"summary": {"deep": {"minutes": 9}}}}]},
    "device_lake/u2/2025-04-09/device_notes.json": [1, {"a": 1, "b": 2}],
    "api_landing/u1/2025-04-10/azm_intraday.json": {"activities-active-zone-minutes-intraday": {"dataset": [{"time": "08:00:00", "value": 2}]}},
    "api_landing/u1/2025-04-10/hrv_daily.json": {"hrv": [{"dateTime": "2025-04-10", "value": {"dailyRmssd": 30.5, "note": "x"}}]},
}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    files = [(p, json.dumps(d)) for p, d in DOCUMENTS.items()]
    files += files[:1] + [("device_lake/u2/2025-04-09/sleep.json", '{"sleep": [')]
    spark.createDataFrame(files, "file_path string, content string").write.parquet(f"{root}/device_files.parquet")
    return root


def test_device_documents_flatten(spark, lake):
    heart = rows(device.flatten_heart_intraday(spark, lake).select("time", F.hour("ts"), "value"))
    assert heart == [("10:00:00", 10, 61.0), ("10:01:00", 10, 62.0)]
    assert rows(device.flatten_activity_intraday(spark, lake).select("metric", "value")) == [("steps", 5.0)]
    assert rows(device.daily_heart_summary(spark, lake).drop("file_path")) == [("u1", "2025-04-10", 58, 2, 7)]
    assert rows(device.daily_activity_summary(spark, lake).drop("file_path")) == [("u1", "2025-04-10", 900, 2000, 1.5, 7, None)]
    (night,) = device.sleep_sessions(spark, lake).collect()
    assert (night.start_time, night.end_time, night.duration_ms, night.stage_minutes) == (dt.datetime(2025, 4, 10, 23), None, 3600000, {"deep": 9})
    assert rows(device.generic_device_records(spark, lake).select("record_no", "n_keys")) == [(0, None), (1, 2)]
    assert rows(device.latest_device_day(spark, lake)) == [("u1", "2025-04-11", 2, 2), ("u2", "2025-04-09", 1, 2)]


def test_device_lake_accounts_for_every_file_and_is_written(spark, lake, tmp_path):
    out = str(tmp_path / "lake")
    for _ in range(2):
        found = {r.file_path: r for r in device.ingest_device_lake(spark, lake, out).collect()}
    assert len(found) == 8 and sum(r.n_records for r in found.values()) == 8
    tables = {r.kind for r in found.values()}
    assert sum(spark.read.parquet(f"{out}/{kind}").count() for kind in tables) == 8
    assert [r.file_path for r in spark.read.parquet(f"{out}/rejects").collect()] == ["device_lake/u2/2025-04-09/sleep.json"]


def test_api_payloads_land_once_per_day(spark, lake, tmp_path):
    assert rows(device.api_intraday_payloads(spark, lake).select("metric", F.hour("datetime"), "value")) == [("azm", 8, 2.0)]
    assert rows(device.api_daily_payloads(spark, lake).select("metric", "value")) == [("hrv", {"dailyRmssd": 30.5})]
    out, date = str(tmp_path / "landed"), dt.date(2025, 4, 10)
    for _ in range(2):
        assert rows(device.land_daily_metrics(spark, lake, out)) == [("u1", "azm", date, 1), ("u1", "hrv", date, 1)]


def test_feature_contract():
    assert len(FEATURES) == len(set(FEATURES)) == 84
    assert FEATURES[:4] == ["temperature", "temp_mean_5min", "temp_median_5min", "temp_std_5min"]
    assert FEATURES[10] == "temp_mean_5min_lag10m" and FEATURES[19:22] == ["temp_diff_1", "temp_slope_5m", "bpm"]


def test_splits_and_folds_depend_on_the_key_alone(spark):
    keys = spark.range(4000).select(F.concat(F.lit("f:"), "id").alias("row_key"))
    found = model.with_split(keys).withColumn("fold", model.fold_of(F.col("row_key")))
    again = model.with_split(keys.repartition(7).orderBy(F.desc("row_key"))).withColumn("fold", model.fold_of(F.col("row_key")))
    assert rows(found) == rows(again)
    assert 0.17 < found.where("split = 'test'").count() / 4000 < 0.23
    assert {r.fold: 700 < r["count"] < 900 for r in found.groupBy("fold").count().collect()} == dict.fromkeys(range(1, 6), True)


def test_median_fill_uses_train_values(spark):
    train = spark.createDataFrame([(1.0, None), (2.0, None), (9.0, None), (None, None)], "a double, b double")
    fills = model.fill_values(spark, train, ["a", "b"])
    assert fills == {"a": 2.0, "b": 0.0} and rows(model.apply_fill(train, fills).where("a = 2")) == [(2.0, 0.0), (2.0, 0.0)]
