"""Readings, requests and sheets here are made up for the tests."""
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoflux.plans import lab, merge

T0 = dt.datetime(2025, 4, 10, 20, 3)


def test_late_heart_rate_is_merged_into_the_written_table(spark, tmp_path):
    before, after = merge.DEFAULT_CUTOFF - dt.timedelta(days=1), merge.DEFAULT_CUTOFF + dt.timedelta(days=1)
    name = "exports/Heart Rate/user0007_heart_rate_{}.csv".format
    lines = [(name("b"), 1, "2025-03-01T10:00:00Z", "60", before), (name("b"), 2, "2025-03-01T11:00:00Z", "61", before),
             (name("a"), 1, "2025-03-01T10:00:00Z", "65", after), (name("c"), 1, "2025-03-01T11:00:00Z", "66", after), (name("c"), 2, "2025-03-01T12:00:00Z", "67", after)]
    spark.createDataFrame(lines, "source_file string, row_no long, time_text string, bpm_text string, landed_at timestamp").write.parquet(f"{tmp_path}/hr_readings.parquet")
    found = merge.merge_late_heart_rate(spark, str(tmp_path)).select(F.hour("timestamp"), "heart_rate", "late", "replaced").collect()
    assert sorted(map(tuple, found)) == [(10, 65.0, True, True), (11, 61.0, False, False), (12, 67.0, True, False)]


def test_clean_sheet_is_written_with_its_features_and_a_report(spark, tmp_path):
    good, sparse = (40.0, 25.0, 37.0, -1.0, 80.0), (9999.0, None, 37.0, -1.0, 80.0)
    rows = [("s.csv", at, *values) for at, values in enumerate([good, good, sparse, (9999.0, *good[1:])])]
    loaded = spark.createDataFrame(rows, ["source_file", "row_index", *lab.LAB_COLUMNS])
    sheet = lab.write_clean_sheet(loaded, f"{tmp_path}/out")
    assert sorted(x.row_index for x in sheet.collect()) == [0, 3]
    assert spark.read.parquet(f"{tmp_path}/out/features").count() == 2
    report = {(x.state, x.column): tuple(x)[2:] for x in spark.read.parquet(f"{tmp_path}/out/report").collect()}
    assert report["before", lab.LAB_COLUMNS[1]] == (4, 3, 1, 1) and report["after", lab.LAB_COLUMNS[0]] == (2, 1, 1, 0)
