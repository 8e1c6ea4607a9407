import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermoflux.operators.features import time_dialect
from thermoflux.plans import lab

T0 = dt.datetime(2025, 4, 10, 10, 0)


def _ramp_history(spark):
    rows = [("u", T0 + dt.timedelta(minutes=50), T0 + dt.timedelta(minutes=i), -2.0, 60.0 + i, 21.0, 50.0)
            for i in range(51)]
    return spark.createDataFrame(rows, "user_id string, anchor_ts timestamp, reading_ts timestamp, "
                                       "skin_temperature double, heart_rate double, ambient_temp double, humidity double")


def test_time_dialect_ramp(spark):
    r = time_dialect(_ramp_history(spark), ["user_id", "anchor_ts"], "anchor_ts", "reading_ts").first()
    assert r["bpm"] == 110
    assert r["bpm_mean_5min"] == pytest.approx(107.5)
    assert r["bpm_std_5min"] == pytest.approx(1.707825, abs=1e-6)
    assert r["bpm_mean_20min"] == pytest.approx(100)
    assert r["bpm_std_35min"] == pytest.approx(10.388295, abs=1e-6)
    assert (r["bpm_mean_5min_lag10m"], r["bpm_median_5min_lag10m"]) == pytest.approx((97.2, 99))
    assert r["bpm_std_5min_lag10m"] == pytest.approx(11.872658, abs=1e-6)
    assert (r["bpm_mean_20min_lag10m"], r["bpm_median_20min_lag10m"]) == pytest.approx((92.5, 94))
    assert r["bpm_diff_1"] == 1 and r["bpm_slope_5m"] == pytest.approx(1)
    assert r["temp_std_5min"] == 0 and r["temp_slope_5m"] == 0 and r["temp_diff_1"] == 0


def test_time_dialect_never_reads_after_the_anchor(spark):
    hist = _ramp_history(spark)
    base = time_dialect(hist, ["user_id", "anchor_ts"], "anchor_ts", "reading_ts").first().asDict()
    assert base["bpm_median_35min_lag10m"] != 119


def _lab_ramp(spark):
    rows = [("f", i, i, 50.0, 21.0, 37.0, -2.0, 60.0 + i, 1, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i))
            for i in range(100)]
    return spark.createDataFrame(rows, "source_file string, row_index long, position long, humidity double, "
                                       "ambient_temp double, cbt_celsius double, skin_temperature double, "
                                       "heart_rate double, segment long, timestamp timestamp")


def test_rows_dialect_ramp(spark):
    r = lab.rows_dialect(_lab_ramp(spark)).where(F.col("row_index") == 50).first()
    assert r["bpm"] == 110
    assert (r["bpm_mean_5min"], r["bpm_std_5min"]) == pytest.approx((108, 1.414214), abs=1e-6)
    assert (r["bpm_mean_20min"], r["bpm_std_20min"]) == pytest.approx((100.5, 5.766281), abs=1e-6)
    assert (r["bpm_mean_35min_lag10m"], r["bpm_std_35min_lag10m"]) == pytest.approx((85, 14.142136), abs=1e-6)
    assert r["bpm_diff_1"] == 1 and r["bpm_slope_5m"] == pytest.approx(1)


def test_rows_dialect_warmup(spark):
    rows = lab.rows_dialect(_lab_ramp(spark)).select("row_index").collect()
    assert min(r[0] for r in rows) == 35 and len(rows) == 65


def test_shifted_dialect_ramp(spark):
    sheet = _lab_ramp(spark).select("source_file", "row_index", "humidity", "ambient_temp", "cbt_celsius",
                                    "skin_temperature", "heart_rate")
    r = lab.shifted_dialect(sheet).where(F.col("row_index") == 50).first()
    assert (r["bpm_mean_5min"], r["bpm_std_5min"]) == pytest.approx((108, 1.581139), abs=1e-6)
    assert (r["bpm_mean_35min"], r["bpm_std_35min"]) == pytest.approx((93, 10.246951), abs=1e-6)
    assert (r["bpm_mean_5min_lag10m"], r["bpm_std_5min_lag10m"]) == pytest.approx((98, 1.581139), abs=1e-6)
    assert r["bpm_mean_35min_lag10m"] == pytest.approx(83)
    assert r["bpm_diff_1"] == 1 and r["bpm_slope_5m"] == pytest.approx(1)
