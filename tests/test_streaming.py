"""Readings, subjects and documents here are made up for the tests."""
import datetime as dt

from pyspark.sql import functions as F

from thermoflux.plans.merge import merge_into_table
from thermoflux.sources.device_json import wall_clock

DAY = dt.datetime(2025, 3, 1)
FILE = "exports/Heart Rate/user0007_heart_rate_20250301.csv"


def test_merging_one_subject_leaves_the_others_as_they_are_now(spark, tmp_path):
    path = str(tmp_path / "heart_rate")
    at = lambda user, value, row: (user, DAY, value, "f.csv", row, DAY)
    columns = "user_id string, timestamp timestamp, heart_rate double, source_file string, row_no long, landed_at timestamp"
    frame = lambda *rows: spark.createDataFrame(rows, columns)
    write = lambda df: df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("user_id").parquet(path)
    read = lambda: {x.user_id: x.heart_rate for x in spark.read.parquet(path).collect()}
    write(frame(at("a", 60.0, 5), at("b", 70.0, 5)))
    merge_into_table(spark, path, frame(at("a", 61.0, 1)), DAY)
    assert read() == {"a": 61.0, "b": 70.0}
    write(frame(at("a", 65.0, 5), at("b", 70.0, 5)))
    for _ in range(2):
        merge_into_table(spark, path, frame(at("b", 71.0, 1)), DAY)
        assert read() == {"a": 65.0, "b": 71.0}
    assert [x.name for x in tmp_path.iterdir()] == ["heart_rate"]


def test_device_times_need_a_date_and_keep_their_clock(spark):
    texts = ["T10:00:00", "10:00:00", "2025-03-01T10:00:00.000", "2025-03-01T10:00:00+02:00", "2025-03-01T10:00", "2025-13-01T10:00:00", "", None]
    found = [x[0] for x in spark.createDataFrame([(t,) for t in texts], "t string").select(wall_clock(F.col("t"))).collect()]
    ten = dt.datetime(2025, 3, 1, 10)
    assert found == [None, None, ten, ten, ten, None, None, None]
