from pyspark.sql import functions as F

from thermoflux.functions import subjects
from thermoflux.plans import ingest
from thermoflux.plans.sql import load
from tests.helpers import assert_frames_close, duck


def test_subject_keys(spark):
    rows = [("exports/Heart Rate/User1003_x.csv",), ("exports/Heart Rate/user1003_x (1).csv",),
            ("exports/CBT/user0001_cbt_20250101.csv",), ("exports/CBT/subj12_cbt_20250101.csv",),
            ("lab/Chamber.csv",), ("a/b/plain",)]
    got = [r[0] for r in spark.createDataFrame(rows, "p string").select(subjects.subject_id(F.col("p"))).collect()]
    assert got == ["user1003", "user1003", "user0001", "subj12", "chamber", "plain"]


def test_heart_rate_matches_reference_sql(spark, mid_dir):
    got = ingest.ingest_heart_rate(spark, mid_dir).toPandas()
    want = duck(mid_dir).execute(load("clean_heart_rate")).df()
    assert_frames_close(got, want, ["user_id", "timestamp"])


def test_subjects_and_routes_match_reference_sql(spark, small_dir):
    assert_frames_close(ingest.subject_from_filename(spark, small_dir).toPandas(),
                        duck(small_dir).execute(load("subject_keys")).df(), ["source_file"])
    assert_frames_close(ingest.route_export_files(spark, small_dir).toPandas(),
                        duck(small_dir).execute(load("export_routes")).df(), ["source_file"])


def test_cbt_label_example(spark):
    # Made-up label sheet line for the test.
    raw = spark.createDataFrame([("exports/CBT/user1_cbt.csv", 1, "4/5/2025", "8:59 PM", "98.5", None),
                                 ("exports/CBT/user1_cbt.csv", 2, "4/5/2025", "9:10 PM", "98,6", None),
                                 ("exports/CBT/user1_cbt.csv", 3, "4/5/2025", "9:20 PM", "110.0", None)],
                                "source_file string, row_no long, date_text string, time_text string, "
                                "cbt_text string, landed_at timestamp")
    rows = ingest.clean_cbt(raw).collect()
    assert len(rows) == 1
    assert rows[0]["timestamp"].isoformat() == "2025-04-06T01:59:00"
    assert abs(rows[0]["cbt_celsius"] - 36.9444444) < 1e-6


def test_environment_units_follow_subject_median(spark):
    # Made-up room-sensor lines: one subject in °F, one in °C, one with a median of exactly 50.
    rows = []
    for i, (u, t) in enumerate([("user1", "69.98"), ("user1", "70.5"), ("user2", "21.0"), ("user2", "22.0"),
                                ("user3", "50"), ("user3", "50")]):
        rows.append((f"exports/Environmental Sensor/{u}_room_env.csv", i, f"2025-04-07 16:5{i}:00", "0", t, "50.6", None))
    raw = spark.createDataFrame(rows, "source_file string, row_no long, time_text string, pm25_text string, "
                                      "temp_text string, humidity_text string, landed_at timestamp")
    out = {(r["user_id"], round(r["ambient_temp"], 4)) for r in ingest.clean_environment(raw).collect()}
    assert ("user1", 21.1) in out and ("user2", 21.0) in out and ("user3", 50.0) in out


def test_readings_are_parsed_once_and_dealt_before_they_are_sorted(spark, capsys):
    raw = spark.createDataFrame([("exports/Heart Rate/user1_a.csv", 1, "2025-04-05T08:00:00Z", "70", None)],
                                "source_file string, row_no long, time_text string, bpm_text string, landed_at timestamp")
    ingest.clean_heart_rate(raw).explain()
    after, before = capsys.readouterr().out.split("Exchange", 1)
    assert after.count("Sort [") == 1 and "Sort" not in before and "Exchange" not in before
    assert before.count("RLIKE(trim(time_text") == 1


def test_room_readings_are_parsed_once_for_units_and_values(spark, capsys):
    # Made-up room-sensor lines; the last has no file name and thus no subject.
    rows = [("exports/Environmental Sensor/user1_room.csv", 1, "2025-04-07 16:50:00", "0", "69.8", "50", None),
            (None, 1, "2025-04-07 16:51:00", "0", "69.8", "50", None)]
    raw = spark.createDataFrame(rows, "source_file string, row_no long, time_text string, pm25_text string, "
                                      "temp_text string, humidity_text string, landed_at timestamp")
    clean = ingest.clean_environment(raw)
    assert {(r["user_id"], round(r["ambient_temp"], 4)) for r in clean.collect()} == {("user1", 21.0), (None, 69.8)}
    clean.explain()
    assert "ReusedExchange" in capsys.readouterr().out
