"""File names, readings and subjects here are made up for the tests."""
import datetime as dt
import json

from thermoflux.plans import exports
from thermoflux.streaming import exports as live_exports

LANDED = dt.datetime(2025, 3, 2)
SHAPE = "file_path string, landed_at timestamp, content binary"


def at(hour, minute=0):
    return dt.datetime(2025, 3, 1, hour, minute)


def raw_files():
    hr, env = "up/Heart Rate", "up/Environmental Sensor"
    rows = json.dumps([{"time": "2025-03-01T12:00:00Z", "BPM ": 71}, {"BPM ": "72", "time": "2025-03-01T12:01:00Z", "note": None}, {"time": "N/A", "BPM ": 1}])
    return [
        (f"{hr}/007_heart.csv", b"Timestamp,BPM\r\n2025-03-01T10:00:00Z,60\r\n\r\n2025-03-01T10:01:00Z,61\r\n"),
        (f"{hr}/007_heart (1).csv", b"Timestamp,BPM\n2025-03-01T10:00:00Z,60\n"),
        (f"{hr}/7_heart.CSV", b"Timestamp\tBPM\n2025-03-01T10:00:00Z\t70\n"),
        (f"{hr}/7_more.json", rows.replace("71", "NaN").encode()),
        (f"{hr}/8_surplus.csv", b'note,time,bpm\n"a, b",2025-03-01T10:00:00Z,80\nx,2025-03-01T10:01:00Z,81,resync,\ny,2025-03-01T10:02:00Z\n'),
        (f"{hr}/9_latin.csv", "time,bpm,Gerät\n2025-03-01T10:00:00Z,90,Meßband\n".encode("latin-1")),
        (f"{env}/9_room.csv", "﻿time,Room Temperature\n2025-03-01 04:00:00,68\n".encode()),
        (f"{hr}/bad_latin_tabs.csv", "time\tbpm\tGerät\n".encode("latin-1")),
        (f"{hr}/bad_empty.csv", b""),
        (f"{hr}/bad_cut.json", rows[:-4].encode()),
        (f"{hr}/bad_nested.json", b'[{"time": "2025-03-01T10:00:00Z", "bpm": {"value": 60}}]'),
        (f"{hr}/bad_object.json", b'{"time": "2025-03-01T10:00:00Z", "bpm": 60}'),
        (f"{hr}/lacking.csv", b"time,reading\n2025-03-01T10:00:00Z,60\n"),
        (f"{hr}/lacking.json", b"[]"),
        (f"{hr}/only_head.csv", b"time,bpm\n"),
        ("up/Other/notes.csv", b"time,bpm\n2025-03-01T10:00:00Z,60\n"),
        (f"{hr}/notes.txt", b"time,bpm\n"),
    ]


READINGS = [("007", "heart_rate", at(10), 60.0), ("007", "heart_rate", at(10, 1), 61.0), ("7", "heart_rate", at(10), 70.0), ("7", "heart_rate", at(12, 1), 72.0),
            ("8", "heart_rate", at(10), 80.0), ("9", "ambient_temp", at(10), 20.0), ("9", "heart_rate", at(10), 90.0)]
ASIDE = {"bad_latin_tabs.csv": "unreadable", "bad_empty.csv": "unreadable", "bad_cut.json": "unreadable", "bad_nested.json": "unreadable",
         "bad_object.json": "unreadable", "lacking.csv": "missing_columns", "lacking.json": "missing_columns"}


def frame(spark, files):
    return spark.createDataFrame([(name, LANDED, content) for name, content in files], SHAPE)


def told(aside):
    return {x.file_path.split("/")[-1]: x.reason for x in aside.collect()}


def test_raw_files_become_readings_or_are_set_aside(spark, tmp_path):
    readings, aside = exports.ingest_files(frame(spark, raw_files() + raw_files()[:4]), str(tmp_path))
    assert sorted(map(tuple, readings.collect())) == READINGS
    assert aside.count() == len(ASIDE) and told(aside) == ASIDE
    assert aside.where("missing = array('heart_rate')").count() == 1


def test_files_that_land_in_parts_give_the_same_result(spark, tmp_path):
    root = str(tmp_path)
    for part in (raw_files()[::2], raw_files()[1::2], raw_files()[:9]):
        frame(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        live_exports.run_export_ingest(spark, f"{root}/landing", f"{root}/tables", f"{root}/checkpoint", files_per_batch=1)
    assert sorted(map(tuple, live_exports.current_readings(spark, f"{root}/tables").collect())) == READINGS
    assert told(live_exports.files_set_aside(spark, f"{root}/tables")) == ASIDE
