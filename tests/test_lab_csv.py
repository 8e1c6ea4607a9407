"""The sheets written here are made up for the tests."""
import csv
import io
import math
import re

import pyarrow.parquet as pq

from thermoflux.plans import lab
from thermoflux.sources import lab_csv

HUMID, TEMP, CORE, SKIN, HR = lab_csv.HEADERS.values()
SHAPE = "file_path string, landed_at timestamp, content binary"


def sheet(header, *lines):
    return "\n".join([",".join(header), *lines]).encode()


def test_sheets_with_one_header_per_column_are_read(spark):
    full = [HR, HUMID.upper(), f" {TEMP} ", "core", "Deviation"]
    files = [
        ("raw/Chamber Study/a.csv", sheet(["", *full, "SkinTemp - arm"], "1,70,40,20.5,37.1,-0.2,33", "2, 71 ,NaN,x,9999,,33", "", "3,70,40,20.5,37.1,-0.2")),
        ("raw/CHAMBER/b.CSV", sheet(["Chest strap HR", HUMID, TEMP, CORE], "1,2,3,4")),
        ("raw/CHAMBER/c.csv", sheet([*full, "HR chest"], "1,2,3,4,5,6")),
        ("raw/CHAMBER/d.csv", sheet(full).replace(b",", b"\t")),
        ("raw/CHAMBER/e.csv", sheet(full)),
        ("raw/CHAMBER/f.json", b"[]"),
        ("raw/Other/chamber.csv", sheet(full, "1,2,3,4,5")),
    ]
    sheets = lab_csv.lab_sheets(spark.createDataFrame([(name, None, content) for name, content in files + files[:2]], SHAPE))
    assert sorted(map(tuple, lab_csv.sheet_rows(sheets).collect()), key=lambda x: x[1]) == [
        ("raw/Chamber Study/a.csv", 0, 40.0, 20.5, 37.1, -0.2, 70.0), ("raw/Chamber Study/a.csv", 1, None, None, 9999.0, None, 71.0),
        ("raw/Chamber Study/a.csv", 2, 40.0, 20.5, 37.1, -0.2, 70.0)]
    rejected = {x.file_path: [tuple(y) for y in x.at_fault] for x in lab_csv.rejected_sheets(sheets).collect()}
    assert rejected == {"raw/CHAMBER/b.CSV": [("skin_temperature", 0)], "raw/CHAMBER/c.csv": [("heart_rate", 2)]}


def test_landed_sheets_equal_a_plain_reading(spark, mid_dir):
    expected = {}
    for row in pq.read_table(f"{mid_dir}/raw_files.parquet").to_pylist():
        if "chamber" not in row["file_path"].rsplit("/", 1)[0].lower() or not row["file_path"].lower().endswith(".csv"):
            continue
        head, *lines = [x for x in csv.reader(io.StringIO(row["content"].decode())) if x]
        near = lambda a, b: a != "" and (a in b or b in a)
        taken = [next((k for k, full in enumerate(lab_csv.HEADERS.values()) if near(name.strip().lower(), full.lower())), None) for name in head]
        if all(taken.count(k) == 1 for k in range(5)) and all(len(x) <= len(head) for x in lines):
            for at, cells in enumerate(lines):
                texts = [cells[taken.index(k)].strip() if taken.index(k) < len(cells) else "" for k in range(5)]
                expected[row["file_path"], at] = tuple(float(x) if re.fullmatch(r"[+-]?[0-9.]+(e[+-]?\d+)?", x, re.I) else None for x in texts)
    found = {(x.file_path, x.row_index): tuple(x)[2:] for x in lab.load_lab_csv(spark, mid_dir).collect()}
    assert found == expected and len({name for name, _ in found}) > 1 and not any(math.isnan(v) for x in found.values() for v in x if v is not None)


def test_a_sheet_with_a_very_long_quoted_header_is_reported(spark):
    notes = [f'"note, {k}"' for k in range(4000)]
    files = [("raw/Chamber/a.csv", None, sheet([HUMID, TEMP, CORE, SKIN, HR, *notes], "40,20,37,0,70")), ("raw/Chamber/b.csv", None, sheet([HUMID, *notes], "40"))]
    sheets = lab_csv.lab_sheets(spark.createDataFrame(files, SHAPE))
    assert list(map(tuple, lab_csv.sheet_rows(sheets).collect())) == [("raw/Chamber/a.csv", 0, 40.0, 20.0, 37.0, 0.0, 70.0)]
    assert [x.file_path for x in lab_csv.rejected_sheets(sheets).collect()] == ["raw/Chamber/b.csv"]
