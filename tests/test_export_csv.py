"""Tolerant CSV scan and header resolution over small export files the test writes.

All file contents below are made up for the test: a few lines in the export layouts,
with odd encodings, separators, quoting and broken lines.
"""

from pyspark.sql import functions as F

from thermoflux.sources import export_csv as X


def _write(root, rel, data: bytes):
    path = root / rel
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def _exports(tmp_path):
    root = tmp_path / "landing"
    # UTF-8, commas, CRLF line ends, a blank line, quoted cells and empty cells.
    _write(root, "exports/Heart Rate/user7_heart_rate_20250401.csv",
           b'timestamp,beats per minute\r\n2025-04-01T00:00:01Z,67\r\n\r\n'
           b'"2025-04-01T00:00:02Z"," 68 "\r\n2025-04-01T00:00:03Z,\r\n2025-04-01T00:00:04Z,""\r\n'
           b'"2025,odd",70\r\n')
    # Latin-1 (the micro and cube signs are not UTF-8), commas.
    _write(root, "exports/Environmental Sensor/user7_room_env_20250401.csv",
           "Timestamp for sample frequency every 1 min min,PM2.5(µg/m³),Temperature_Fahrenheit,Relative_Humidity\n"
           "2025-04-01 10:00:00,3,69.98,50.6\n".encode("latin-1"))
    # Tab separated.
    _write(root, "exports/Wrist Temperature/user7_wrist_temp_20250401.csv",
           b"recorded_time\ttemperature\n2025-04-01T10:00\t-1.25\n2025-04-01T10:01\t\n")
    # A line with too many cells: only the last resort reads it, skipping that line.
    _write(root, "exports/CBT/user7_cbt_20250401.csv",
           b"Date:,Time:,CBT (Deg F):\n4/1/2025,8:59 PM,98.5\n4/1/2025,9:10 PM,98.6,extra\n4/2/2025,7:00 AM,97.9\n")
    # Not UTF-8 and a single column in every reading: no attempt fits.
    _write(root, "exports/Heart Rate/user8_heart_rate_20250401.csv", "only\n\xb5\n".encode("latin-1"))
    # The value column is missing from the header.
    _write(root, "exports/Heart Rate/user9_heart_rate_20250401.csv", b"timestamp,notes\n2025-04-01T00:00:01Z,x\n")
    # Fullwidth letters in the room sensor's header.
    _write(root, "exports/Environmental Sensor/user9_room_env_20250401.csv",
           "ｔｉｍｅ,Ｔｅｍｐｅｒａｔｕｒｅ\n2025-04-01 10:00:00,21.5\n".encode("utf-8"))
    # Not an export: ignored by the scan.
    _write(root, "exports/readme.txt", b"not a csv\n")
    return str(root)


def test_read_method_per_file(spark, tmp_path):
    root = _exports(tmp_path)
    rep = {r["source_file"]: r for r in X.scan_report(spark, root).collect()}
    files = {r["source_file"]: r for r in X.export_files(spark, root).drop("content").collect()}
    assert len(files) == 7
    assert files["exports/Heart Rate/user7_heart_rate_20250401.csv"]["method"] == "utf8_comma"
    assert files["exports/Environmental Sensor/user7_room_env_20250401.csv"]["method"] == "latin1_comma"
    assert files["exports/Wrist Temperature/user7_wrist_temp_20250401.csv"]["method"] == "utf8_tab"
    assert files["exports/CBT/user7_cbt_20250401.csv"]["method"] == "utf8_comma_skip_bad_lines"
    assert files["exports/Heart Rate/user8_heart_rate_20250401.csv"]["method"] is None
    assert "exports/Heart Rate/user8_heart_rate_20250401.csv" not in rep
    cbt = rep["exports/CBT/user7_cbt_20250401.csv"]
    assert (cbt["n_lines"], cbt["n_skipped"]) == (3, 1)
    env = rep["exports/Environmental Sensor/user7_room_env_20250401.csv"]
    assert env["header"][1] == "PM2.5(µg/m³)"
    assert env["charset"] == "ISO-8859-1" and env["separator"] == ","


def test_cells_and_row_numbers(spark, tmp_path):
    root = _exports(tmp_path)
    lines = X.scan_export_csv(spark, root)
    hr = [(r["row_no"], list(r["cells"])) for r in
          lines.where(F.col("source_file") == "exports/Heart Rate/user7_heart_rate_20250401.csv")
          .orderBy("row_no").collect()]
    assert hr == [
        (1, ["2025-04-01T00:00:01Z", "67"]),
        (2, ["2025-04-01T00:00:02Z", " 68 "]),
        (3, ["2025-04-01T00:00:03Z", None]),
        (4, ["2025-04-01T00:00:04Z", ""]),
        (5, ["2025,odd", "70"]),
    ]
    cbt = [(r["row_no"], list(r["cells"])) for r in
           lines.where(F.col("source_file") == "exports/CBT/user7_cbt_20250401.csv").orderBy("row_no").collect()]
    assert cbt == [(1, ["4/1/2025", "8:59 PM", "98.5"]), (3, ["4/2/2025", "7:00 AM", "97.9"])]


def test_header_resolution(spark, tmp_path):
    root = _exports(tmp_path)
    res = {r["source_file"]: r for r in X.resolve_headers(X.scan_report(spark, root)).collect()}
    hr = res["exports/Heart Rate/user7_heart_rate_20250401.csv"]
    assert hr["signal"] == "heart_rate" and hr["ok"] and dict(hr["positions"]) == {"time": 1, "heart_rate": 2}
    env = res["exports/Environmental Sensor/user7_room_env_20250401.csv"]
    assert dict(env["positions"]) == {"time": 1, "temperature": 3, "humidity": 4} and env["ok"]
    wide = res["exports/Environmental Sensor/user9_room_env_20250401.csv"]
    assert dict(wide["positions"]) == {"time": 1, "temperature": 2} and wide["ok"]
    bad = res["exports/Heart Rate/user9_heart_rate_20250401.csv"]
    assert not bad["ok"] and list(bad["missing"]) == ["heart_rate"]
    cbt = res["exports/CBT/user7_cbt_20250401.csv"]
    assert dict(cbt["positions"]) == {"date": 1, "time": 2, "cbt": 3}


def test_landed_shape(spark, tmp_path):
    root = _exports(tmp_path)
    lines = X.scan_export_csv(spark, root)
    res = X.resolve_headers(X.scan_report(spark, root))
    env = X.landed_lines(lines, res, "environment").orderBy("source_file").collect()
    assert [(r["time_text"], r["pm25_text"], r["temp_text"], r["humidity_text"]) for r in env] == [
        ("2025-04-01 10:00:00", "3", "69.98", "50.6"),
        ("2025-04-01 10:00:00", None, "21.5", None),
    ]
    hr = X.landed_lines(lines, res, "heart_rate")
    assert hr.select("source_file").distinct().count() == 1
    assert hr.columns == ["source_file", "row_no", "time_text", "bpm_text", "landed_at"]


def test_a_line_may_hold_any_number_of_quotes(spark):
    lines = [(",".join(['"a,b"'] * 6000),), ('x,"y,z",,',), ("x,y,,",), ('a,b"c,d',)]
    found = spark.createDataFrame(lines, "line string").select(X._cells(F.col("line"), ",").alias("cells")).collect()
    assert [x.cells for x in found] == [['"a,b"'] * 6000, ["x", '"y,z"', "", ""], ["x", "y", "", ""], ['a,b"c', "d"]]


def test_the_read_of_a_file_is_chosen_once(spark, tmp_path):
    plan = X.scan_export_csv(spark, _exports(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("array_max" in step for step in plan.splitlines()) == 1
