import datetime as dt

from pyspark.sql import functions as F

from thermoflux.functions import timeparse


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_label_dates_and_times(spark):
    rows = [("4/5/2025", "8:59 PM"), ("04/05/2025", "08:59 PM"), ("4/5/25", "8:59PM"), ("2025-04-05", "20:59:00"),
            ("2025-04-05", None), ("4/5/2025", "12:00 AM"), ("4/5/2025", "12:00 PM"), ("3/24/2025", "??"),
            ("2/30/2025", "10:00 AM"), ("4/5/2025", "13:00 PM"), ("4/5/2025", ""), ("2025-04-05", "24:00")]
    got = _one(spark, rows, "d string, t string", timeparse.label_local(F.col("d"), F.col("t")))
    want = [dt.datetime(2025, 4, 5, 20, 59)] * 4 + [dt.datetime(2025, 4, 5), dt.datetime(2025, 4, 5),
                                                    dt.datetime(2025, 4, 5, 12), None, None, None,
                                                    dt.datetime(2025, 4, 5), None]
    assert got == want


def test_chicago_to_utc_including_dst_edges(spark):
    rows = [(dt.datetime(2025, 4, 5, 20, 59),), (dt.datetime(2025, 1, 5, 20, 59),),
            (dt.datetime(2025, 11, 2, 1, 30),), (dt.datetime(2025, 3, 9, 2, 30),),
            (dt.datetime(2025, 11, 2, 0, 59),), (dt.datetime(2025, 11, 2, 2, 0),), (None,)]
    got = _one(spark, rows, "l timestamp", timeparse.local_to_utc(F.col("l"), "America/Chicago"))
    assert got == [dt.datetime(2025, 4, 6, 1, 59), dt.datetime(2025, 1, 6, 2, 59), dt.datetime(2025, 11, 2, 7, 30),
                   dt.datetime(2025, 3, 9, 7, 30), dt.datetime(2025, 11, 2, 5, 59), dt.datetime(2025, 11, 2, 8, 0),
                   None]


def test_heart_rate_instants(spark):
    rows = [("2025-04-10T00:00:01Z",), ("2025-04-10 00:00:01",), ("2025-04-10T00:00:01.000Z",),
            ("2025-04-10T00:00:01+00:00",), (" 2025-04-10T00:00:01Z ",), ("N/A",), (None,), ("2025-02-30T00:00:00Z",)]
    got = _one(spark, rows, "t string", timeparse.parse_utc_instant(F.col("t")))
    assert got == [dt.datetime(2025, 4, 10, 0, 0, 1)] * 5 + [None, None, None]
