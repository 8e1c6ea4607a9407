from thermoflux.plans import lab
from thermoflux.plans.sql import load
from tests.helpers import assert_frames_close, duck

SCHEMA = ("source_file string, row_index long, position long, humidity double, ambient_temp double, "
          "cbt_celsius double, skin_temperature double, heart_rate double")


def _frame(spark, hr=None, amb=None, cbt=None, skin=None):
    n = len(next(x for x in (hr, amb, cbt, skin) if x is not None))
    col = lambda xs, d: xs if xs is not None else [d] * n
    rows = [("f", i, i, 50.0, a, c, s, h) for i, (h, a, c, s) in
            enumerate(zip(col(hr, 70.0), col(amb, 20.0), col(cbt, 37.0), col(skin, 0.0)))]
    return spark.createDataFrame(rows, SCHEMA)


def test_interpolation_limits(spark):
    got = [r["heart_rate"] for r in
           lab.interpolate_heart_rate(_frame(spark, hr=[0.0] + [None] * 12 + [13.0])).orderBy("position").collect()]
    assert got == [0, 1, 2, 3, 4, 5, None, None, 8, 9, 10, 11, 12, 13]
    got = [r["heart_rate"] for r in
           lab.interpolate_heart_rate(_frame(spark, hr=[None] * 7 + [0.0])).orderBy("position").collect()]
    assert got == [None, None, 0, 0, 0, 0, 0, 0]


def test_segments(spark):
    df = _frame(spark, amb=[20.0, 23.0, 26.5, None, 40.0])
    got = [r["segment"] for r in lab.segment_participants(df).orderBy("position").collect()]
    assert got == [1, 1, 2, 2, 2]


def test_failed_sensor_rows(spark):
    df = _frame(spark, skin=[-9965.77, -9000.0, None])
    got = [(r["row_index"], r["position"]) for r in lab.drop_failed_skin(df).orderBy("row_index").collect()]
    assert got == [(1, 0), (2, 1)]


def test_lab_queries_match_reference_sql(spark, mid_dir):
    con = duck(mid_dir)
    assert_frames_close(lab.load_lab_study(spark, mid_dir).toPandas(), con.execute(load("lab_loaded")).df(),
                        ["source_file", "row_index"])
    assert_frames_close(lab.clean_lab_sheet(spark, mid_dir).toPandas(),
                        con.execute(load("lab_deduplicated_sheet")).df(), ["source_file", "row_index"])
