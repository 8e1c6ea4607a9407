import datetime as dt
import random

from thermoflux.operators.asof import asof_join

T0 = dt.datetime(2025, 4, 10, 10, 0)


def _m(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _brute_nearest(left, right, tol, direction):
    out = {}
    for u, t in left:
        best = None
        for ru, rt, v in right:
            if ru != u:
                continue
            d = (t - rt).total_seconds()
            if direction == "backward" and not (0 <= d <= tol):
                continue
            if direction == "nearest" and abs(d) > tol:
                continue
            key = (abs(d), rt)
            if best is None or key < best[0]:
                best = (key, v, rt)
        out[(u, t)] = (best[1], best[2]) if best else (None, None)
    return out


def test_nearest_rows_take_one_ordering_of_the_left_rows(spark):
    left = spark.createDataFrame([("a", _m(0), 1.0), ("a", None, 2.0), ("b", _m(0), 3.0)], "user_id string, timestamp timestamp, x double")
    right = spark.createDataFrame([("a", _m(3), 7.0), ("a", _m(9), 8.0), ("a", None, 9.0)], "user_id string, timestamp timestamp, v double")
    joined = asof_join(left, right, "user_id", "timestamp", ["v"], 900)
    assert {(r.user_id, r.x, r.v) for r in joined.collect()} == {("a", 1.0, 7.0), ("a", 2.0, None), ("b", 3.0, None)}
    windows = [line for line in joined._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert len(windows) == 2 and not any(" DESC " in line for line in windows)  # one over the right rows, one over both


def test_asof_matches_brute_force_across_day_edges(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1, 23, 30)
    left = sorted({(u, base + dt.timedelta(seconds=rng.randrange(0, 3600))) for u in ("a", "b") for _ in range(150)})
    right = {}
    for u in ("a", "b"):
        for _ in range(40):
            right[(u, base + dt.timedelta(seconds=rng.randrange(-1200, 4800)))] = rng.choice([None, rng.random()])
    right_rows = [(u, t, v) for (u, t), v in right.items()]
    ldf = spark.createDataFrame(left, "user_id string, timestamp timestamp")
    rdf = spark.createDataFrame(right_rows, "user_id string, timestamp timestamp, v double")
    for direction in ("nearest", "backward"):
        got = {(r["user_id"], r["timestamp"]): (r["v"], r["right_ts"])
               for r in asof_join(ldf, rdf, "user_id", "timestamp", ["v"], 900, direction).collect()}
        want = _brute_nearest(left, right_rows, 900, direction)
        assert got == want


def test_nearest_prefers_earlier_on_ties_and_null_values_win(spark):
    left = spark.createDataFrame([("u", _m(5)), ("u", _m(26))], "user_id string, timestamp timestamp")
    right = spark.createDataFrame([("u", _m(0), 1.0), ("u", _m(10), None)], "user_id string, timestamp timestamp, v double")
    got = {r["timestamp"]: (r["v"], r["right_ts"]) for r in
           asof_join(left, right, "user_id", "timestamp", ["v"], 900, "nearest").collect()}
    assert got[_m(5)] == (1.0, _m(0))
    assert got[_m(26)] == (None, None)
