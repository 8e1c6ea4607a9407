"""Comparison helpers: Spark results against DuckDB reference SQL or Python models."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("hr_readings", "skin_readings", "env_readings", "cbt_readings", "lab_rows", "device_files",
          "score_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c], utc=True).dt.tz_localize(None)
    return out.sort_values(keys).reset_index(drop=True)


def assert_frames_close(a: pd.DataFrame, b: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    a = normalise(a, keys)
    b = normalise(b[list(a.columns)], keys)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for c in a.columns:
        for x, y in zip(a[c].tolist(), b[c].tolist()):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or (isinstance(x, float) and math.isnan(x)):
                    assert (x is None or (isinstance(x, float) and math.isnan(x))) and \
                        (y is None or (isinstance(y, float) and math.isnan(y))), (c, x, y)
                else:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (c, x, y)
            else:
                assert (pd.isna(x) and pd.isna(y)) or x == y, (c, x, y)
