"""As-of joins of two keyed time series within a tolerance.

Spark has no as-of join, so it is composed from a tagged union and running
``last(..., ignorenulls)`` window: one ascending pass finds the latest right row at
or before each left row. That row brings its successor along, the earliest right row
after the left one, so the many left rows are sorted once only.

Partitioning: windows are partitioned by (key, time block), never by key alone, so a
subject holding a large share of the rows is spread over many tasks. Right rows
lying within the tolerance of a block edge are copied into the neighbouring block,
which makes every block self-contained; the copies add about 2 x tolerance / block
of the right side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _block(ts, block_seconds: int):
    return F.floor(F.unix_seconds(ts) / F.lit(block_seconds)).cast("long")


def _right_with_copies(right: DataFrame, key: str, ts: str, tolerance_seconds: int, block_seconds: int) -> DataFrame:
    """Right rows tagged with their block, plus copies into neighbouring blocks near the edges."""
    secs = F.unix_micros(F.col(ts)) / F.lit(1_000_000.0)
    blk = F.floor(secs / block_seconds).cast("long")
    start = blk * block_seconds
    blocks = F.array_compact(F.array(
        blk,
        F.when(secs - start <= tolerance_seconds, blk - 1),
        F.when(start + block_seconds - secs <= tolerance_seconds, blk + 1),
    ))
    return right.withColumn("_blk", F.explode(blocks))


def _with_successors(right: DataFrame, key: str, ts: str, payload: Column) -> DataFrame:
    """Right rows as ``_r``: their ``own`` payload and the ``next`` one of their block.

    Each block begins with a row without a time that has only a next one, for left rows before all right rows.
    """
    order = Window.partitionBy(key, "_blk").orderBy(ts)
    placed = right.select(key, "_blk", ts, payload.alias("_own"), F.lead(payload).over(order).alias("_after"), F.row_number().over(order).alias("_nth"))
    row = F.struct(F.col(ts).alias("t"), F.struct(F.col("_own").alias("own"), F.col("_after").alias("next")).alias("r"))
    start = F.struct(F.lit(None).cast(right.schema[ts].dataType).alias("t"),
                     F.struct(F.lit(None).cast(placed.schema["_own"].dataType).alias("own"), F.col("_own").alias("next")).alias("r"))
    rows = placed.select(key, "_blk", F.explode(F.when(F.col("_nth") == 1, F.array(start, row)).otherwise(F.array(row))).alias("_x"))
    return rows.select(key, "_blk", F.col("_x.t").alias(ts), F.col("_x.r").alias("_r"))


def asof_join(left: DataFrame, right: DataFrame, key: str, ts: str, right_values: list[str],
              tolerance_seconds: int, direction: str = "nearest", right_ts_name: str = "right_ts",
              block_seconds: int = DAY_SECONDS) -> DataFrame:
    """Left join of each left row to one right row of the same ``key`` within the tolerance.

    direction ``backward``: the latest right row with ts <= left ts.
    direction ``nearest``: the closest right row either side; equal distances take the
    earlier row. The chosen row's values are taken even if null. One output row per
    left row; unmatched rows carry nulls.
    """
    if direction not in ("nearest", "backward"):
        raise ValueError(f"unknown direction {direction!r}")
    if block_seconds <= 2 * tolerance_seconds:
        raise ValueError("block must be longer than twice the tolerance")
    left_cols = [c for c in left.columns if c not in (key, ts)]
    payload = F.struct(F.col(ts).alias("t"), *[F.col(v) for v in right_values])
    r = _with_successors(_right_with_copies(right, key, ts, tolerance_seconds, block_seconds), key, ts, payload).select(
        F.col(key), F.col("_blk"), F.col(ts), F.lit(0).alias("_tag"), F.col("_r"),
        *[F.lit(None).alias(c) for c in left_cols])
    l_ = left.select(F.col(key), _block(F.col(ts), block_seconds).alias("_blk"), F.col(ts),
                     F.lit(1).alias("_tag"), F.lit(None).cast(r.schema["_r"].dataType).alias("_r"),
                     *[F.col(c) for c in left_cols])
    # Cast the left columns of the right rows to the left types so the union lines up.
    r = r.select(key, "_blk", ts, "_tag", "_r", *[F.col(c).cast(left.schema[c].dataType).alias(c) for c in left_cols])
    both = l_.unionByName(r)
    part = [key, "_blk"]
    w_back = Window.partitionBy(*part).orderBy(F.col(ts).asc(), F.col("_tag").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = both.withColumn("_found", F.last("_r", ignorenulls=True).over(w_back)).where(F.col("_tag") == 1)
    marked = marked.withColumns({"_prev": F.col("_found.own"), "_next": F.col("_found.next")})
    tol = F.lit(tolerance_seconds * 1_000_000)
    t_us = F.unix_micros(F.col(ts))
    d_prev = t_us - F.unix_micros(F.col("_prev.t"))
    prev_ok = F.col("_prev").isNotNull() & (d_prev <= tol)
    if direction == "backward":
        chosen = F.when(prev_ok, F.col("_prev"))
    else:
        d_next = F.unix_micros(F.col("_next.t")) - t_us
        next_ok = F.col("_next").isNotNull() & (d_next <= tol)
        chosen = (F.when(prev_ok & next_ok, F.when(d_prev <= d_next, F.col("_prev")).otherwise(F.col("_next")))
                  .when(prev_ok, F.col("_prev"))
                  .when(next_ok, F.col("_next")))
    out = marked.withColumn("_c", chosen)
    return out.select(F.col(key), F.col(ts), *[F.col(c) for c in left_cols],
                      *[F.col(f"_c.{v}").alias(v) for v in right_values],
                      F.col("_c.t").alias(right_ts_name))
