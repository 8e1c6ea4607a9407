"""Interval joins: readings of a subject that fall in a per-anchor time interval.

Catalyst has no range-join strategy, so the interval is turned into an equi-join
on (key, time bucket): every reading sits in one bucket, every anchor is exploded to
the few buckets its interval touches, and the exact bounds are applied after the
join. With a bucket as long as the interval an anchor touches at most two or three
buckets, the join output is exactly the (anchor, reading) pairs plus a bounded
overlap, and a subject's readings are spread over many buckets, never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bucket(ts, bucket_seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def interval_join(anchors: DataFrame, readings: DataFrame, key: str, lo: str, hi: str, ts: str,
                  bucket_seconds: int, how: str = "inner") -> DataFrame:
    """Pairs of anchor rows and ``readings`` rows of the same ``key`` with lo <= ts <= hi.

    ``anchors`` must carry ``key``, ``lo`` and ``hi``; ``readings`` carry ``key`` and ``ts``.
    Other column names must not clash. Anchors without readings produce no rows;
    callers aggregate per anchor and left-join the result to their anchors.
    """
    a = anchors.withColumn("_bkt", F.explode(F.sequence(_bucket(F.col(lo), bucket_seconds),
                                                       _bucket(F.col(hi), bucket_seconds)))).alias("_a")
    r = (readings.withColumnRenamed(key, "_rkey")
         .withColumn("_rbkt", _bucket(F.col(ts), bucket_seconds)).alias("_r"))
    cond = ((F.col(f"_a.{key}") == F.col("_r._rkey")) & (F.col("_a._bkt") == F.col("_r._rbkt"))
            & (F.col(f"_r.{ts}") >= F.col(f"_a.{lo}")) & (F.col(f"_r.{ts}") <= F.col(f"_a.{hi}")))
    if how != "inner":
        raise ValueError(f"unsupported join type {how!r}")
    return a.join(r, cond, "inner").drop("_bkt", "_rbkt", "_rkey")
