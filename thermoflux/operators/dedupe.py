"""Keyed de-duplication with a deterministic winner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Up to this many partitions, Spark writes rows to their partitions as they come; for more it collects them in memory first.
MOST_PARTITIONS = 200


def _dealt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` partitioned by ``keys``."""
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MOST_PARTITIONS:
        return df.repartition(MOST_PARTITIONS, *keys)
    return df.repartition(*keys)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row least in ``order`` (then in ``values``).

    Rows are dealt by the full key first (for readings: subject and instant), which spreads even a subject holding
    most of them, and sorted only then. A task that reads a large part of a file thus holds none of it in memory,
    and each of the tasks that sort holds its share of the keys.
    """
    packed = F.min(F.struct(*[F.col(c) for c in list(order) + list(values)])).alias("_w")
    out = _dealt(df, keys).groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in list(order) + list(values)])


def collapse_report(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key: how many rows share it and whether they disagree in a value (nulls equal)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.struct(*values)).alias("n_versions"),
    )
