"""Exact quantiles of groups of any size: no task holds the values of a group.

Equal values are first counted. The counts are dealt to tasks by ranges of (group, value), so that the rank of every value
follows from the totals of the ranges before it, and only the values at the wanted ranks are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflux.session import written


def running_totals(counts: DataFrame, group: str, value: str, columns: Sequence[str]) -> DataFrame:
    """``counts``, a row per group and value, with ``until_<c>`` and ``total_<c>`` for each of the ``columns``.

    They hold the column's sum over all values of the group up to the row's own, and over the whole group.
    """
    placed = written(counts.orderBy(group, value).withColumn("__part", F.spark_partition_id()), "value-counts")
    whole = Window.partitionBy("__group")
    ranges = placed.groupBy(F.col(group).alias("__group"), F.col("__part").alias("__range")).agg(*(F.sum(c).alias(f"held_{c}") for c in columns))
    ranges = ranges.withColumns({f"total_{c}": F.sum(f"held_{c}").over(whole) for c in columns}
                                | {f"before_{c}": F.sum(f"held_{c}").over(whole.orderBy("__range")) - F.col(f"held_{c}") for c in columns})
    inside = Window.partitionBy(group, "__part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = (placed.withColumns({f"until_{c}": F.sum(c).over(inside) for c in columns})
              .join(ranges, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__range"))))
    return joined.select(*counts.columns, *((F.col(f"before_{c}") + F.col(f"until_{c}")).alias(f"until_{c}") for c in columns), *(f"total_{c}" for c in columns))


def exact_quantiles(rows: DataFrame, group: str, value: str, points: Sequence[float]) -> DataFrame:
    """``group`` and ``quantiles``, an array with the quantile of ``value`` at each of the ``points`` from 0 to 1.

    Quantiles between two values are interpolated linearly. Null values don't count; a group without values gives no row.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).agg(F.count("*").alias("n"))
    ranked = running_totals(counts, "g", "v", ["n"]).select("g", "v", F.col("total_n").alias("total"), F.col("until_n").alias("end"), (F.col("until_n") - F.col("n")).alias("start"))
    places = [F.lit(float(point)) * (F.col("total") - 1) for point in points]
    at = lambda rank: (F.col("start") <= rank) & (rank < F.col("end"))
    wanted = [condition for place in places for condition in (at(F.floor(place)), at(F.ceil(place)))]
    ends = [F.max(F.when(condition, F.col("v"))).alias(f"e{k}") for k, condition in enumerate(wanted)]
    found = ranked.where(F.exists(F.array(*wanted), lambda x: x)).groupBy("g", "total").agg(*ends)

    def between(k: int, place):
        low, high = F.col(f"e{2 * k}"), F.col(f"e{2 * k + 1}")
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return found.select(F.col("g").alias(group), F.array(*(between(k, place) for k, place in enumerate(places))).alias("quantiles"))
