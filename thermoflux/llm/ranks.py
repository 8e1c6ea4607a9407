"""Row numbers that no single task has to count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflux.session import written


def numbered(rows: DataFrame, group: str, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` with ``rank``, the place within the group from 0, and ``total``, the group's row count.

    Rows are dealt to tasks by ranges of (group, order) and numbered there; how many rows of a group lie
    in earlier ranges is then added. A group may hold any share of the rows, but must not be null.
    """
    placed = written(rows.orderBy(group, *order).withColumn("__at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("__range", F.shiftright("__at", 33))
    ranges = placed.groupBy(F.col(group).alias("__group"), F.col("__range").alias("__part")).agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    whole = Window.partitionBy("__group")
    before = F.sum("__n").over(whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__n")
    ranges = ranges.withColumns({"__before": before, "total": F.sum("__n").over(whole)})
    return (placed.join(ranges, (F.col(group) == F.col("__group")) & (F.col("__range") == F.col("__part")))
            .withColumn("rank", F.col("__at") - F.col("__first") + F.col("__before"))
            .drop("__at", "__range", "__group", "__part", "__first", "__n", "__before"))
