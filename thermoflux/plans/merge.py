"""Incremental maintenance of the clean heart-rate table.

Lines that land after a table was built are merged by the same rule as a full
rebuild: per (subject, instant) the line with the least (source_file, row_no) wins,
whenever it landed. The merge touches only the subjects present in the late lines
and rewrites just their partitions, so rerunning it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.operators.dedupe import keep_first
from thermoflux.plans.ingest import parse_heart_rate_lines
from thermoflux.session import replace_partitions, scratch_path, written
from thermoflux.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
KEY = ["user_id", "timestamp"]
TABLE_SCHEMA = "user_id string, timestamp timestamp, heart_rate double, source_file string, row_no long, landed_at timestamp"


def _winners(lines: DataFrame) -> DataFrame:
    return keep_first(lines, KEY, ["source_file", "row_no"], ["heart_rate", "landed_at"])


def merge_lines(table: DataFrame, late_lines: DataFrame, cutoff) -> DataFrame:
    """Upsert parsed late lines into a clean table carrying source_file, row_no, landed_at.

    Returns the merged table with ``late`` (the winner landed after the cut-off) and
    ``replaced`` (a late winner displaced a row of the table).
    """
    late = _winners(late_lines).select(*KEY, F.struct("source_file", "row_no", "heart_rate", "landed_at").alias("_n"))
    old = table.select(*KEY, F.struct("source_file", "row_no", "heart_rate", "landed_at").alias("_o"))
    j = old.join(late, KEY, "full_outer")
    win = F.when(F.col("_o").isNull(), F.col("_n")).when(F.col("_n").isNull(), F.col("_o")) \
        .otherwise(F.least(F.col("_o"), F.col("_n")))
    j = j.withColumn("_w", win)
    from_late = F.col("_n").isNotNull() & (F.col("_w") == F.col("_n"))
    return j.select(*KEY, F.col("_w.heart_rate").alias("heart_rate"),
                    (F.col("_w.landed_at") > F.lit(cutoff)).alias("late"),
                    (from_late & F.col("_o").isNotNull() & (F.col("_o") != F.col("_n"))).alias("replaced"),
                    F.col("_w.source_file").alias("source_file"), F.col("_w.row_no").alias("row_no"),
                    F.col("_w.landed_at").alias("landed_at"))


def merge_into_table(spark: SparkSession, table_path: str, late_lines: DataFrame, cutoff) -> DataFrame:
    """Merge parsed late lines into a clean table written partitioned by user_id, in place.

    Only the partitions of subjects present in the late lines are rewritten (dynamic
    partition overwrite); merging the same lines again changes nothing. Returns the keys of the rows
    that a late line displaced.
    """
    table = spark.read.schema(TABLE_SCHEMA).parquet(table_path)
    touched = late_lines.select("user_id").distinct()
    current = table.join(touched, "user_id", "left_semi")
    merged = written(merge_lines(current, late_lines, cutoff), "merged-heart-rate")
    replace_partitions(merged.drop("late", "replaced"), table_path, ["user_id"])
    return merged.where("replaced").select(*KEY)


def merge_late_heart_rate(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Write the clean table of the lines landed by the cut-off, merge later lines into it, and return it."""
    lines = parse_heart_rate_lines(read_table(spark, data_dir, "hr_readings"))
    path = scratch_path(spark, "heart-rate")
    early = _winners(lines.where(F.col("landed_at") <= F.lit(cutoff)))
    early.repartition("user_id", F.trunc("timestamp", "month")).write.partitionBy("user_id").parquet(path)
    replaced = merge_into_table(spark, path, lines.where(F.col("landed_at") > F.lit(cutoff)), cutoff)
    table = spark.read.schema(TABLE_SCHEMA).parquet(path)
    return (table.join(replaced.withColumn("replaced", F.lit(True)), KEY, "left")
            .select(*KEY, "heart_rate", (F.col("landed_at") > F.lit(cutoff)).alias("late"), F.coalesce("replaced", F.lit(False)).alias("replaced")))
