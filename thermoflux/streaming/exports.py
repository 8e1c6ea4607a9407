"""Raw export files taken up as they land: clean readings kept current, unusable files listed with their reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflux.plans.exports import long_readings
from thermoflux.session import table_exists
from thermoflux.sources import export_csv, raw_exports
from thermoflux.streaming.ingest import CLEAN_NAMES, read_clean, read_environment, upsert_readings
from thermoflux.streaming.upsert import upsert

FILES = "file_path string, landed_at timestamp, content binary"
REJECTS = "file_path string, landed_at timestamp, reason string, missing array<string>, signal string"


def run_export_ingest(spark: SparkSession, landing_dir: str, tables_dir: str, checkpoint_dir: str, files_per_batch: int = 100) -> None:
    """Take up all files landed since the last run and stop.

    Readings are merged into the clean tables and rejects into theirs by key, so that a repeated file or batch changes nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        tables = raw_exports.export_tables(batch)
        resolved = export_csv.resolve_headers(tables)
        lines = raw_exports.export_lines(tables)
        upsert_readings(batch.sparkSession, {table: export_csv.landed_lines(lines, resolved, signal) for table, signal in CLEAN_NAMES.items()}, tables_dir)
        rejects = raw_exports.set_aside(tables, resolved).select("file_path", "landed_at", "reason", "missing", "signal")
        upsert(batch.sparkSession, rejects, f"{tables_dir}/rejects", ["file_path"], ["landed_at"], ["signal"])

    stream = spark.readStream.schema(FILES).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-null value of the clean tables, room temperatures in °C."""
    tables = {name: read_clean(spark, tables_dir, name) for name in CLEAN_NAMES.values()}
    return long_readings(tables | {"environment": read_environment(tables["environment"])})


def files_set_aside(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unusable files so far: ``file_path``, ``signal``, ``landed_at`` and ``reason``."""
    path = f"{tables_dir}/rejects"
    rejects = spark.read.schema(REJECTS).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], REJECTS)
    return rejects.select("file_path", "signal", "landed_at", "reason")
