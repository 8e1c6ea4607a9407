"""Clean readings from raw export files, with unusable files set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.plans import ingest
from thermoflux.session import scratch_path
from thermoflux.sources import export_csv, raw_exports
from thermoflux.sources.tables import read_table

READINGS = "user_id string, signal string, timestamp timestamp, value double"
CLEAN = {"heart_rate": ingest.clean_heart_rate, "skin_temperature": ingest.clean_skin,
         "environment": ingest.clean_environment, "cbt": ingest.clean_cbt}
MEASURES = {"heart_rate": ("heart_rate",), "skin_temperature": ("skin_temperature",),
            "environment": ("ambient_temp", "humidity"), "cbt": ("cbt_celsius",)}


def long_readings(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per non-null value of the four clean tables."""
    out = None
    for name, table in tables.items():
        for measure in MEASURES[name]:
            part = table.where(F.col(measure).isNotNull()).select("user_id", F.lit(measure).alias("signal"), "timestamp", F.col(measure).alias("value"))
            out = part if out is None else out.unionByName(part)
    return out


def ingest_files(files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean readings of raw export files and the list of files set aside; returns both as written.

    Readings are partitioned by subject and signal under ``readings``; ``rejects`` names each unusable file with the reason.
    """
    spark = files.sparkSession
    tables = raw_exports.export_tables(files)
    resolved = export_csv.resolve_headers(tables)
    lines = raw_exports.export_lines(tables)
    clean = {signal: build(export_csv.landed_lines(lines, resolved, signal)) for signal, build in CLEAN.items()}
    rejects = raw_exports.set_aside(tables, resolved)
    long_readings(clean).repartition("user_id", "signal").write.partitionBy("user_id", "signal").parquet(f"{out_dir}/readings")
    rejects.write.parquet(f"{out_dir}/rejects")
    return (spark.read.schema(READINGS).parquet(f"{out_dir}/readings").select("user_id", "signal", "timestamp", "value"), spark.read.schema(rejects.schema).parquet(f"{out_dir}/rejects"))


def ingest_export_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean readings per subject, signal and instant from the landed raw files, written to ``out_dir`` or a new shared folder."""
    return ingest_files(read_table(spark, data_dir, "raw_files"), out_dir or scratch_path(spark, "export-files"))[0]
