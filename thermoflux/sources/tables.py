"""Access to the landed Parquet tables of a study folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables and the columns each one carries.
READING_TABLES = {
    "hr_readings": ("source_file", "row_no", "time_text", "bpm_text", "landed_at"),
    "skin_readings": ("source_file", "row_no", "recorded_text", "temperature_text", "landed_at"),
    "env_readings": ("source_file", "row_no", "time_text", "pm25_text", "temp_text", "humidity_text", "landed_at"),
    "cbt_readings": ("source_file", "row_no", "date_text", "time_text", "cbt_text", "landed_at"),
    "lab_rows": ("source_file", "row_index", "humidity", "ambient_temp", "cbt_celsius", "skin_temperature", "heart_rate"),
    "device_files": ("file_path", "content"),
    "score_requests": ("request_id", "received_at", "body"),
    "raw_files": ("file_path", "landed_at", "content"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of ``data_dir``; later selects prune its columns at the scan."""
    return spark.read.parquet(table_path(data_dir, name))
