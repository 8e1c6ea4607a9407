"""Chamber-study sheets as uploaded: CSV files whose long headers vary from export to export.

A header stands for a column if one of the two texts contains the other, ignoring case. A sheet is read only if every column
has exactly one header; otherwise it is reported with the columns at fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflux.functions import numbers, subjects
from thermoflux.session import written
from thermoflux.sources import export_csv
from thermoflux.sources.raw_exports import has_extension

CHAMBER = "Environmental temperature (chamber or cooling area outside chamber) - "
# Columns of a sheet and the header text of each, in the order in which a header is tried.
HEADERS = {
    "humidity": CHAMBER + "Humidity",
    "ambient_temp": CHAMBER + "Temp",
    "cbt_celsius": "Corerectal",
    "skin_temperature": "Deviation_from_ParticipantBaseline",
    "heart_rate": "HR",
}


def column_of(header: Column) -> Column:
    """The column that a header text stands for, or null."""
    text, found = F.lower(F.trim(header)), F.when(F.trim(header) == "", F.lit(None).cast("string"))
    for name, full in HEADERS.items():
        found = found.when((F.instr(F.lit(full.lower()), text) > 0) | (F.instr(text, full.lower()) > 0), name)
    return found


def lab_sheets(files: DataFrame) -> DataFrame:
    """One row per chamber sheet: ``file_path``, its ``rows``, the ``headers`` of each column as positions, and the columns ``at_fault``.

    ``files`` has ``file_path``, ``landed_at`` and ``content``. Sheets are CSV files in a folder named after the chamber that read as
    UTF-8 with commas. A path listed more than once counts once. The result is written to the shared folder.
    """
    path = F.col("file_path")
    is_sheet = has_extension(path, "csv") & F.lower(subjects.folder(path)).contains("chamber")
    # Spark may try the reads before it drops the other files, so these have no content here.
    sheets = files.where(is_sheet).select(path.alias("source_file"), "landed_at", F.when(is_sheet, F.col("content")).alias("content"))
    read = export_csv.with_read_choice(sheets).where("method = 'utf8_comma'")
    taken = export_csv.file_tables(read).withColumn("taken", F.transform("header", column_of))
    places = F.create_map(*(x for name in HEADERS for x in (F.lit(name), F.filter(
        F.transform("taken", lambda column, at: F.when(column == name, at)), lambda at: at.isNotNull()))))
    found = taken.select(F.col("source_file").alias("file_path"), "rows", places.alias("headers"))
    at_fault = F.map_keys(F.map_filter("headers", lambda _, at: F.size(at) != 1))
    return written(found.withColumn("at_fault", at_fault), "lab-sheets").dropDuplicates(["file_path"])


def sheet_rows(sheets: DataFrame) -> DataFrame:
    """The data lines of the sheets without a fault, numbered from 0, with five numbers each."""
    lines = sheets.where(F.size("at_fault") == 0).select("file_path", "headers", F.posexplode("rows").alias("row_index", "cells"))
    return lines.select("file_path", F.col("row_index").cast("long"),
                        *(numbers.parse_number(F.get("cells", F.col("headers")[name][0])).alias(name) for name in HEADERS))


def rejected_sheets(sheets: DataFrame) -> DataFrame:
    """The sheets with a fault: per column ``at_fault``, how many headers stand for it."""
    counts = F.transform("at_fault", lambda name: F.struct(name.alias("column"), F.size(F.col("headers")[name]).alias("n_headers")))
    return sheets.where(F.size("at_fault") > 0).select("file_path", counts.alias("at_fault"))
