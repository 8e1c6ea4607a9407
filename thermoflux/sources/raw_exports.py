"""Raw export files as uploaded, CSV or JSON: their lines as cells, and why a file can't be used.

``files`` has one row per landed file: ``file_path``, ``landed_at`` and the bytes as ``content``. Files are told
apart by their extension, in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflux.functions import subjects
from thermoflux.session import written
from thermoflux.sources import export_csv

TABLE = ("source_file", "landed_at", "header", "rows")


def has_extension(path: Column, extension: str) -> Column:
    return F.lower(path).endswith(f".{extension}")


def _plain(value: Column) -> Column:
    """Whether a JSON value is a text, a number or null."""
    return ~F.coalesce(F.schema_of_variant(value), F.lit("VOID")).rlike("^(OBJECT|ARRAY|BOOLEAN)")


def _flat(item: Column) -> Column:
    """Whether a JSON value is an object of plain values."""
    fields = F.try_variant_get(item, "$", "map<string,variant>")
    return F.coalesce(F.schema_of_variant(item).startswith("OBJECT") & F.forall(F.map_values(fields), _plain), F.lit(False))


def json_tables(files: DataFrame) -> DataFrame:
    """JSON files that hold an array of flat objects, as tables.

    The keys are the headers, in the order in which they first appear; every object is a line. Files with other content
    have a null header.
    """
    text = F.when(F.is_valid_utf8("content"), F.regexp_replace(F.decode("content", "UTF-8"), r"^\ufeff", ""))
    # Apps write missing numbers as NaN, which only the reader below accepts; for the check of the structure they count as null.
    strict = F.regexp_replace(text, r":\s*-?(NaN|Infinity)\s*(?=[,}])", ": null")
    items = F.try_variant_get(F.try_parse_json(strict), "$", "array<variant>")
    parsed = files.select(F.col("file_path").alias("source_file"), "landed_at",
                          F.when(F.forall(items, _flat), F.from_json(text, "array<map<string,string>>")).alias("objects"))
    header = F.array_distinct(F.flatten(F.transform("objects", F.map_keys)))
    cells = F.transform("objects", lambda x: F.transform("header", lambda name: F.try_element_at(x, name)))
    return parsed.withColumn("header", header).withColumn("rows", cells).select(*TABLE)


def csv_tables(files: DataFrame) -> DataFrame:
    """CSV files under the tolerant read; unreadable and empty ones have a null header."""
    csv = files.select(F.col("file_path").alias("source_file"), "landed_at", "content")
    return export_csv.file_tables(export_csv.with_read_choice(csv), keep_unread=True).select(*TABLE)


def export_tables(files: DataFrame) -> DataFrame:
    """The export files of a known signal, each parsed once: ``header`` and ``rows``, null where unreadable.

    The result is written to the shared folder. A path that is listed more than once counts once.
    """
    routed = files.where(subjects.route_signal(F.col("file_path")).isNotNull())
    tables = (csv_tables(routed.where(has_extension(F.col("file_path"), "csv")))
              .unionByName(json_tables(routed.where(has_extension(F.col("file_path"), "json")))))
    return written(tables, "export-tables").dropDuplicates(["source_file"])


def export_lines(tables: DataFrame) -> DataFrame:
    """Every data line with its cells; lines with more cells than the header are left out."""
    lines = tables.select("source_file", "landed_at", "header", F.posexplode("rows").alias("pos", "cells"))
    return lines.where(F.size("cells") <= F.size("header")).select(
        "source_file", "landed_at", "header", (F.col("pos") + 1).cast("long").alias("row_no"), "cells")


def set_aside(tables: DataFrame, resolved: DataFrame) -> DataFrame:
    """Files that give no readings: ``unreadable`` ones, and those with ``missing_columns``, which are listed."""
    heads = resolved.select("source_file", "signal", "ok", "missing")
    reason = F.when(F.col("header").isNull(), "unreadable").when(~F.col("ok"), "missing_columns")
    return (tables.select("source_file", "landed_at", "header").join(heads, "source_file").withColumn("reason", reason).where("reason is not null")
            .select(F.col("source_file").alias("file_path"), "signal", "landed_at", "reason",
                    F.when(F.col("header").isNotNull(), F.col("missing")).alias("missing")))
