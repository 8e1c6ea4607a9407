"""Landed device JSON documents: listing, routing and parsing into typed rows.

Documents are parsed once into VARIANT values (``try_parse_json``): invalid text
becomes a reject instead of failing the job, and every typed extraction below is a
``try_variant_get`` path lookup, so a missing or differently typed field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAKE_PREFIX = "device_lake/"
API_PREFIX = "api_landing/"

# Intraday metrics recognised in device-lake file names, in the order they are tested.
INTRADAY_METRICS = ("calories", "steps", "distance", "floors", "elevation")


def documents(files: DataFrame, prefix: str) -> DataFrame:
    """Distinct documents under ``prefix`` with user, date, name and the parsed value.

    A path listed twice counts once (copies are identical). ``doc`` is null for text
    that is not valid JSON.
    """
    docs = files.where(F.col("file_path").startswith(prefix)).dropDuplicates(["file_path"])
    parts = F.split(F.col("file_path"), "/")
    name = F.lower(F.regexp_replace(F.substring_index(F.col("file_path"), "/", -1), r"\.json$", ""))
    return docs.select(
        "file_path",
        F.get(parts, 1).alias("user_id"),
        F.get(parts, 2).alias("date"),
        name.alias("name"),
        F.try_parse_json(F.col("content")).alias("doc"))


def route(name: Column) -> Column:
    """Parser kind of a device-lake document, by its lower-cased name."""
    has = lambda s: F.instr(name, s) > 0
    return (F.when(has("heart") & has("intraday"), "heart_intraday")
            .when(has("heart") & has("daily"), "heart_daily")
            .when(has("intraday"), "intraday")
            .when(has("activities"), "activities")
            .when(has("sleep"), "sleep")
            .otherwise("generic"))


def vget(doc: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(doc, path, dtype)


def intraday_metric(name: Column) -> Column:
    expr = None
    for m in INTRADAY_METRICS:
        cond = F.instr(name, m) > 0
        expr = F.when(cond, F.lit(m)) if expr is None else expr.when(cond, F.lit(m))
    return expr


def wall_clock(text: Column) -> Column:
    """ISO text with a full date to TIMESTAMP_NTZ, null when unparseable; an offset does not move the clock."""
    clock = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)(?:Z|[+-]\d{2}:?\d{2})?$", 1)
    return F.try_to_timestamp(F.nullif(clock, F.lit(""))).cast("timestamp_ntz")


def record_kind(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (F.when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").when(t == "VOID", "null")
            .otherwise("number"))
