"""Subject keys and signal routes derived from export file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """Path up to (not including) the last '/'; empty when there is none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def subject_id(path: Column) -> Column:
    """Subject key of an export file.

    ``userN`` prefixes (any case) give the lower-cased prefix, leading zeros kept; any
    other name gives the lower-cased stem (name less its last extension) up to the
    first '_'.
    """
    name = F.lower(file_name(path))
    user_prefix = F.regexp_extract(name, r"^(user[0-9]+)", 1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    return F.when(user_prefix != "", user_prefix).otherwise(F.substring_index(stem, "_", 1))


# Folder keywords that route an export file to a signal, tested in this order
# on the lower-cased folder name.
ROUTES = (
    ("heart rate", "heart_rate"),
    ("wrist temp", "skin_temperature"),
    ("environmental", "environment"),
    ("cbt", "cbt"),
)


def route_signal(path: Column) -> Column:
    """Signal of an export file by the keywords of its folder, or null."""
    low = F.lower(folder(path))
    expr = None
    for keyword, signal in ROUTES:
        cond = F.instr(low, keyword) > 0
        expr = F.when(cond, F.lit(signal)) if expr is None else expr.when(cond, F.lit(signal))
    return expr.otherwise(F.lit(None).cast("string"))
