"""Tolerant number parsing for exported cell text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A number as spreadsheet exports write them: decimal, optionally with an exponent.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(text: Column) -> Column:
    """Trimmed text read wholly as a decimal number, else null ('98.6F', '98,6', 'NaN' fail)."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Trimmed text read as a finite number (exponent allowed), else null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_RE), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN means missing; Spark would order it above every number."""
    return F.when(~F.isnan(c), c)
