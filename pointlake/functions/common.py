"""Small expression helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends of a string."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def finite_or_null(c: Column) -> Column:
    """The value as double, with NaN turned into null (for aggregates that skip NaN)."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)
