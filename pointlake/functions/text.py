"""Word tokens and line measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: two or more ASCII letters, after lower-casing.
WORD_PATTERN = "[a-z][a-z]+"


def words_of(line: Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of the non-overlapping maximal matches of ``pattern`` in the lower-cased line."""
    return F.regexp_extract_all(F.lower(line), F.lit(pattern), 0)


def string_length(s: Column) -> Column:
    """Length of a string in characters (code points, not bytes) as an int; null in, null out."""
    return F.char_length(s)
