"""Parsing of application log lines of training runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointlake.functions.common import strip_ws

# An application line carries this marker followed by the source line number.
APP_MARKER = "__main__:<module>:"
# Timestamp at the start of a log line.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _marker_regex(marker: str) -> str:
    import re

    return re.escape(marker).replace("/", "\\/") + r"([0-9]+)"


def is_app_line(line: Column, marker: str = APP_MARKER) -> Column:
    return line.rlike(_marker_regex(marker))


def source_line(line: Column, marker: str = APP_MARKER) -> Column:
    return F.regexp_extract(line, _marker_regex(marker), 1).try_cast("int")


def logged_at(line: Column) -> Column:
    """The first 23 characters as a timestamp; null when they do not parse."""
    return F.try_to_timestamp(F.substring(line, 1, 23), F.lit(LOG_TIME_FORMAT))


def message(line: Column, marker: str = APP_MARKER) -> Column:
    """Text after the first ' - ' that follows the marker, trimmed; null without one."""
    rest = F.regexp_extract(line, _marker_regex(marker) + r"(.*)$", 2)
    after = F.regexp_extract(rest, r"^.*? - (.*)$", 1)
    return F.when(F.instr(rest, " - ") > 0, strip_ws(after))


def value_after_last_colon(msg: Column) -> Column:
    """The text after the last ':' of a message, trimmed."""
    return strip_ws(F.substring_index(msg, ":", -1))
