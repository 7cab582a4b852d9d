"""Text-to-number casts for legacy tiles that store every value as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointlake.functions.common import strip_ws

# Decimal text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# Infinity text, any case, optional sign.
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"
# Not-a-number text, any case.
NAN_PATTERN = r"(?i)^nan$"


def text_to_double(c: Column) -> Column:
    """Parse text as double; unreadable text (``'n/a'``, empty) gives null, never an error.

    Surrounding white space is ignored; ``NaN`` and ``Inf``/``Infinity`` in any case give
    NaN and the infinities.
    """
    t = strip_ws(c)
    readable = t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN) | t.rlike(NAN_PATTERN)
    return F.when(readable, t.try_cast("double"))
