"""Spectral indices from the colour and near-infrared bands.

Bands are widened to double before any arithmetic, so the sum of two bright 16-bit
values never overflows. The small constant in each denominator keeps a black pixel at 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Denominator offset of the normalised indices and of the green-red ratio.
INDEX_EPSILON = 0.001


def _d(c: Column) -> Column:
    return c.cast("double")


def ndvi(red: Column, infrared: Column) -> Column:
    """Normalised difference vegetation index (NIR - Red) / (NIR + Red + 0.001)."""
    return F.try_divide(_d(infrared) - _d(red), _d(infrared) + _d(red) + F.lit(INDEX_EPSILON))


def green_red_ratio(green: Column, red: Column) -> Column:
    """Green / (Red + 0.001)."""
    return F.try_divide(_d(green), _d(red) + F.lit(INDEX_EPSILON))


def ndwi(green: Column, infrared: Column) -> Column:
    """Normalised difference water index (Green - NIR) / (Green + NIR + 0.001)."""
    return F.try_divide(_d(green) - _d(infrared), _d(green) + _d(infrared) + F.lit(INDEX_EPSILON))
