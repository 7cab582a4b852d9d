"""Coordinates and ground grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude that still fits a long after truncation.
_LONG_LIMIT = 9.2e18


def xyz_element(xyz: Column, index: int) -> Column:
    """Element ``index`` (0-based) of the coordinate array; null when the array is null or
    too short, never an error."""
    return F.get(xyz, index)


def cell_index(coord: Column, size: float) -> Column:
    """Grid cell of one coordinate: ``coord / size`` truncated toward zero.

    Cell 0 therefore spans (-size, size). Null, NaN or infinite coordinates give null.
    """
    if size is None or not size > 0:
        raise ValueError(f"cell size must be above 0, got {size}")
    q = coord.cast("double") / F.lit(float(size))
    return F.when(~F.isnan(q) & (F.abs(q) < _LONG_LIMIT), q.cast("long"))


def cell_pair(x: Column, y: Column, size: float) -> tuple[Column, Column]:
    """Both cell parts, null together: a point with any null part joins the one null cell."""
    cx, cy = cell_index(x, size), cell_index(y, size)
    both = cx.isNotNull() & cy.isNotNull()
    return F.when(both, cx), F.when(both, cy)
