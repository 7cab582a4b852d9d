"""Brings every asked vector together with every stored one, in blocks that fit in a task's memory.

Both sides stay distributed rows: asked vectors are packed into blocks and stored ones into tiles, one row
each, and every block is sent to every tile. What moves is the tiles once per block and the blocks once per
tile, never single pairs, and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointlake.session import cut_lineage


def finite(vector: str) -> Column:
    """True for a vector that has components, none of them null, NaN or infinite."""
    return (F.size(vector) > 0) & F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The different rows, saved, with ``copies`` and a number ``at`` of their own.

    So a row that repeats very often takes no more room in a tile than any other.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return cut_lineage(counted.withColumn("at", F.monotonically_increasing_id()))


def _packed(rows: DataFrame, number: str, parts: int) -> DataFrame:
    """One row for each of ``parts`` random groups of rows and each vector length."""
    dealt = rows.withColumn(number, F.pmod(F.xxhash64("key", "at"), F.lit(parts)).cast("int"))
    return dealt.groupBy(F.size("vector").alias("length"), number).agg(F.collect_list(F.struct(*rows.columns)).alias("rows"))


def unpacked(table: pa.Table) -> pa.StructArray:
    """The rows of a block or tile."""
    return table["rows"].combine_chunks().flatten()


def search_blocks(asked: DataFrame, stored: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                  block: int, tile: int) -> DataFrame:
    """All results of ``search`` on a block of about ``block`` asked rows and a tile of about ``tile`` stored ones.

    Both tables have the columns key, at and vector. Vectors only meet others of their length. Either table
    given to ``search`` can be empty.
    """
    blocks, tiles = -(-asked.count() // block) or 1, -(-stored.count() // tile) or 1
    left = _packed(asked, "block", blocks).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    right = _packed(stored, "tile", tiles).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pair = ["length", "block", "tile"]
    return left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(search, schema)
