"""Nearest vectors by inner product, exact, from int8 tiles with error bounds.

Every vector is rounded to int8 with a scale of its own. The product of a block of queries with a
tile of candidates is one matrix product of small integers (held in float32, where their sums are
exact). How far rounding can move an inner product is bounded by the lengths of the rounding
errors, so each tile product comes with a lower and an upper limit per pair. A pair survives when
its upper limit reaches the query's k-th best lower limit; only survivors are recomputed in double
precision. Each task keeps the k best per query while it reads its candidates, and the tasks' lists
are merged at the end. No pair that belongs to the result can be lost.

Blocks of queries meet tiles of candidates as distributed rows. Vectors that are null, zero, or hold a
null or non-finite component take no part, and vectors are only compared with vectors of the same length.
Rows without a key take no part either. A query is not its own neighbour: rows with its key are left out.
Ties go to the smaller key; repeated candidates each count, and a query that occurs several times gets
its neighbours as often.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.llm.vector_blocks import distinct_rows, finite, search_blocks, unpacked

TILE = 1024
FOUND = ["at", "found", "score"]
EXACT_SUMS = 1040  # components whose int8 products add up exactly in float32


class Vectors:
    """Vectors of one length with their int8 form, scales and rounding-error lengths."""

    def __init__(self, packed: pa.StructArray):
        self.keys, self.numbers, self.copies = (packed.field(name).to_numpy() for name in ("key", "at", "copies"))
        rows = packed.field("vector").flatten().cast(pa.float64()).to_numpy().reshape(len(packed), -1)
        self.rows = rows
        self.scale = np.abs(rows).max(1) / 127
        self.small = np.rint(rows / self.scale[:, None]).astype(np.float32)
        rounded = self.small.astype(np.float64) * self.scale[:, None]
        self.error = np.sqrt(((rows - rounded) ** 2).sum(1))
        self.length = np.sqrt((rows**2).sum(1))

    def part(self, low: int, high: int) -> Vectors:
        out = object.__new__(Vectors)
        out.__dict__ = {name: value[low:high] for name, value in self.__dict__.items()}
        return out


def tile_product(queries: Vectors, tile: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Approximate inner products of every pair and how far each can be off."""
    about = np.zeros((len(queries.keys), len(tile.keys)))
    for low in range(0, queries.small.shape[1], EXACT_SUMS):
        about += queries.small[:, low:low + EXACT_SUMS] @ tile.small[:, low:low + EXACT_SUMS].T
    about *= queries.scale[:, None] * tile.scale
    off = np.outer(queries.length + queries.error, tile.error) + np.outer(queries.error, tile.length)
    return about, off * (1 + 1e-9) + 1e-12 * np.outer(queries.length, tile.length)


class Best:
    """The k best candidates of each query so far."""

    def __init__(self, queries: Vectors, k: int):
        self.queries, self.k = queries, k
        self.score = np.full((len(queries.keys), k), -np.inf)
        self.key = np.full((len(queries.keys), k), np.iinfo(np.int64).max)

    def add(self, tile: Vectors) -> None:
        about, off = tile_product(self.queries, tile)
        own = self.queries.keys[:, None] == tile.keys
        lower = np.where(own, -np.inf, about - off)
        bar = self.score[:, -1]
        if len(tile.keys) >= self.k:
            bar = np.maximum(bar, np.partition(lower, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((about + off >= bar[:, None]) & ~own)
        if not len(row):
            return
        exact = np.einsum("ij,ij->i", self.queries.rows[row], tile.rows[column])
        copies = np.minimum(tile.copies[column], self.k)
        row, column, exact = (np.repeat(part, copies) for part in (row, column, exact))
        touched, row = np.unique(row, return_inverse=True)
        rows = np.concatenate((np.repeat(np.arange(len(touched)), self.k), row))
        scores = np.concatenate((self.score[touched].ravel(), exact))
        keys = np.concatenate((self.key[touched].ravel(), tile.keys[column]))
        order = np.lexsort((keys, -scores, rows))
        begins = np.searchsorted(rows[order], np.arange(len(touched)))
        first = order[begins[:, None] + np.arange(self.k)]
        self.score[touched], self.key[touched] = scores[first], keys[first]


def _search(k: int):
    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asked) or not len(stored):
            return pa.table([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.float64())], FOUND)
        best, tile = Best(Vectors(unpacked(asked)), k), Vectors(unpacked(stored))
        for low in range(0, len(tile.keys), TILE):
            best.add(tile.part(low, low + TILE))
        row, place = np.nonzero(best.score > -np.inf)
        return pa.table([best.queries.numbers[row], best.key[row, place], best.score[row, place]], FOUND)

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding", block: int = 2_048, tile: int = 8_192) -> DataFrame:
    """The ``k`` nearest rows of each row chosen by ``is_query``: query, rank from 1, found, score.

    ``block`` queries meet ``tile`` candidates in one task at a time.
    """
    taking_part = F.col(key).isNotNull() & finite(vector) & F.exists(vector, lambda x: x != 0)
    rows = distinct_rows(vectors.where(taking_part).select(
        F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    queries = rows.where("asks")
    found = search_blocks(queries, rows, _search(k), "at long, found long, score double", block, tile)
    order = Window.partitionBy("at").orderBy(F.desc("score"), "found")
    nearest = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    asked = queries.select("at", F.col("key").alias("query"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return nearest.join(asked, "at").select("query", "rank", "found", "score")
