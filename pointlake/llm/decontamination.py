"""Finds benchmark items inside documents by MinHash containment.

Items and documents are compared as sets of five-word shingles. An item is found in a document when
at least 80 % of the item's shingles occur there, however long the document is.

Items are partitioned by their number of shingles, n. An item keeps only a sketch: its
n - ceil(0.8 n) + 1 smallest shingle hashes. A document that holds 80 % of the item lacks fewer
shingles than the sketch has, so it must share at least one of them: the search misses nothing.
Each document then needs one pass against the sketches, and every candidate pair is verified by
counting the item's shingles that the document contains.

The items are broadcast in blocks of a fixed number of bytes; a larger benchmark takes more blocks
and never a larger broadcast. Null texts, and items and documents of fewer than five words, have no
shingles and are never part of a pair. Repeated items and documents each give their own pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake.llm import tokens

WORDS = 5
CONTAINED = 0.8


class ItemSketches:
    """Shingles of a block of items: the sketches to search with and the full sets to verify with."""

    def __init__(self, items: pa.Array):
        own, hashes = tokens.shingles(tokens.words(tokens.utf8(items)), WORDS)
        order = np.lexsort((hashes, own))
        own, hashes = own[order], hashes[order]
        new = np.ones(len(own), bool)
        new[1:] = (own[1:] != own[:-1]) | (hashes[1:] != hashes[:-1])
        own, hashes = own[new], hashes[new]
        self.sizes = np.bincount(own, minlength=len(items))
        self.needed = np.ceil(self.sizes * CONTAINED - 1e-9).astype(int)
        begins = np.cumsum(self.sizes) - self.sizes
        rank = np.arange(len(own)) - begins[own]
        in_sketch = rank <= (self.sizes - self.needed)[own]
        self.by_hash, self.by_hash_item = self._sorted(hashes, own)
        self.sketch, self.sketch_item = self._sorted(hashes[in_sketch], own[in_sketch])

    @staticmethod
    def _sorted(hashes: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(hashes, kind="stable")
        return hashes[order], items[order]

    @staticmethod
    def _matches(table: np.ndarray, items: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in ``hashes`` and item of every equal pair."""
        low, high = np.searchsorted(table, hashes, "left"), np.searchsorted(table, hashes, "right")
        hit = np.flatnonzero(high > low)
        times = (high - low)[hit]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(hit, times), items[np.repeat(low[hit], times) + within]

    def search(self, column: pa.Array) -> list[list[tuple[int, float]]]:
        """For each text the (item number, contained share) pairs found."""
        found: list[list[tuple[int, float]]] = [[] for _ in range(len(column))]
        for first, part in tokens.slices(tokens.utf8(column)):
            own, hashes = tokens.shingles(tokens.words(part), WORDS)
            if not len(own) or not len(self.sketch):
                continue
            hit = self.sketch[np.minimum(np.searchsorted(self.sketch, hashes), len(self.sketch) - 1)] == hashes
            candidates = np.unique(own[hit])
            for text in candidates:
                low, high = np.searchsorted(own, (text, text + 1))
                present = np.unique(hashes[low:high])
                _, wanted = self._matches(self.sketch, self.sketch_item, present)
                _, items = self._matches(self.by_hash, self.by_hash_item, present)
                shared = np.bincount(items, minlength=len(self.sizes))
                for item in np.unique(wanted):
                    if shared[item] >= self.needed[item]:
                        found[text + first].append((int(item), shared[item] / self.sizes[item]))
        return found


def item_blocks(items: DataFrame, key: str, text: str, block_bytes: int) -> Iterator[pa.Table]:
    """The items in blocks of about ``block_bytes`` of text, chosen by a hash of the whole row."""
    items = items.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    for k in range(blocks):
        yield items.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == k).toArrow()


def contained_items(text: Column, items: DataFrame, key: str = "item_id", item_text: str = "text",
                    block_bytes: int = 16 << 20) -> Column:
    """For a text column, the array of (item, containment) found in each text, by item."""
    context = SparkSession.active().sparkContext
    columns = []
    kind = items.schema[key].dataType.simpleString()
    for block in item_blocks(items, key, item_text, block_bytes):
        shared = context.broadcast((ItemSketches(block["text"]), block["key"].combine_chunks()))
        columns.append(_search(shared, kind)(text))
    return F.array_sort(reduce(lambda a, b: F.concat(a, b), columns))


def _search(shared, kind: str):
    @F.arrow_udf(f"array<struct<item: {kind}, containment: double>>")
    def search(column: pa.Array) -> pa.Array:
        sketches, keys = shared.value
        found = sketches.search(column)
        flat = [pair for pairs in found for pair in pairs]
        pairs = pa.StructArray.from_arrays(
            [keys.take(pa.array([item for item, _ in flat], pa.int64())),
             pa.array([share for _, share in flat], pa.float64())], ["item", "containment"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pairs)

    return search
