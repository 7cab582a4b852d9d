"""Questions that blocks of documents ask about the whole corpus, and the answers they get back.

Counting n-grams or anchors one row at a time would shuffle billions of tiny rows. Instead a block of
documents (some MB of text) lists its different 64-bit keys once, sorted and packed. The key range is
cut into as many parts as there are blocks; each part adds up what all blocks say about its keys and
answers every block in the order in which it asked. So no task holds more than a block's documents
or a part's keys, and a key that is in every document is listed once per block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(docs: DataFrame, key: str, text: str, block_bytes: int, **more: Column) -> tuple[DataFrame, int]:
    """Rows (block, key, text, print, ...) and the number of blocks.

    ``print`` is a hash of the text; together with the key it gives the rows of a block a fixed order.
    A null text is an empty one.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    value = F.coalesce(F.col(text), F.lit(""))
    own = F.xxhash64(value)
    rows = docs.select(F.pmod(F.xxhash64(F.col(key), own), F.lit(blocks)).cast("int").alias("block"),
                       F.col(key).alias("key"), value.alias("text"), own.alias("print"),
                       *(column.alias(name) for name, column in more.items()))
    return rows, blocks


def cut(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of 64-bit keys begins in sorted ``keys``, and the end."""
    edges = np.array([(k << 64) // parts for k in range(parts)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes as the largest takes; the first byte is that width. Bytes of the
    same rank lie together, since the upper ones are mostly zero and compress well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + planes.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :packed[0]] = planes.T
    return values.view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as the first one and the steps between them."""
    return keys[:1].tobytes() + pack(np.diff(keys)) if len(keys) else b""


def unpack_keys(packed: bytes) -> np.ndarray:
    if not packed:
        return np.zeros(0, np.uint64)
    return np.cumsum(np.append(np.frombuffer(packed, np.uint64, 1), unpack(packed[8:])), dtype=np.uint64)


def add_up(keys: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Total of every different key, and each list's totals in its own order."""
    own = [np.frombuffer(k, np.uint64) for k in keys]
    if not own:
        return np.zeros(0, np.int64), []
    different, place = np.unique(np.concatenate(own), return_inverse=True)
    given = np.concatenate([unpack(c) for c in counts]).astype(np.int64)
    totals = np.zeros(len(different), np.int64)
    np.add.at(totals, place, given)
    return totals, np.split(totals[place], np.cumsum([len(k) for k in own])[:-1])
