"""Words of Arrow text columns as NumPy arrays: the shared base of the text operators.

A word is a longest run of bytes other than space and the control characters 9 to 13; A-Z count
as a-z. Texts are read as UTF-8 straight from the Arrow buffers, so no Python object is made for
a text or a word. A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

FACTOR = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]


class Texts(NamedTuple):
    """UTF-8 bytes of several texts and where each begins (one more offset than texts)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Per word: the text it is in, its first byte, the byte after its last, and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def utf8(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column without copying more than needed."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64))
    return Texts(np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(texts: Texts, size: int = 1 << 20) -> Iterator[tuple[int, Texts]]:
    """Whole texts in runs of about ``size`` bytes, each with the number of its first text."""
    first, last = 0, len(texts.offsets) - 1
    while first < last:
        until = int(np.searchsorted(texts.offsets, texts.offsets[first] + size, side="right")) - 1
        until = min(max(until, first + 1), last)
        low, high = texts.offsets[first], texts.offsets[until]
        yield first, Texts(texts.data[low:high], texts.offsets[first:until + 1] - low)
        first = until


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (every value keeps a value of its own)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, factor: int = FACTOR) -> np.ndarray:
    """1, factor, factor squared, ... modulo 2^64."""
    out = np.full(max(n, 1), factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first byte and end of every word."""
    data, offsets = texts
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    inside = ~SPACES[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    low, high = offsets[:-1][filled], offsets[1:][filled] - 1
    first[low], last[high] = inside[low], inside[high]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return np.searchsorted(offsets, start, side="right") - 1, start, end


def words(texts: Texts) -> Words:
    """Every word of the texts with a 64-bit hash of its lower-case bytes."""
    parts = []
    for first, part in slices(texts):
        text, start, end = word_spans(part)
        if not len(start):
            continue
        length = end - start
        before = np.cumsum(length) - length
        within = np.arange(before[-1] + length[-1]) - np.repeat(before, length)
        codes = _BYTE_CODES[part.data[within + np.repeat(start, length)]]
        hashes = mix(np.add.reduceat(codes * powers(int(length.max()))[within], before))
        low = texts.offsets[first]
        parts.append((text + first, start + low, end + low, hashes))
    if not parts:
        return Words(*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    return Words(*(np.concatenate(column) for column in zip(*parts)))


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``n`` words that lies within one text."""
    count = len(found.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = found.text[:count] == found.text[n - 1:]
    h = np.zeros(count, np.uint64)
    for k in range(n):
        h = h * np.uint64(FACTOR) + found.hash[k:k + count]
    return found.text[:count][whole], mix(h[whole])
