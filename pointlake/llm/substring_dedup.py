"""Removes every byte run of a given length that the corpus already holds, by induced suffix sorting.

A byte goes when it is covered by a string of ``length`` bytes that also starts earlier: in a text
with a smaller key, or earlier in the same text. Sorting the suffixes at all positions would find
these strings; as in induced sorting, only a sample of suffixes is sorted and the order of the others
follows from it.

* Sample. Of the 32-byte grams inside a string, the one with the smallest hash is its seed. Equal
  strings have equal seeds at equal places, and neighbouring strings share seeds, so about one suffix
  in 35 is sampled. Blocks of documents first ask which seeds occur twice at all; the rest is done.
  Of suffixes with the same bytes around the same seed, a block passes on the earliest: the strings
  of the others start later, so they go without being sorted.
* Sort. Suffix tuples (seed, following bytes, preceding bytes, place) are dealt to shards by seed.
  Spark's shuffle keeps them in sorted, spilled files that are merged on reading, so the corpus may
  be far larger than memory. A shard sorts its tuples by the bytes after and the bytes before the
  seed, and keeps the common-prefix length of neighbours.
* Induction. Two strings that start k bytes before their seeds are equal when the tuples agree in k
  bytes before and ``length`` - k after. Both follow from the common-prefix lengths: for k = 0, 1, ...
  each step gives the classes of equal strings, and in each class all but the earliest are removed.

Strings are judged on the original texts and never cross texts. Null texts are empty. Rows with the
same key hold the same place in the order, so none of them makes the other's copy of a string go.
"""

from __future__ import annotations


from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pointlake.llm import blocks, tokens

GRAM = 32
PIECE = 1 << 20  # positions handled at once; a seed's place within them takes 24 bits
SHARDS = 3  # shards of suffix tuples per block of documents; a tuple takes over 200 bytes
CODES = tokens.mix(np.arange(1, 257, dtype=np.uint64))

SPANS = "block int, part int, tuples binary, runs binary"


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return tokens.powers(PIECE + 256), tokens.powers(PIECE + 256, pow(tokens.FACTOR, -1, 1 << 64))


def seeds(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Hash and position of each seed of one text, with the first and last string that has it."""
    found = []
    for low in range(0, max(len(data) - length + 1, 0), PIECE):
        piece = data[low:low + PIECE + length - 1]
        up, down = _powers()
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(CODES[piece] * up[:len(piece)], out=sums[1:])
        grams = tokens.mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(sums) - GRAM])
        least = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        reach, width = length - GRAM + 1, 1
        while width * 2 <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if reach > width:
            least = np.minimum(least[:width - reach], least[reach - width:])
        begins = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        at = (least[begins] & np.uint64(0xFFFFFF)).astype(np.int64)
        lasts = np.append(begins[1:], len(least)) - 1
        # the smallest of many hashes are all small: spread them over the whole range again
        found.append((tokens.mix(grams[at]), at + low, begins + low, lasts + low))
    if not found:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*found))


def _block_seeds(table: pa.Table, length: int) -> tuple[tokens.Texts, np.ndarray, list[np.ndarray]]:
    """The block's texts in their fixed order, and all seeds with the text each is in."""
    texts = tokens.utf8(table["text"])
    parts = [seeds(texts.data[a:b], length) for a, b in zip(texts.offsets, texts.offsets[1:])]
    text = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    return texts, text, [np.concatenate(column) for column in zip(*parts)]


def _ordered(table: pa.Table) -> pa.Table:
    return table.sort_by([("key", "ascending"), ("print", "ascending")])


def _ask(parts: int, length: int):
    def ask(table: pa.Table) -> pa.Table:
        _, _, (grams, *_) = _block_seeds(table, length)
        keys, counts = np.unique(grams, return_counts=True)
        at = blocks.cut(keys, parts)
        return pa.table({
            "part": pa.array(range(parts), pa.int32()), "block": pa.array([table["block"][0].as_py()] * parts, pa.int32()),
            "grams": [keys[a:b].tobytes() for a, b in zip(at, at[1:])],
            "counts": [blocks.pack(np.minimum(counts[a:b], 2)) for a, b in zip(at, at[1:])]})

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Which of its seeds each block shares with another place."""
    _, totals = blocks.add_up(table["grams"].to_pylist(), table["counts"].to_pylist())
    return pa.table({"block": table["block"], "part": table["part"],
                     "repeated": [np.packbits(t > 1).tobytes() for t in totals],
                     "count": pa.array([len(t) for t in totals], pa.int32())})


def _tuple_type(length: int) -> np.dtype:
    before = length - GRAM
    return np.dtype([("gram", ">u8"), ("after", f"V{length}"), ("before", f"V{before}"), ("most", "u1"), ("least", "u1"),
                     ("key", "<i8"), ("at", "<i8"), ("text", "<i4"), ("block", "<i4")])


def _later_copies(rows: np.ndarray) -> np.ndarray:
    """Which tuples have the seed, bytes and strings of another one that stands earlier."""
    width = rows.dtype.fields["key"][1]
    same = np.ascontiguousarray(rows.view(np.uint8).reshape(len(rows), rows.itemsize)[:, :width])
    group = pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(same)]).dictionary_encode().indices.to_numpy()
    order = np.lexsort((rows["at"], rows["key"], group))
    _, begins, sizes = np.unique(group[order], return_index=True, return_counts=True)
    first = np.empty(len(rows), np.int64)
    first[order] = np.repeat(order[begins], sizes)
    return (rows["key"] != rows["key"][first]) | (rows["at"] != rows["at"][first])


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Byte runs (text, start, end) with those that touch made one; no run may lie inside another."""
    order = np.lexsort((start, text))
    text, start, end = text[order], start[order], end[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] > end[:-1])
    begins = np.flatnonzero(new)
    lasts = np.append(begins[1:], len(text))[:len(begins)] - 1
    return np.column_stack((text[begins], start[begins], end[lasts])).astype("<i8")


def _sample(parts: int, length: int):
    """Suffix tuples of the repeated seeds, packed by shard, and the runs that go without them."""

    def sample(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs, answers = _ordered(docs), answers.sort_by("part")
        texts, text, (grams, at, first, last) = _block_seeds(docs, length)
        repeated = np.concatenate([np.unpackbits(np.frombuffer(r, np.uint8), count=c).astype(bool) for r, c in zip(
            answers["repeated"].to_pylist(), answers["count"].to_pylist())])
        _, place = np.unique(grams, return_inverse=True)
        chosen = np.flatnonzero(repeated[place]) if len(grams) else np.zeros(0, np.int64)
        chosen = chosen[np.argsort(grams[chosen], kind="stable")]
        block = docs["block"][0].as_py()
        keys = docs["key"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        edges = blocks.cut(grams[chosen], parts)
        padded = np.concatenate((np.zeros(length, np.uint8), texts.data, np.zeros(length, np.uint8)))
        packer, packed, copied = zstandard.ZstdCompressor(level=1), [], [chosen[:0]]
        for a, b in zip(edges, edges[1:]):
            own = chosen[a:b]
            rows = np.zeros(len(own), _tuple_type(length))
            start = texts.offsets[text[own]] + at[own] + length
            most, least = at[own] - first[own], at[own] - last[own]
            after = padded[start[:, None] + np.arange(length)]
            after[np.arange(length) >= (length - least)[:, None]] = 0
            before = padded[start[:, None] - 1 - np.arange(length - GRAM)]
            before[np.arange(length - GRAM) >= most[:, None]] = 0
            rows["gram"], rows["most"], rows["least"], rows["block"] = grams[own], most, least, block
            rows["after"] = np.ascontiguousarray(after).view(f"V{length}")[:, 0]
            rows["before"] = np.ascontiguousarray(before).view(f"V{length - GRAM}")[:, 0]
            rows["key"], rows["at"], rows["text"] = keys[text[own]], at[own], text[own]
            if len(own):
                later = _later_copies(rows)
                copied.append(own[later])
                rows = rows[~later]
            packed.append(packer.compress(rows.tobytes()))
        gone = np.concatenate(copied)
        runs = packer.compress(_merged(text[gone], first[gone], last[gone] + length).tobytes())
        return pa.table({"block": pa.array([block] * parts, pa.int32()), "part": pa.array(range(parts), pa.int32()),
                         "tuples": packed,
                         "runs": pa.array([runs if part == block % parts else None for part in range(parts)], pa.binary())})

    return sample


def _classes(gram: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by (gram, bytes), and the bytes each has in common with the one before."""
    width = text.dtype.itemsize
    padded = np.zeros((len(text), -(-width // 8) * 8), np.uint8)
    padded[:, :width] = np.ascontiguousarray(text).view(np.uint8).reshape(len(text), width)
    columns = padded.view(">u8").astype(np.uint64)
    order = np.lexsort((*columns.T[::-1], gram))
    rows = padded[order, :width]
    differs = rows[1:] != rows[:-1]
    common = np.where(differs.any(1), differs.argmax(1), width)
    common[gram[order][1:] != gram[order][:-1]] = -1
    return order, np.concatenate(([-1], common))


def repeated_strings(rows: np.ndarray, length: int) -> np.ndarray:
    """Per tuple and k, whether the string that starts k bytes before the seed starts earlier too.

    ``rows`` are in the order of key and place.
    """
    count = len(rows)
    gram = rows["gram"].astype(np.uint64)
    after, after_common = _classes(gram, rows["after"])
    before, before_common = _classes(gram, rows["before"])
    place = np.cumsum(np.concatenate(([1], (np.diff(rows["key"]) != 0) | (np.diff(rows["at"]) != 0))))
    copies = np.zeros((count, length - GRAM + 1), bool)
    right, left = np.empty(count, np.int64), np.empty(count, np.int64)
    for k in range(length - GRAM + 1):
        own = np.flatnonzero((rows["least"] <= k) & (k <= rows["most"]))
        if not len(own):
            continue
        right[after] = np.cumsum(after_common < length - k)
        left[before] = np.cumsum(before_common < k)
        _, first, same = np.unique(left[own] * (count + 1) + right[own], return_index=True, return_inverse=True)
        copies[own, k] = place[own] > place[own[first]][same]
    return copies


def _induce(length: int):
    """Byte runs of a shard's strings that start earlier elsewhere, for each block."""

    def induce(table: pa.Table) -> pa.Table:
        unpacker = zstandard.ZstdDecompressor()
        rows = np.concatenate([np.frombuffer(unpacker.decompress(t), _tuple_type(length)) for t in table["tuples"].to_pylist()])
        rows = rows[np.lexsort((rows["at"], rows["key"]))]
        if len(rows):
            row, k = np.nonzero(repeated_strings(rows, length))
            start = rows["at"][row] - k
            order = np.lexsort((start, rows["text"][row], rows["block"][row]))
            block, text, start = rows["block"][row][order], rows["text"][row][order], start[order]
        else:
            block = text = start = np.zeros(0, np.int64)
        new = np.ones(len(start), bool)
        new[1:] = (block[1:] != block[:-1]) | (text[1:] != text[:-1]) | (start[1:] > start[:-1] + length)
        begins = np.flatnonzero(new)
        ends = start[np.append(begins[1:], len(start)) - 1] + length if len(start) else start
        runs = np.column_stack((text[begins], start[begins], ends)).astype("<i8")
        edges = np.searchsorted(block[begins], np.unique(table["block"].to_numpy()))
        edges = np.append(edges, len(begins))
        packer = zstandard.ZstdCompressor(level=1)
        found = pa.table({"block": pa.array(np.unique(table["block"].to_numpy()), pa.int32()),
                          "runs": pa.array([packer.compress(runs[a:b].tobytes()) for a, b in zip(edges, edges[1:])], pa.binary())})
        passed_on = table.select(["block", "runs"]).filter(table["runs"].is_valid())
        return pa.concat_tables([found, passed_on.cast(found.schema)])

    return induce


def _remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """The block's texts without the runs found in any shard."""
    docs = _ordered(docs)
    unpacker = zstandard.ZstdDecompressor()
    runs = np.concatenate([np.frombuffer(unpacker.decompress(r), "<i8").reshape(-1, 3) for r in answers["runs"].to_pylist()]
                          or [np.zeros((0, 3), np.int64)])
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    texts = tokens.utf8(docs["text"])
    edges = np.searchsorted(runs[:, 0], np.arange(docs.num_rows + 1))
    kept, spans = [], []
    for n in range(docs.num_rows):
        data = texts.data[texts.offsets[n]:texts.offsets[n + 1]].tobytes()
        own: list[dict[str, int]] = []
        for _, start, end in runs[edges[n]:edges[n + 1]].tolist():
            if own and start <= own[-1]["end"]:
                own[-1]["end"] = max(own[-1]["end"], end)
            else:
                own.append({"start": start, "end": end})
        cuts = [0, *(x for span in own for x in (span["start"], span["end"])), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        spans.append(own)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"key": docs["key"], "kept": pa.array(kept, pa.binary()), "removed": pa.array(spans, kind)})


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100,
                            block_bytes: int = 8 << 20) -> DataFrame:
    """One row per document: the key, ``kept`` (the bytes left) and ``removed`` (spans of bytes cut).

    ``key`` is a whole number; a null key comes first. ``length`` is from 33 to 255.
    """
    rows, parts = blocks.in_blocks(docs, key, text, block_bytes)
    shared = (rows.groupBy("block").applyInArrow(_ask(parts, length), "part int, block int, grams binary, counts binary")
              .groupBy("part").applyInArrow(_answer, "block int, part int, repeated binary, count int"))
    tuples = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_sample(parts * SHARDS, length), SPANS)
    runs = tuples.groupBy("part").applyInArrow(_induce(length), "block int, runs binary")
    kind = docs.schema[key].dataType.simpleString()
    return rows.groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(
        _remove, f"key {kind}, kept binary, removed array<struct<start: bigint, end: bigint>>").withColumnRenamed("key", key)
