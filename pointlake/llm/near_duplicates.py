"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A text's fingerprint has 64 bits; each is 1 when it is set in more than half of the XXH64 hashes of
the text's word shingles. Two texts are linked when their fingerprints differ in few bits, and
documents linked directly or through others form a group.

Copies share a fingerprint, so only different fingerprints are compared. They are brought together
by bits: 64 bits are cut into ``max_bits + 2`` blocks, and two fingerprints within ``max_bits`` of
each other agree on at least two whole blocks. Within such a bucket, a table holds each fingerprint's
Hamming distance to 32 reference fingerprints. By the triangle inequality, two fingerprints whose
distances to one reference differ by more than ``max_bits`` cannot be linked; the others are verified
bit by bit. The search walks from fingerprint to fingerprint and leaves out those already reached,
so a group of n gives n - 1 links, and a large group costs little more than reading it.

Texts with fewer words than a shingle have one shingle of all their words. Null texts and texts
without words have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.llm import tokens
from pointlake.llm.components import connected_components
from pointlake.session import cut_lineage

REFERENCES = np.random.default_rng(11).integers(0, 2**64, 32, dtype=np.uint64)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of a text column as a 64-bit integer (the sign is the highest bit)."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array(fingerprints(column, words).view(np.int64))

    return simhash(text)


def fingerprints(column: pa.Array, words: int) -> np.ndarray:
    texts = tokens.utf8(column)
    out = np.zeros(len(texts.offsets) - 1, np.uint64)
    digest = xxhash.xxh64_intdigest
    for k in range(len(out)):
        found = texts.data[texts.offsets[k]:texts.offsets[k + 1]].tobytes().translate(LOWER).split()
        if not found:
            continue
        joined = b" ".join(found)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        last = ends[min(words, len(found)) - 1:]
        hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts.tolist(), last.tolist())),
                             np.uint64, len(last))
        ones = np.zeros(64, np.int64)
        for low in range(0, len(hashes), 1 << 16):
            part = hashes[low:low + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
        out[k] = np.packbits(ones * 2 > len(hashes)).view(">u8")[0]
    return out


def _bucket_keys(max_bits: int) -> Iterator[Column]:
    """One key for each choice of two bit blocks."""
    blocks = max_bits + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << (high - low)) - 1) << low for low, high in zip(cuts, cuts[1:])]
    for number, (a, b) in enumerate(combinations(masks, 2)):
        mask = a | b
        signed = mask - (1 << 64) if mask >> 63 else mask
        yield F.struct(F.lit(number).cast("short").alias("choice"), F.col("fp").bitwiseAND(F.lit(signed)).alias("bits"))


def links(found: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of one bucket which are connected there (a spanning forest)."""
    table = np.bitwise_count(found[:, None] ^ REFERENCES).astype(np.int8)
    left = np.arange(len(found))
    sources, targets, frontier = [], [], []
    while len(left) or frontier:
        if not frontier:
            frontier, left = [left[0]], left[1:]
        own = frontier.pop()
        if not len(left):
            break
        possible = np.abs(table[left, 0] - table[own, 0]) <= max_bits
        possible[possible] = (np.abs(table[left[possible]] - table[own]) <= max_bits).all(1)
        near = np.flatnonzero(possible)
        near = near[np.bitwise_count(found[left[near]] ^ found[own]) <= max_bits]
        if len(near):
            reached = left[near]
            sources.append(np.full(len(reached), own))
            targets.append(reached)
            frontier.extend(reached.tolist())
            left = np.delete(left, near)
    if not sources:
        return (np.zeros(0, np.uint64),) * 2
    return found[np.concatenate(sources)], found[np.concatenate(targets)]


def _link_buckets(max_bits: int):
    """Links of sorted (bucket, fp) rows; a bucket may span several batches."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))

        def flush(choice, bits, fp):
            new = np.ones(len(fp), bool)
            new[1:] = (choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])
            begins = np.flatnonzero(new)
            sizes = np.diff(begins, append=len(fp))
            pairs = begins[sizes == 2]
            pairs = pairs[np.bitwise_count(fp[pairs] ^ fp[pairs + 1]) <= max_bits]
            found = [(fp[pairs], fp[pairs + 1])]
            for begin, size in zip(begins[sizes > 2], sizes[sizes > 2]):
                found.append(links(fp[begin:begin + size], max_bits))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        waiting = [held]
        for batch in batches:
            now = (batch["choice"].to_numpy(), batch["bits"].to_numpy(), batch["fp"].to_numpy().view(np.uint64))
            same = (now[0] == now[0][-1]) & (now[1] == now[1][-1])
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            ends_here = waiting[-1][0][-1:], waiting[-1][1][-1:]
            if cut or (len(ends_here[0]) and (ends_here[0][0] != now[0][0] or ends_here[1][0] != now[1][0])):
                waiting.append(tuple(x[:cut] for x in now))
                yield flush(*(np.concatenate(x) for x in zip(*waiting)))
                waiting = []
            waiting.append(tuple(x[cut:] for x in now))
        if waiting:
            yield flush(*(np.concatenate(x) for x in zip(*waiting)))

    return link


def _grouped(docs: DataFrame, key: str, text: str, words: int, max_bits: int) -> DataFrame:
    """Per document its place (key and a hash of the text), fingerprint, and that of its group."""
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    prints = cut_lineage(docs.select(row.alias("row"), fingerprint(F.col(text), words).alias("fp")))
    distinct = prints.select("fp").distinct()
    buckets = distinct.select("fp", F.explode(F.array(*_bucket_keys(max_bits))).alias("bucket")).select("bucket.*", "fp")
    edges = (buckets.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
             .mapInArrow(_link_buckets(max_bits), "a long, b long"))
    groups = connected_components(edges)
    return prints.join(groups, prints["fp"] == groups["node"], "left").select(
        "row", "fp", F.coalesce("component", "fp").alias("group"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """One row per document: key, fingerprint ``fp`` and ``component``, the smallest key of its group."""
    grouped = _grouped(docs, key, text, words, max_bits)
    smallest = grouped.groupBy("group").agg(F.min("row.key").alias("component"))
    return grouped.join(smallest, "group").select(F.col("row.key").alias(key), "fp", "component")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                     max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest key."""
    kept = _grouped(docs, key, text, words, max_bits).groupBy("group").agg(F.min("row").alias("__row")).select("__row")
    placed = docs.withColumn("__row", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    copies = Window.partitionBy("__row").orderBy("__row")  # rows alike in key and text: one stays
    return (placed.join(kept, "__row").withColumn("__copy", F.row_number().over(copies))
            .where("__copy = 1").select(*docs.columns))
