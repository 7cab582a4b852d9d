"""Shuffled shards: equal counts, gapless slots, whole rows and a random order, on rows made up for these tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pointlake.llm.sharding import shuffle_into_shards, write_shards

SCHEMA = "doc_id long, text string, bucket string, row int, place string"


def rows_of(count):
    rows = [(n, f"text {n} " * (n % 7), "b", n, "own") for n in range(count)]
    return rows + [(None, None, None, None, None), (1, "", "b", 1, "own"), (2, "long " * 50_000, "b", 2, "own")]


@pytest.mark.parametrize("bucket_bytes", [1 << 30, 4_000])
def test_rows_are_dealt_evenly_and_whole(spark, bucket_bytes):
    rows = rows_of(1_000) + [(7, "the same row " * 20, "b", 7, "own")] * 700
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    placed = shuffle_into_shards(docs, 7, into="dealt", bucket_bytes=bucket_bytes)
    assert placed.columns == [*docs.columns, "dealt"]
    got = placed.collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter(rows)
    counts = Counter(r["dealt"]["shard"] for r in got)
    assert sorted(counts) == list(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r["dealt"]["slot"] for r in got if r["dealt"]["shard"] == shard) == list(range(count))


def test_order_depends_on_seed_and_rows_only(spark):
    docs = spark.createDataFrame(rows_of(2_000), SCHEMA)
    order = lambda df, seed: [r["row"] for r in sorted(
        shuffle_into_shards(df, 3, into="PLACE", seed=seed, bucket_bytes=100_000).collect(), key=lambda r: r["PLACE"])]
    first = order(docs.repartition(5), 1)
    assert first == order(docs.repartition(2), 1) != order(docs, 2)
    known = [n for n in first if n is not None]
    ups = sum(a < b for a, b in zip(known, known[1:]))
    assert abs(ups - len(known) / 2) < 5 * len(known) ** 0.5  # a random order rises about half of the time


def test_written_shards_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame(rows_of(100), SCHEMA)
    placed = shuffle_into_shards(docs, 4)
    write_shards(placed, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    key = ["doc_id", "text", "shard", "slot"]
    assert sorted(map(str, back.select(key).collect())) == sorted(map(str, placed.select(
        "doc_id", "text", "place.shard", "place.slot").collect()))
    assert shuffle_into_shards(docs.where(F.lit(False)), 4).collect() == []
