"""Near duplicates, repeated lines, repeated strings and benchmark items against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import functions as F

from pointlake.llm.components import connected_components
from pointlake.llm.decontamination import contained_items
from pointlake.llm.line_dedup import remove_repeated_chunks
from pointlake.llm.near_duplicates import keep_one_of_each, near_duplicate_groups
from pointlake.llm.substring_dedup import _answer, _ask, _sample, _tuple_type, remove_repeated_strings


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(words))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(4)
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (1, 0)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    real = [(a, b) for a, b in links if a != b]
    assert got == roots({n for link in real for n in link}, real)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_near_duplicate_groups_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, "One"), (4, "one"), (5, "é " * 3)]
    for n in range(10, 60):
        text = prose(rng, 300)
        rows.append((n, text))
        for copy in range(rng.choice([0, 0, 1, 6])):
            words = text.split()
            words[rng.randrange(300)] = "changed"
            rows.append((n + 100 * (copy + 1), " ".join(words)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["fp"] % 2**64, r["component"]) for r in near_duplicate_groups(docs).collect()}
    prints = {key: simhash(text) for key, text in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = roots(prints, pairs)
    assert len(pairs) > 50
    assert got == {key: (prints[key], groups[key]) for key in prints}

    repeated = docs.union(docs.limit(20)).withColumn("fp", F.lit("own"))
    kept = keep_one_of_each(repeated)
    assert kept.columns == repeated.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_repeated_strings_are_those_of_brute_force(spark):
    rng = random.Random(6)
    passages = [prose(rng, 60) for _ in range(4)]
    rows = [(n, prose(rng, 20) + rng.choice(passages)[rng.randrange(30):] + prose(rng, 20)) for n in range(30)]
    rows += [(50, None), (51, ""), (52, "z" * 500), (53, "ab" * 300), (54, "é" * 90 + "ab" * 100), (55, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_strings(docs, block_bytes=2_000).collect()}

    seen = set()
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = set()
        for start in range(len(data) - 99):
            string = data[start:start + 100]
            if string in seen:
                gone.update(range(start, start + 100))
            seen.add(string)
        assert got[key] == bytes(c for n, c in enumerate(data) if n not in gone), key


def test_a_block_passes_on_one_suffix_per_context():
    def passed_on(copies):
        text = prose(random.Random(12), 400)
        docs = pa.table({"key": pa.array(range(copies), pa.int64()), "print": pa.array(range(copies), pa.int64()),
                         "text": [text] * copies, "block": pa.array([0] * copies, pa.int32())})
        sampled = _sample(1, 100)(docs, _answer(_ask(1, 100)(docs)))
        unpacked = zstandard.ZstdDecompressor().decompress(sampled["tuples"][0].as_py())
        return len(np.frombuffer(unpacked, _tuple_type(100)))

    assert passed_on(200) == passed_on(2) > 0


def test_repeated_line_chunks(spark):
    rng = random.Random(7)
    passage = [prose(rng, 12) for _ in range(30)]
    first = [prose(rng, 5) for _ in range(6)] + passage + [prose(rng, 5)]
    second = [prose(rng, 5) for _ in range(3)] + passage + [prose(rng, 5) for _ in range(4)]
    clean = "\n".join(prose(rng, 6) for _ in range(20)) + "\n\nn\nc\n"
    single = passage[4]
    rows = [(1, "\n".join(first), "a"), (2, "\n".join(second), "b"), (3, clean, "c"), (4, single, "d"), (5, None, "e"),
            (6, "", "f"), (3, clean, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string")
    got = remove_repeated_chunks(docs)
    assert got.columns == docs.columns and got.count() == len(rows)
    texts = {r["doc_id"]: r["text"] for r in got.collect()}
    assert {n: texts[n] for n in (1, 3, 4, 5, 6)} == {1: rows[0][1], 3: clean, 4: single, 5: None, 6: ""}
    left = texts[2].split("\n")
    assert left[:3] == second[:3] and left[-3:] == second[-3:]
    assert len([line for line in left if line in passage]) < 15


def test_short_repeated_passages_inside_different_texts(spark):
    rng = random.Random(9)
    rows, expected = [], {}
    for size in range(1, 7):
        for n in range(5):
            passage = [prose(rng, 8) for _ in range(size)]
            around = [[prose(rng, 8) for _ in range(3)] for _ in range(4)]
            key, blank = 100 * size + 2 * n, "\n\n" if n == 4 else "\n"
            rows += [(key, blank.join(around[0] + passage + around[1])), (key + 1, blank.join(around[2] + passage + around[3]))]
            expected[key] = rows[-2][1]
            expected[key + 1] = rows[-1][1] if size == 1 else blank.join(around[2] + around[3])
    rows += [(900, "\n \none\n\n\ntwo\n\n"), (901, "\n \none\n\n\nthree\n\n"), (902, "x\ny\nz\nx\ny\nw")]
    expected |= {900: rows[-3][1], 901: rows[-2][1], 902: "x\ny\nz\nw"}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r["doc_id"]: r["text"] for r in remove_repeated_chunks(docs, least_words=1).collect()} == expected


def test_passages_of_few_words_stay(spark):
    rng = random.Random(10)
    passage = [prose(rng, 4) for _ in range(3)]
    code = [f"if {prose(rng, 3)} {{\n{prose(rng, 3)}\n}}\n}}\n{prose(rng, 2)}" for _ in range(3)]
    rows = [(n, text, "own", 1, 2) for n, text in enumerate([*code, "\n".join([*passage, "}", "}"]), "\n".join(["}", "}", "new", *passage])])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `__later` string, lines int, places int")
    got = remove_repeated_chunks(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [*rows[:4], (4, "}\n}\nnew", "own", 1, 2)]


def test_benchmark_items_found_by_containment(spark):
    rng = random.Random(8)
    items = [(n, prose(rng, rng.randint(2, 40))) for n in range(30)] + [(90, None), (91, ""), (92, "a b c d E")]
    rows = [(0, None), (1, ""), (2, "x A b c d e y")]
    for n in range(10, 70):
        words = items[n % 30][1].split()
        for _ in range(n % 4):
            words[rng.randrange(len(words))] = "other"
        rows.append((n, prose(rng, rng.choice([5, 3000])) + " " + " ".join(words) + "\n" + prose(rng, 5)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}

    expected = {(doc, item) for doc, text in rows for item, wanted in items
                if shingles(wanted) and len(shingles(wanted) & shingles(text)) >= 0.8 * len(shingles(wanted))}
    assert len(expected) > 15
    for block in (16 << 20, 400):
        found = docs.select("doc_id", F.explode(contained_items(F.col("text"), benchmark, block_bytes=block)).alias("f"))
        assert {(r["doc_id"], r["f"]["item"]) for r in found.collect()} == expected
