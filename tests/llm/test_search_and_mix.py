"""Secrets, nearest vectors, source mixing and the pipeline on small rows made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointlake.llm.mixing import mix_sources
from pointlake.llm.nearest import nearest_vectors
from pointlake.llm.secrets import find_secrets, span_text

# Invented credentials, none of which opens anything.
ACCESS, BARE = "AKIA" + "Q7" * 8, "aB3/" * 10


def spans_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r[0]: r[1] for r in find_secrets(docs).select("doc_id", span_text(F.col("spans"))).collect()}


def test_strong_secrets_match_a_plain_search(spark):
    rng = random.Random(9)
    pieces = ["password=", "Token : ", "api_key='", "secret\"=", "AKIA", "AKIAAKIA", "0f" * 9, "abcdefgh", "short", " ", "é😀", "\n",
              "passwd==", "Z9" * 6]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(200)] + [None, "", "token=secret=abcdefgh1"]
    kinds = [("assign", r"(?a:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    got = spans_of(spark, texts)
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        found = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(kinds)
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        strong = [s for s in got[n].split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert strong == [f"{kinds[k][0]}:{a}:{b}" for a, k, b in found]


def test_weak_parts_need_a_complement_nearby(spark):
    far = "word " * 200
    got = spans_of(spark, [BARE, f"{ACCESS} and {BARE}", f"{ACCESS} {far} {BARE}", "user: ann password: abcdefgh1", "user: ann",
                           f"https://db.example/x {ACCESS}", "https://db.example/x"])
    kinds = {n: [s.split(":")[0] for s in spans.split(",") if s] for n, spans in got.items()}
    assert kinds == {0: [], 1: ["access", "bare"], 2: ["access"], 3: ["account", "assign"], 4: [],
                     5: ["endpoint", "access"], 6: []}


def test_repeated_rows_all_return_with_right_places(spark):
    # Texts made up for this test.
    text = f"é user: ann password: abcdefgh1 {ACCESS} {'word ' * 100} {BARE} token=abcdefgh2 {BARE}"
    rows = [(1, text)] * 3 + [(1, "other"), (2, text), (3, None), (3, None), (None, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = [(r[0], r[1]) for r in find_secrets(docs).select("doc_id", span_text(F.col("spans"))).collect()]
    spans = spans_of(spark, [text])[0]
    assert f"access:{text.index(ACCESS)}:{text.index(ACCESS) + len(ACCESS)}" in spans.split(",")
    expected = [(key, spans if value == text else "") for key, value in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(10)
    rows = [(n, [float(np.float32(x)) for x in rng.normal(size=24) * rng.choice([0.01, 1, 50])]) for n in range(300)]
    rows += [(n + 300, rows[n][1]) for n in range(40)]
    odd = [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] * 24), (1060, [None] * 24), (1080, [1.0, 2.0]), (None, [1.0] * 24)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    found = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=7, block=6).collect()
    matrix, keys = np.array([v for _, v in rows]), np.array([n for n, _ in rows])
    for query in range(0, 340, 20):
        scores = matrix @ matrix[query]
        order = [n for n in np.lexsort((keys, -np.round(scores, 9))) if n != query][:7]
        own = sorted((r["rank"], r["found"], r["score"]) for r in found if r["query"] == query)
        assert [f for _, f, _ in own] == order
        assert np.allclose([s for *_, s in own], scores[order])
    assert {r["query"] for r in found} == set(range(0, 340, 20))


def test_repeated_queries_and_candidates(spark):
    rng = np.random.default_rng(11)
    rows = [(n, rng.normal(size=8).tolist()) for n in range(100)]
    rows += [rows[0]] * 2 + [(0, rows[1][1])] + [rows[7]] * 30
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = sorted(tuple(r) for r in nearest_vectors(vectors, F.col("vec_id") == 0, k=5, tile=30).select("query", "rank", "found").collect())
    expected = []
    for key, query in rows:
        others = sorted((-float(np.dot(query, v)), n) for n, v in rows if n != 0)
        expected += [(0, rank, n) for rank, (_, n) in enumerate(others[:5], 1) if key == 0]
    assert len(got) == 20 and got == sorted(expected)


def test_no_vector_to_search(spark):
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


@pytest.mark.parametrize("share", [0.5, 1.5])
def test_sources_come_near_their_targets(spark, share):
    rng = random.Random(11)
    rows = [(n, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", "É", None]), "own", 0) for n in range(3000)]
    rows += [(5000, None, "a", "x", 1), (5001, "w", None, "x", 1), (5001, "w", None, "x", 1), (5002, "", "only empty", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, `__plan` int")
    mixed = mix_sources(docs, total_share=share)
    assert mixed.columns == [*docs.columns, "mix"]
    got = mixed.select("doc_id", "source", "mix.*").collect()
    assert len(got) == len(rows)
    assert sorted(map(str, mix_sources(docs.repartition(3), total_share=share).collect())) == sorted(map(str, mixed.collect()))
    sizes, targets, taken = {}, {}, {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        targets[r["source"]] = r["target"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        assert r["copies"] <= 2
    assert abs(sum(targets.values()) - share * sum(sizes.values())) < 1e-6
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-9 and abs(taken[source] - target) <= 40
    free = [s for s in targets if targets[s] < 2 * sizes[s] - 1e-6]
    weights = dict(zip([*sorted(s for s in targets if s is not None), None], (5, 2, 1, 5, 2, 1)))
    assert len({round(targets[s] / weights[s], 6) for s in free}) <= 1


def test_pipeline_on_odd_and_empty_tables(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(12)
    item = " ".join(f"item{k}" for k in range(12))
    fresh = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))
    copied = fresh()
    rows = [(n, fresh() + (" blarg" if n < 40 else ""), "en", "s", 1) for n in range(100)]
    rows += [(200, copied, "en", "s", 1), (201, copied, "en", "s", 1), (202, f"{fresh()} {item} {fresh()}", None, None, None),
             (203, None, None, None, None), (None, fresh(), "en", "s", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, docs in (("odd", rows), ("empty", [])):
        folder = str(tmp_path / name)
        spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
        labels = [(n, 1, int(n < 40)) for n in range(0, 100, 2)] if docs else []
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        kept = [r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()]
        if docs:
            assert not set(kept) & {*range(40), 201, 202} and set(kept) >= {*range(40, 100), 200, None}
        else:
            assert kept == []
