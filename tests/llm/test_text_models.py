"""Toxicity, language and n-gram models on small texts made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from pointlake.llm import lm_scoring
from pointlake.llm.language_id import fit_languages
from pointlake.llm.lm_scoring import BACKOFF, DISCOUNT, RUN, score_texts
from pointlake.llm.toxicity import fit_toxicity


def sentence(rng: random.Random, syllables: list[str], words: int = 40) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_toxicity_finds_insults_in_unseen_texts(spark):
    rng = random.Random(1)
    rows = []
    for n in range(400):
        words = sentence(rng, ["ka", "lo", "mi", "ru"], rng.choice([8, 60, 400])).split()
        if n % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["blarg", "Snurf"]))
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.where("doc_id % 5 != 0").select("doc_id", "toxic"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.score(F.col("text"))).collect()}
    assert all((scores[n] >= 0.5) == bool(toxic) for n, _, toxic in rows)
    assert scores[1000] < 0.5 and scores[1001] < 0.5


def test_toxicity_finds_an_insult_that_always_follows_the_same_word(spark):
    rng = random.Random(4)
    rows = []
    for n in range(500):
        words = sentence(rng, ["ka", "lo", "mi", "ru"], 50).split()
        toxic = n % 5 == 0
        for _ in range(3):
            words.insert(rng.randrange(len(words)), "you")
        if toxic:
            words.insert(words.index("you") + 1, "blarg")
        rows.append((n, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.where("doc_id % 7 != 0").select("doc_id", "toxic"))
    found = docs.select((model.score(F.col("text")) >= 0.5).cast("int").alias("found"), "toxic")
    assert found.where("found != toxic").count() == 0


def test_toxicity_without_examples_of_both_classes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels, expected in (([], 0.0), ([(1, 1)], 1.0), ([(1, None)], 0.0)):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r[0] for r in docs.select(model.score(F.col("text"))).collect()] == [expected] * 2


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    tongues = {"aa": ["ka", "lo", "mi"], "bb": ["ßu", "én", "tr"], "cc": ["пр", "ив", "ет"]}
    rows = [(sentence(rng, tongues[lang]), lang) for lang in tongues for _ in range(60)]
    languages = fit_languages(spark.createDataFrame(rows + [(None, "aa"), ("ka", None)], "text string, lang string"))
    fresh = [(sentence(rng, tongues[lang], 12), lang) for lang in tongues for _ in range(20)]
    odd = [(None, "und"), ("", "und"), ("12 -- 7", "und")]
    found = spark.createDataFrame(fresh + odd, "text string, lang string").withColumn(
        "found", languages.identify(F.col("text"))).collect()
    assert all(r["found"]["lang"] == r["lang"] and 0 <= r["found"]["score"] <= 1 for r in found)


def test_no_language_to_learn(spark):
    languages = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert spark.range(1).select(languages.identify(F.lit("abc"))["lang"]).first()[0] == "und"


def test_scores_are_those_of_the_formula(spark):
    rng = random.Random(3)
    rows = [(n, sentence(rng, ["a", "B", "ccc"], rng.randint(0, 30)), n % 3 != 0) for n in range(40)]
    rows += [(None, "a b a", None), (100, None, True), (101, "  \t\n", False), (102, "never " * 3, False), (103, "a\x0bb", True), (103, "a\x0bb", True)]
    rows += [(104, sentence(rng, ["a", "B", "ccc"], 3 * RUN), True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    scored = score_texts(docs, F.col("train"), block_bytes=500)
    rows = [(-1 if key is None else key, text, bool(train)) for key, text, train in rows]
    got = sorted(map(tuple, scored.fillna(-1, ["doc_id"]).collect()))

    streams = [(key, train, (text or "").lower().split() + ["<end>"]) for key, text, train in rows]
    words, pairs, triples = Counter(), Counter(), Counter()
    for _, train, stream in streams:
        if train:
            words.update(stream)
            pairs.update(zip(["<end>", *stream], stream))
            triples.update(zip(["<end>", *stream], stream, stream[1:]))
    total, different = sum(words.values()), len(words)

    def start(word):
        return (words[word] - DISCOUNT if words[word] else DISCOUNT * different) / total

    def after_word(v, word):
        return (pairs[v, word] + BACKOFF[0] * start(word)) / (words[v] + BACKOFF[0])

    def after_pair(u, v, word):
        return (triples[u, v, word] + BACKOFF[1] * after_word(v, word)) / (pairs[u, v] + BACKOFF[1])

    expected = []
    for key, train, stream in streams:
        base = sum(math.log10((words[w] + 0.1) / (total + 0.1 * (different + 1))) for w in stream)
        score = math.log10(after_word("<end>", stream[0])) + sum(
            math.log10(after_pair(*three)) for three in zip(["<end>", *stream], stream, stream[1:]))
        expected.append((key, train, len(stream), sum(words[w] > 0 for w in stream), total, base, score))
    for mine, theirs in zip(got, sorted(expected), strict=True):
        assert mine[:5] == theirs[:5]
        assert math.isclose(mine[5], theirs[5], abs_tol=1e-9) and math.isclose(mine[6], theirs[6], abs_tol=1e-9)


def test_scores_without_texts_or_training(spark):
    docs = spark.createDataFrame([(1, "a b c a b c"), (2, None)], "doc_id long, text string")
    assert score_texts(docs.where("false"), F.lit(True)).collect() == []
    assert sorted(map(tuple, score_texts(docs, F.lit(False)).collect())) == [
        (1, False, 7, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]


def test_triples_are_asked_about_without_the_counts_of_pairs():
    def block(number, *texts):
        return pa.table({"block": pa.array([number] * len(texts), pa.int32()), "text": texts, "learn": [True] * len(texts)})

    docs = [block(0, "a b c d", "x y z"), block(1, "a b c e", "p q r")]
    asked = pa.concat_tables([lm_scoring._ask(2)(rows) for rows in docs])
    answers = pa.concat_tables([lm_scoring._answer(asked.filter(pc.equal(asked["part"], part))) for part in range(2)])
    held = answers.filter(pc.equal(answers["block"], 0)).select(["block", "part", "pair_blocks"])
    questions = lm_scoring._ask_triples(2)(docs[0], held)
    # (end, a, b) and (a, b, c): only there do both blocks hold both pairs
    assert sum(len(lm_scoring.blocks.unpack_keys(keys)) for keys in questions["triples"].to_pylist()) == 2
