"""Manifests, listings, word counts and run analytics against DuckDB reference queries."""

import pytest
from pointlake.plans import text as TJ


def test_approx_distinct_words_within_bounds(spark, sf001):
    est = TJ.approx_distinct_words(spark, sf001).first()
    exact = TJ.corpus_stats_job(spark, sf001).first()
    assert est["filtered_words"] == exact["filtered_words"]
    assert abs(est["distinct_words_estimate"] - exact["distinct_words"]) <= 0.05 * exact["distinct_words"]
    assert est["distinct_words_estimate"] <= est["filtered_words"]
    assert TJ.approx_distinct_words(spark, sf001).first() == est


def test_stop_words_are_exact(spark):
    """Stop words match verbatim and remove every copy; other repeats stay."""
    from pointlake.operators.text import remove_stop_words, tokenize, word_count

    lines = spark.createDataFrame([("b", 1, "aa aa bb bb The the"), ("b", 2, "")], "book string, line_no long, line string")
    stops = spark.createDataFrame([("aa",), ("aa",), ("The",), ("the ",)], "word string")
    counts = {r["word"]: r["count"] for r in word_count(remove_stop_words(tokenize(lines, ["book", "line_no"]), stops)).collect()}
    assert counts == {"bb": 2, "the": 2}


def test_tokens_ascii_only(spark):
    from pointlake.operators.text import tokenize

    lines = spark.createDataFrame([("b", 1, "Don't café über a 42 x-ray")], "book string, line_no long, line string")
    words = [r["word"] for r in tokenize(lines, ["book", "line_no"]).orderBy("position").collect()]
    assert words == ["don", "caf", "ber", "ray"]
