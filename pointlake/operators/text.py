"""Word counting: tokens, stop-word removal, counts and corpus totals.

Everything stays in the JVM: tokens come from a regular expression over the lower-cased
line, stop words leave through a broadcast anti join (the stop list is counted before it
is broadcast), and counts use partial aggregation, so a very frequent word is combined on
every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointlake.functions.text import WORD_PATTERN, words_of
from pointlake.session import broadcast_if_small

# Stop lists are small by nature; above this many distinct words the anti join shuffles.
STOP_LIST_BROADCAST_ROWS = 1_000_000


def tokenize(lines: DataFrame, keys: list[str], line_col: str = "line", pattern: str = WORD_PATTERN) -> DataFrame:
    """One row per word occurrence: ``keys``, 1-based position within the line, word."""
    return lines.select(*keys, F.posexplode(words_of(F.col(line_col), pattern)).alias("__pos", "word")).select(
        *keys, (F.col("__pos") + 1).cast("int").alias("position"), "word")


def stop_list(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct stop words exactly as listed (no trimming or case folding)."""
    return stop_words.select(F.col(col).alias("word")).where(F.col("word").isNotNull()).distinct()


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop every token equal to a stop word; all other tokens, repeats included, stay."""
    stops = broadcast_if_small(stop_list(stop_words), STOP_LIST_BROADCAST_ROWS)
    return tokens.join(stops, "word", "left_anti").select(*tokens.columns)


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences per word."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def one_row(*aggregates: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row, without a join."""
    cols: list[str] = []
    merged = None
    for a in aggregates:
        cols += a.columns
        merged = a if merged is None else merged.unionByName(a, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def line_totals(lines: DataFrame, line_col: str = "line", pattern: str = WORD_PATTERN) -> DataFrame:
    """One row: lines (empty ones included) and words, from one pass without an explode."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.size(words_of(F.col(line_col), pattern))), F.lit(0)).cast("long").alias("words"))


def count_totals(counts: DataFrame) -> DataFrame:
    """One row: filtered_words (sum of the counts) and distinct_words (rows) of word counts."""
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("filtered_words"),
                      F.count(F.lit(1)).alias("distinct_words"))


def corpus_stats(lines: DataFrame, stop_words: DataFrame, line_col: str = "line",
                 pattern: str = WORD_PATTERN) -> DataFrame:
    """lines, words, filtered_words and distinct_words in one row.

    Lines and words come from one pass over the lines (word counts per line, no explode);
    filtered and distinct words from the per-word counts of the kept tokens.
    """
    kept = remove_stop_words(tokenize(lines, [], line_col, pattern), stop_words)
    totals = one_row(line_totals(lines, line_col, pattern), count_totals(word_count(kept)))
    return totals.select("lines", "words", "filtered_words", "distinct_words")


def approx_distinct_words(kept_tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct kept words next to the exact kept-token count.

    The sketch is merged from per-partition sketches and is order-independent, so the same
    input always gives the same estimate; it is capped by the token count.
    """
    return kept_tokens.agg(
        F.approx_count_distinct("word", rsd).alias("__est"), F.count(F.lit(1)).alias("filtered_words")
    ).select(F.least(F.col("__est"), F.col("filtered_words")).cast("long").alias("distinct_words_estimate"),
             "filtered_words")
