"""Word-count jobs over the book corpus."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake.functions.text import string_length
from pointlake.operators import text as TX
from pointlake.session import scratch_path
from pointlake.sources.tables import read_table
from pointlake.sources.text import write_word_counts

log = logging.getLogger(__name__)


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "corpus_lines")


def _stops(spark, data_dir):
    return read_table(spark, data_dir, "stop_words")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus line split into lower-case ASCII words, one row per occurrence."""
    return TX.tokenize(_lines(spark, data_dir), ["book", "line_no"])


TOKENIZE_LINES_SQL = """
SELECT book, line_no, (u.i)::INTEGER AS position, u.w AS word
FROM corpus_lines, LATERAL (
  SELECT unnest(regexp_extract_all(lower(line), '[a-z][a-z]+')) AS w,
         unnest(generate_series(1, len(regexp_extract_all(lower(line), '[a-z][a-z]+')))) AS i) u
"""


def remove_stop_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the corpus without any stop word."""
    return TX.remove_stop_words(tokenize_lines(spark, data_dir), _stops(spark, data_dir))


REMOVE_STOP_WORDS_SQL = "SELECT * FROM (" + TOKENIZE_LINES_SQL + ") t WHERE word NOT IN (SELECT word FROM stop_words)"


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per remaining word."""
    return TX.word_count(remove_stop_words_job(spark, data_dir))


WORD_COUNT_SQL = "SELECT word, count(*) AS count FROM (" + REMOVE_STOP_WORDS_SQL + ") GROUP BY word"


def corpus_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, words, words after stop-word removal and distinct remaining words."""
    return TX.corpus_stats(_lines(spark, data_dir), _stops(spark, data_dir))


CORPUS_STATS_SQL = """
SELECT (SELECT count(*) FROM corpus_lines) AS lines,
       (SELECT count(*) FROM (""" + TOKENIZE_LINES_SQL + """)) AS words,
       (SELECT count(*) FROM (""" + REMOVE_STOP_WORDS_SQL + """)) AS filtered_words,
       (SELECT count(DISTINCT word) FROM (""" + REMOVE_STOP_WORDS_SQL + """)) AS distinct_words
"""


def word_count_job(spark: SparkSession, data_dir: str, output: str | None = None,
                   replace: bool = False) -> DataFrame:
    """Word counts without stop words, saved as text part files, with corpus totals logged.

    ``output`` receives part files holding one ``('word', count)`` line per word; an
    existing ``output`` is replaced only when ``replace`` is set. By default a fresh folder
    below the checkpoint root is used.
    """
    counts = word_counts(spark, data_dir)
    target = output or scratch_path(spark, "word_counts")
    write_word_counts(counts, target, replace=replace)
    written = spark.read.text(target).select(
        F.regexp_extract("value", r"^\('(.*)', [0-9]+\)$", 1).alias("word"),
        F.regexp_extract("value", r", ([0-9]+)\)$", 1).cast("long").alias("count"))
    # Totals: lines and words from one pass over the lines, the rest from the written counts.
    stats = TX.one_row(TX.line_totals(_lines(spark, data_dir)), TX.count_totals(written)).first()
    log.info("word counts written to %s; lines=%s words=%s filtered=%s distinct=%s", target,
             stats["lines"], stats["words"], stats["filtered_words"], stats["distinct_words"])
    return written


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in characters of every corpus line."""
    return _lines(spark, data_dir).select("book", "line_no", string_length(F.col("line")).alias("length"))


LINE_LENGTHS_SQL = "SELECT book, line_no, length(line)::INTEGER AS length FROM corpus_lines"


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-stop words (HyperLogLog++) and the exact kept-token count."""
    return TX.approx_distinct_words(remove_stop_words_job(spark, data_dir))
