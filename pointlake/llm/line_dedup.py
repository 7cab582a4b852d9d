"""Removes passages of two or more lines that the corpus has already had.

Every two neighbouring lines are a passage of their own, so a repeated passage of any length is
covered by repeated pairs, wherever it stands and whatever surrounds it. A line goes when it belongs
to a pair that also stands earlier: in a text with a smaller key, or earlier in the same text. A line
whose neighbours are both new always stays, however often it occurs alone.

Blank lines belong to the line before them: they do not part a passage, and a line with only blank
lines around it is no passage. Pairs are compared by SHA-256, which stands for their bytes and keeps
texts out of the shuffle. They are judged on the original texts, and each removed line still stands
at an earlier place. A repeated passage of few words, such as two closing brackets, stays.

All steps are DataFrame expressions. Null texts stay null and texts without a repeated passage stay
as they are. Rows that repeat key and text hold the same places in the corpus: neither counts as the
other's copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_lines(text: Column) -> Column:
    """The lines of a text as an array, each with the blank lines after it; joined by line feeds
    they are the text again. Only the first can be blank."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)", -1)


def line_pairs(text: Column) -> Column:
    """SHA-256 of each line and the next one, at the place of the first; null where there is no pair."""
    lines = content_lines(text)
    return F.zip_with(lines, F.slice(lines, 2, F.size(lines)), lambda line, following: F.when(
        line.rlike(r"\S"), F.unhex(F.sha2(F.concat(line, F.lit("\n"), F.substring_index(following, "\n", 1)), 256))))


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 10) -> DataFrame:
    """``docs`` with every repeated passage of at least ``least_words`` words cut from ``text``; all columns
    and rows stay."""
    identity = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    # the row's hash is taken before the text is unfolded, once per text and not once per line
    placed = docs.select(identity.alias("id"), line_pairs(F.col(text)).alias("pairs")).select(
        "id", F.posexplode("pairs").alias("place", "pair")).where("pair is not null")

    repeated = placed.groupBy("pair").count().where("count > 1").select("pair")
    copies = placed.join(repeated, "pair")
    first = copies.groupBy("pair").agg(F.min(F.struct("id", "place")).alias("first"))
    later = (copies.join(first, "pair").where(F.struct("id", "place") != F.col("first"))
             .groupBy("id").agg(F.array_sort(F.collect_set("place")).alias("places")))

    rows = docs.select(F.struct(*docs.columns).alias("row"), identity.alias("id"), F.col(text).alias("text"))
    joined = rows.join(later, "id", "left").withColumn("lines", F.when(F.col("places").isNotNull(), content_lines(F.col("text"))))
    # a passage begins where the place before it does not belong to a repeated pair
    begins = F.filter("places", lambda place, n: (n == 0) | (F.get("places", n - 1) != place - 1))
    ends = F.filter("places", lambda place, n: ~F.get("places", n + 1).eqNullSafe(place + 1))
    passages = F.zip_with(begins, ends, lambda begin, end: F.sequence(begin, end + 1))
    long = F.filter(passages, lambda places: F.regexp_count(
        F.array_join(F.slice("lines", places[0] + 1, F.size(places)), "\n"), F.lit(r"\S+")) >= least_words)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.flatten(long))
    left = F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n")
    shortened = F.when(F.col("places").isNull(), F.col("text")).otherwise(left)
    return joined.select(*((shortened if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns))
