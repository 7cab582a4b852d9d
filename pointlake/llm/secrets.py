"""Finds credentials in text, linking the parts of multipart credentials.

Strong parts are reported wherever they stand: assigned secrets (``password = ...``), access key
identifiers and long hexadecimal strings. Weak parts look harmless alone: a bare 40-character key, a
service address or an account name. A weak part is reported only when a complementary part lies
within ``scope`` characters in the same text:

==========  =============================================  ======================
kind        what it is                                     needs nearby
==========  =============================================  ======================
bare        40 characters of a base64 alphabet             access
endpoint    a web, database or message-queue address       access or assign
account     a name assigned to user, username or login     assign
==========  =============================================  ======================

The join works on scopes: the strong parts of each stretch of ``scope`` characters are reduced to
their first and last position, and each weak part meets its own and the two neighbouring stretches.
So a text with thousands of parts gives as many rows, never pairs of them.

Everything runs as DataFrame expressions. Spans count characters (code points), end exclusive. Null
and empty texts have no spans. Every row comes back: rows that repeat key and text are searched once
and returned as often as they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.session import cut_lineage

ASSIGNED = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

# kind, pattern, group whose length counts, least length
STRONG = [
    ("assign", ASSIGNED, 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# kind, pattern, the strong kinds that complement it
WEAK = [
    ("bare", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", ("access",)),
    ("endpoint", r"(?i:https?|s3a?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D\"'<>]+",
     ("access", "assign")),
    ("account", r"(?i:(?<![a-z])(?:user|username|login))\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]+", ("assign",)),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]


def _matches(text: Column, number: int, pattern: str) -> Column:
    """All leftmost non-overlapping matches as (kind number, found, characters since the last match)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.transform(F.arrays_zip(found.alias("found"), gaps.alias("gap")), lambda m: F.struct(
        F.lit(number).alias("kind"), m["found"].alias("found"), m["gap"].alias("gap")))
    return F.when(text.rlike(pattern), matches).otherwise(F.array().cast(
        "array<struct<kind:int,found:string,gap:int>>"))


def _parts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every strong and weak part as (row, kind, start, end); a text without parts has one null part.

    The text is split at the matches of a kind; the lengths of gaps and matches add up to positions.
    Equal rows are one ``row`` with their number as ``copies``, so that no gap is added twice.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    every = F.concat(*(_matches(value, n, pattern) for n, (_, pattern, *_) in enumerate(STRONG + WEAK)))
    matches = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(value).alias("text")).alias("row"),
                          every.alias("matches")).select("row", F.posexplode_outer("matches").alias("place", "m"))
    matches = matches.groupBy("row", "place", "m").agg(F.count("*").alias("copies")).select(
        F.struct("row.key", "row.text", "copies").alias("row"), "place", "m")
    upto = Window.partitionBy("row", "m.kind").orderBy("place")
    end = F.sum(F.col("m.gap") + F.coalesce(F.length("m.found"), F.lit(0))).over(upto)
    parts = matches.select("row", "m.kind", "m.found", end.cast("int").alias("end"))
    long_enough = F.lit(True)
    for number, (_, pattern, group, least) in enumerate(STRONG):
        long_enough &= (F.col("kind") != number) | (F.length(F.regexp_extract("found", pattern, group)) >= least)
    real = F.col("found").isNotNull() & long_enough
    return parts.select("row", F.when(real, F.col("kind")).alias("kind"),
                        F.when(real, F.col("end") - F.length("found")).alias("start"),
                        F.when(real, F.col("end")).alias("end")).distinct()


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 300) -> DataFrame:
    """One row per document: the key, and ``spans``, an array of (start, kind, end) in text order.

    ``kind`` is the position of the kind's name in ``KINDS``.
    """
    parts = cut_lineage(_parts(docs, key, text)).withColumn("stretch", F.floor(F.col("start") / scope))
    is_strong = F.col("kind") < len(STRONG)

    # the strong parts of a stretch, offered to it and its two neighbours
    offered = (parts.where(is_strong).groupBy("row", "stretch", "kind")
               .agg(F.min("start").alias("first"), F.max("start").alias("last"))
               .select("row", F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)).alias("stretch"),
                       F.col("kind").alias("by"), "first", "last"))
    complements = F.lit(False)
    for number, (_, _, kinds) in enumerate(WEAK, len(STRONG)):
        complements |= (F.col("kind") == number) & F.col("by").isin([KINDS.index(k) for k in kinds])
    near = F.least(F.abs(F.col("first") - F.col("start")), F.abs(F.col("last") - F.col("start"))) <= scope
    linked = (parts.where(~is_strong).join(offered, ["row", "stretch"]).where(near & complements)
              .select("row", "kind", "start", "end").distinct())

    # weak parts count only when linked, but their text keeps its row
    span = F.struct("start", "kind", "end")
    found = parts.select("row", F.when(is_strong, span).alias("span")).union(linked.select("row", span))
    return (found.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
            .select(F.col("row.key").alias(key),
                    F.explode(F.array_repeat("spans", F.col("row.copies").cast("int"))).alias("spans")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
