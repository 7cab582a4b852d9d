"""Mixes sources to target sizes by thresholds on a hash, without sorting any document.

Every document has a fixed pseudo-random place between 0 and 1, from a hash of its key and text. A
source that should give 1.3 times its size gives every document once, and those whose place lies
below a threshold once more. The threshold comes from histograms: sizes are summed by source and
range of places, the range in which the budget runs out is found, and only that range is divided
again, until it holds a single place. Because thresholds grow with the budget, a larger budget
keeps all that a smaller one takes.

The result depends on the rows alone, so reruns agree. Rows that repeat key and text share a place
and are taken together, as are the few others of one source that share a place by chance. A null text has size 0 and a null source is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.session import broadcast_if_small, cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12
PLACE_BITS = 36


def word_size(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Targets per source from (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share ``total_share`` of all
    sizes. None goes above ``most`` times its size; the excess is shared again by weight. Sources are
    ranked by the level at which they reach their limit, so one pass over that ranking solves it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    upward = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = upward.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(total_share))
    left = budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / weight_left)
    # the first source that stays below its limit sets the level for all that follow
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return level.select("source", "source_size", F.coalesce(
        F.least("limit", free * F.col("weight")), F.col("limit")).alias("target"))


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the place below which sizes add up closest to its ``extra`` budget.

    ``rows`` has source, place (``PLACE_BITS`` bits) and size; ``budgets`` has source and extra.
    """
    state = budgets.select("source", F.lit(0).cast("long").alias("low"), F.col("extra").cast("double").alias("extra"))
    for shift in range(PLACE_BITS - RANGE_BITS, -1, -RANGE_BITS):
        above = shift + RANGE_BITS
        here = (F.shiftright("place", above) == F.shiftright("low", above)) if above < PLACE_BITS else F.lit(True)
        histogram = (rows.alias("r").join(state.alias("s"), F.expr("r.source <=> s.source"))
                     .where(here)
                     .groupBy("r.source", F.shiftright("place", shift).alias("range")).agg(
                         F.sum("size").alias("size"), F.first("low").alias("low"), F.first("extra").alias("extra")))
        upto = Window.partitionBy("source").orderBy("range")
        filled = histogram.withColumn("sum", F.sum("size").over(upto))
        boundary = (filled.where(F.col("sum") > F.col("extra")).groupBy("source").agg(
            F.min_by(F.struct("range", (F.col("extra") - F.col("sum") + F.col("size")).alias("extra"),
                              F.col("size").alias("last")), "range").alias("b")))
        refined = boundary.select("source", F.shiftleft("b.range", shift).alias("low"), "b.extra", "b.last")
        state = cut_lineage(refined)
    # one place is left in the boundary range: take it when that comes closer to the budget
    return state.select("source", F.when(F.col("extra") * 2 >= F.col("last"), F.col("low") + 1)
                        .otherwise(F.col("low")).alias("threshold"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                into: str = "mix", **goals) -> DataFrame:
    """Add to every document how often the mix takes it.

    The added struct ``into`` holds size, source_size, target (both of its source) and copies. Other
    columns stay, whatever their names; one already called ``into`` is replaced. ``goals`` go to :func:`source_targets`.
    """
    place = F.shiftrightunsigned(F.xxhash64(key, text), 64 - PLACE_BITS)
    rows = cut_lineage(docs.select(F.col(source).alias("source"), place.alias("place"),
                                   word_size(F.col(text)).alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes, **goals).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)))
    extra = targets.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("extra"))
    limits = thresholds(rows, extra).withColumnRenamed("source", "of")
    plan = targets.join(limits, F.expr("source <=> of"), "left").select(
        F.struct("source", "source_size", "target", "passes",
                 F.coalesce("threshold", F.lit(0)).alias("threshold")).alias("plan"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"), place.alias("place"),
                       word_size(F.col(text)).alias("size"))
    once_more = (F.col("place") < F.col("plan.threshold")).cast("long")
    mixed = rows.join(broadcast_if_small(plan, 100_000), F.expr("source <=> plan.source"))
    return mixed.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != into.lower()), F.struct(
        "size", "plan.source_size", "plan.target", (F.col("plan.passes") + once_more).alias("copies")).alias(into))
