"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointlake.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has columns ``a`` and ``b``; the result has ``node`` and ``component``. Large-star and
    small-star steps alternate: each node hands its neighbours to the smallest of them, which halves
    distances and needs a number of steps that grows with the logarithm of a component's length.
    Each step is an aggregate and a join on small rows, saved in the checkpoint folder.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges)
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller = larger.distinct()
        low = smaller.groupBy("a").agg(F.min("b").alias("m"))
        linked = smaller.join(low, "a")
        edges = cut_lineage(linked.select("a", F.col("m").alias("b"))
                            .union(linked.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                            .distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = now
