"""Shuffles documents into shards of equal row counts, in two passes.

The first pass scatters the rows by seeded hashes into buckets that fit in memory. The second brings every
bucket's rows into a fixed order, shuffles them (Fisher-Yates, seeded by the bucket) and writes them. All
buckets in turn are then one random order of all rows, which is dealt to the shards like cards: the row in
place p goes to shard p mod n and gets slot p div n there. So row counts differ by one at most, slots have
no gaps, and every shard is a random sample of the corpus.

A bucket that is over twice as heavy as planned, its longest text apart, holds a row that repeats very often;
its rows are scattered again, by where they lie in the input. Otherwise the result depends on the rows and
the seed alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointlake.session import broadcast_if_small, cut_lineage, scratch_path


def _shuffled(seed: int):
    def shuffle(bucket: tuple, rows: pa.Table) -> pa.Table:
        by_hash = np.argsort(rows["order"].to_numpy(), kind="stable")
        draw = np.random.default_rng([seed, *(part.as_py() for part in bucket)])
        place = pa.array(np.arange(len(rows)))
        return rows.drop_columns("order").take(pa.array(draw.permutation(by_hash))).append_column("place", place)

    return shuffle


def shuffle_into_buckets(docs: DataFrame, text: str, seed: int, bucket_bytes: int) -> DataFrame:
    """Rows (bucket, part, place, row) written to the checkpoint folder; ``row`` holds the input columns."""
    spark = docs.sparkSession
    values = [F.col(c) for c, kind in docs.dtypes if "map<" not in kind]  # maps cannot be hashed
    weight = F.coalesce(F.octet_length(text), F.lit(0)) + 64
    buckets = int((docs.agg(F.sum(weight)).first()[0] or 0) // bucket_bytes) + 1
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.lit(seed), *values).alias("order"),
                       weight.alias("weight"))
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(buckets)).cast("int"))
    besides_longest = F.sum("weight") - F.max("weight")
    heavy = rows.groupBy("bucket").agg(F.ceil(besides_longest / bucket_bytes).alias("parts")).where("parts > 2").collect()
    part = F.lit(0)
    if heavy:  # at most one for every two full buckets of data
        sizes = spark.createDataFrame([(r["bucket"], r["parts"]) for r in heavy], "bucket int, parts long")
        rows = rows.join(F.broadcast(sizes), "bucket", "left")
        part = F.coalesce(F.pmod(F.xxhash64(F.monotonically_increasing_id()), "parts"), F.lit(0))
    rows = rows.select("bucket", part.cast("int").alias("part"), "order", "row")
    schema = T.StructType([f for f in rows.schema if f.name != "order"]).add("place", "long")
    folder = scratch_path(spark, "shuffled")
    rows.groupBy("bucket", "part").applyInArrow(_shuffled(seed), schema).write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def shuffle_into_shards(docs: DataFrame, shards: int, text: str = "text", into: str = "place", seed: int = 0,
                        bucket_bytes: int = 32 << 20) -> DataFrame:
    """Every row with its random place in a shard: the struct ``into`` holds shard and slot, both from 0.

    All other columns stay, whatever their names; a column already called ``into`` is replaced. A null text
    weighs nothing. ``bucket_bytes`` of text are shuffled in memory at a time; one longer text still is whole.
    """
    shuffled = shuffle_into_buckets(docs, text, seed, bucket_bytes)
    one_row_each = shuffled.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("bucket", "part").rowsBetween(Window.unboundedPreceding, -1)
    begins = cut_lineage(one_row_each.select("bucket", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin")))
    place = F.col("begin") + F.col("place")
    dealt = F.struct((place % shards).cast("int").alias("shard"), F.floor(place / shards).alias("slot"))
    return shuffled.join(broadcast_if_small(begins), ["bucket", "part"]).select(
        *(F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != into.lower()), dealt.alias(into))


def write_shards(placed: DataFrame, folder: str, place: str = "place") -> None:
    """Write one folder per shard, ``shard=0`` and so on; ``slot`` gives the order of its rows.

    Rows are written where they lie, with no further shuffle. An existing folder is an error.
    """
    columns = [F.col(c) for c in placed.columns if c not in (place, "shard", "slot")]
    placed.select(*columns, f"{place}.shard", f"{place}.slot").write.partitionBy("shard").parquet(folder)
