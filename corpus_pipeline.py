"""Turns raw documents into a training mix: five stages, each saved before the next one starts.

``run(spark, data_dir)`` reads ``documents`` (with ``labels`` and ``benchmark``) from a folder of
tables. Every stage takes all documents that the one before has kept. Its result is written as
Parquet below ``spark.checkpoint.dir``, so a lost executor costs at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake.llm.decontamination import contained_items
from pointlake.llm.line_dedup import remove_repeated_chunks
from pointlake.llm.mixing import mix_sources
from pointlake.llm.near_duplicates import keep_one_of_each
from pointlake.llm.toxicity import fit_toxicity
from pointlake.session import scratch_path
from pointlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the labelled examples suggest are not toxic."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of several lines that an earlier document, or an earlier part, already has."""
    return remove_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return docs.where(F.size(contained_items(F.col("text"), read_table(spark, data_dir, "benchmark"))) == 0)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with ``mix_copies``: how often each is used in training."""
    mixed = mix_sources(docs, into="mix_copies").where("mix_copies.copies > 0")
    return mixed.withColumn("mix_copies", F.col("mix_copies.copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
