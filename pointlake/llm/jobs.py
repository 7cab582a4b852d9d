"""Jobs that run the text operators over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake.llm import secrets as secret_parts
from pointlake.llm.decontamination import contained_items
from pointlake.llm.language_id import fit_languages
from pointlake.llm.line_dedup import remove_repeated_chunks
from pointlake.llm.lm_scoring import score_texts
from pointlake.llm.mixing import mix_sources
from pointlake.llm.near_duplicates import near_duplicate_groups
from pointlake.llm.nearest import nearest_vectors
from pointlake.llm.secrets import find_secrets, span_text
from pointlake.llm.sharding import shuffle_into_shards
from pointlake.llm.substring_dedup import remove_repeated_strings
from pointlake.llm.toxicity import fit_toxicity
from pointlake.sources.tables import read_table


def remainder(key: str, parts: int) -> Column:
    """Fold of a row: the CRC-32 of its key, written as text, modulo ``parts``. A null key counts as empty text,
    so it falls into fold 0."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(parts))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(remainder("doc_id", 5) != 0).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains: doc_id, item_id and the contained share."""
    docs = read_table(spark, data_dir, "documents")
    found = contained_items(F.col("text"), read_table(spark, data_dir, "benchmark"))
    leaks = docs.select("doc_id", F.explode(found).alias("leak"))
    return leaks.select("doc_id", F.col("leak.item").alias("item_id"), "leak.containment")


def _is_kind(kind: int):
    return lambda span: span["kind"] == kind


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts of the strong kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"] < len(secret_parts.STRONG))
    counts = [F.size(F.filter("spans", _is_kind(n))).cast("long").alias(f"n_{kind}")
              for n, (kind, *_) in enumerate(secret_parts.STRONG)]
    return found.select("doc_id", *counts, F.sha2(span_text(strong), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    languages = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    found = nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("found").alias("vec_id"), "score")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the source mix takes from every document, next to its source's target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the documents is held out of the model."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, remainder("doc_id", 10) != 0)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), F.col("tokens").alias("n_tokens"),
                         F.col("known").alias("n_known"), F.col("learned_tokens").alias("train_tokens"),
                         F.col("word_score").alias("base_score"), "score")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the multi-line passages removed that an earlier one has."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that start earlier in the corpus."""
    left = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return left.select("doc_id", (F.octet_length("kept") + cut).cast("long").alias("n_bytes"), cut.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Random shard and slot of every document, in shards of equal row counts.

    ``size`` is the text's bytes plus 8 for the row itself. Another number of shards deals all rows anew, so
    ``grown_shard`` is null.
    """
    placed = shuffle_into_shards(read_table(spark, data_dir, "documents"), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "place.shard", "place.slot",
                         F.lit(None).cast("int").alias("grown_shard"))
