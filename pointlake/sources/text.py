"""Text sources and sinks: corpus lines, word-count files and CSV tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointlake.operators.runs import union_runs
from pointlake.sources.tiles import path_below, stored_path


def scan_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the given text files or globs, with its source file."""
    return spark.read.text(paths).withColumn("source_file", F.col("_metadata.file_path"))


def write_word_counts(counts: DataFrame, path: str, replace: bool = False) -> None:
    """Write text part files to ``path``, one line ``('word', count)`` per word.

    An existing folder is an error unless ``replace`` is set, in which case the caller has
    asked for its contents to be replaced.
    """
    line = F.format_string("('%s', %d)", F.col("word"), F.col("count"))
    counts.select(line.alias("value")).write.mode("overwrite" if replace else "errorifexists").text(path)


def _stored_name(path: Column) -> Column:
    """A file's path, or for a part file that Spark wrote, the path of its folder."""
    return F.regexp_replace(path, "/part-[^/]*$", "")


def scan_logs(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every ``.log`` file or folder below ``root``, an absolute path.

    ``log_file`` is the path below the root and ``line_no`` counts from 1. Spark cuts a large log into
    blocks that several tasks read. Lines are numbered within each block, and the line counts of the
    blocks before it give the number of its first line.
    """
    logs = (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "{*.log,part-*.txt}").text(root))
    lines = logs.select(stored_path().alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    lines = lines.withColumn("log_file", _stored_name(path_below(root, F.col("path")))).where(
        F.col("log_file").endswith(".log"))
    block = ["log_file", "path", "block"]
    before = Window.partitionBy("log_file").orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    begins = lines.groupBy(*block).agg(F.count(F.lit(1)).alias("lines")).select(
        *block, F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("begin"))
    numbered = lines.withColumn("place", F.row_number().over(Window.partitionBy(*block).orderBy("at")))
    return numbered.join(begins, block).select("log_file", (F.col("begin") + F.col("place")).alias("line_no"), "line")


def scan_csv_tagged(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every CSV file below ``root``, an absolute path, with columns matched by name.

    Files may order their columns differently or lack some, which are then null. ``csv_file`` is the
    path below the root and ``name_file_csv`` its last part without the extension.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(root)
             .where("_metadata.file_block_start = 0")
             .select(stored_path().alias("path"), "value", F.monotonically_increasing_id().alias("at")))
    headers = lines.groupBy("path").agg(F.min_by("value", "at").alias("header"))
    tables = [
        spark.read.option("header", True).csv(row["paths"])
        for row in headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    ]
    name = _stored_name(path_below(root, stored_path()))
    tagged = [t.select("*", name.alias("csv_file")) for t in tables]
    return union_runs(tagged).withColumn(
        "name_file_csv", F.regexp_replace(F.substring_index("csv_file", "/", -1), r"\.csv$", ""))


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a table as CSV part files with a header row (an existing folder is an error
    unless ``replace`` is set)."""
    df.write.mode("overwrite" if replace else "errorifexists").option("header", True).csv(path)
