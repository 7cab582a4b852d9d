"""Named tables in a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def register_view(df: DataFrame, name: str, cache: bool = True) -> DataFrame:
    """Expose ``df`` to SQL under ``name``, kept in executor memory (spilling) when ``cache``."""
    from pyspark import StorageLevel

    out = df.persist(StorageLevel.MEMORY_AND_DISK) if cache else df
    out.createOrReplaceTempView(name)
    return out
