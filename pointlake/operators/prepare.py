"""Row and column preparation: casts, pruning, renames, samples, null filters, previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointlake.functions.casts import text_to_double
from pointlake.session import broadcast_if_small, cut_lineage
from pointlake.sources.tiles import CLASSIFIER_COLUMNS, LEGACY_COLUMNS

# Acquisition columns of legacy tiles that carry no land-cover signal.
ACQUISITION_COLUMNS = [
    "synthetic", "keypoint", "withheld", "overlap", "scananglerank", "userdata",
    "pointsourceid", "edgeofflightline",
]


def select_point_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Prune points to the columns the classifier reads (plus tile_file when present);
    the pruning reaches the Parquet scan."""
    cols = list(columns or CLASSIFIER_COLUMNS)
    keep = ["tile_file"] if "tile_file" in df.columns and "tile_file" not in cols else []
    return df.select(*keep, *cols)


def cast_to_double(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast text columns (default: the 22 legacy value columns) to double; unreadable text
    becomes null, never an error."""
    cols = columns or LEGACY_COLUMNS
    return df.withColumns({c: text_to_double(F.col(c)) for c in cols})


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.drop(*columns)


def rename_label(df: DataFrame, source: str = "Classification", target: str = "label") -> DataFrame:
    return df.withColumnRenamed(source, target)


def drop_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows holding a null, or a NaN, in any of ``columns`` (default: all)."""
    return df.dropna(how="any", subset=columns)


def any_null(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any top-level column is null (array elements and NaN are not looked at)."""
    cols = columns or df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows in which any top-level column is null, unchanged."""
    return df.where(any_null(df))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Keep each row, copies included, independently with probability ``fraction``, repeatably.

    A hash of the seed, the row's values and, among equal rows, its number decides. So the same seed
    and rows give the same sample, however the data is partitioned or stored. Rows that occur once are
    chosen where they lie; only hashes are shuffled to find the others. Equal rows are counted, not
    gathered, so a row that repeats very often is no burden to one task.
    """
    if fraction is None or not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be in [0, 1], got {fraction}")

    def chosen(copy: Column) -> Column:
        h = F.xxhash64(F.lit(int(seed)), "values", copy)
        # Map the 64-bit hash onto [0, 1) with its low 53 bits.
        return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)) < F.lit(float(fraction))

    rows = df.select(F.struct(*df.columns).alias("row"), F.xxhash64(*df.columns).alias("values"))
    repeated = cut_lineage(rows.groupBy("values").count().where("count > 1").select("values"))
    repeated = broadcast_if_small(repeated)
    once = rows.join(repeated, "values", "left_anti").where(chosen(F.lit(1)))
    counted = rows.join(repeated, "values", "left_semi").groupBy("row", "values").agg(F.count(F.lit(1)).alias("n"))
    million = 1_000_000  # numbers are made a million at a time
    parts = counted.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), "n", F.lit(million).cast("long"))))
    copies = parts.withColumn("copy", F.explode(F.sequence("first", F.least("n", F.col("first") + million - 1))))
    return once.select("row.*").union(copies.where(chosen(F.col("copy").cast("int"))).select("row.*"))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows under a full ascending ordering, nulls first (a distributed top-k)."""
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
