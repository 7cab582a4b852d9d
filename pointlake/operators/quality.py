"""Data-quality audits and column profiles, each a single pass over the data.

Per-column results are computed as one wide aggregate row and then unpivoted, so an audit
of twenty columns is one scan and one tiny shuffle, not twenty jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointlake.functions.common import finite_or_null
from pointlake.session import cut_lineage


def _stack(one_row: DataFrame, columns: list[str], fields: list[str], name_col: str = "column") -> DataFrame:
    """Unpivot a one-row aggregate holding ``<field>__<column>`` values into one row per column."""
    rows = [
        F.struct(F.lit(c).alias(name_col), *[F.col(f"{f}__{c}").alias(f) for f in fields])
        for c in columns
    ]
    return one_row.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def _is_fractional(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))


def class_counts(df: DataFrame, label: str = "Classification") -> DataFrame:
    """Rows per class code; null is its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def split_counts(df: DataFrame) -> DataFrame:
    """Points and distinct tile files per split (needs ``split`` and ``tile_file``)."""
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("points"),
                                   F.count_distinct("tile_file").alias("files"))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, and NaNs for float and double columns, in one pass.

    NaN is never counted as null; arrays are not looked into.
    """
    aggs = []
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_count__{c}"))
        nan = F.count_if(F.isnan(F.col(c))) if _is_fractional(df, c) else F.lit(None).cast("long")
        aggs.append(nan.alias(f"nan_count__{c}"))
    return _stack(df.agg(*aggs), df.columns, ["null_count", "nan_count"])


def null_row_count(df: DataFrame) -> DataFrame:
    """Rows holding any null next to the total row count, in one pass."""
    from pointlake.operators.prepare import any_null

    return df.agg(F.count_if(any_null(df)).alias("rows_with_nulls"), F.count(F.lit(1)).alias("total_rows"))


def null_report(df: DataFrame, columns: list[str], group: list[str] | None = None) -> DataFrame:
    """Nulls per column (optionally per group), whether any column has one, and row totals.

    Output: group columns, column, null_count, file_has_nulls, total_rows.
    """
    group = list(group or [])
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null_count__{c}") for c in columns]
    agg = (df.groupBy(*group) if group else df).agg(*aggs, F.count(F.lit(1)).alias("total_rows"))
    any_nulls = F.greatest(*[F.col(f"null_count__{c}") for c in columns]) > 0
    agg = agg.withColumn("file_has_nulls", any_nulls)
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"null_count__{c}").alias("null_count"))
        for c in columns
    ]
    return agg.select(*group, F.explode(F.array(*rows)).alias("__r"), "file_has_nulls", "total_rows").select(
        *group, "__r.column", "__r.null_count", "file_has_nulls", "total_rows")


def file_null_audit(df: DataFrame, columns: list[str], file_col: str = "tile_file") -> DataFrame:
    """Nulls per file and column, whether the file has any, and its rows: one scan of all
    files, grouped by file."""
    return null_report(df, columns, group=[file_col])


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample deviation, min and max per column as doubles, one pass.

    Nulls are skipped; NaN counts and ranks above every number, as Spark orders doubles.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"count__{c}"), F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"stddev__{c}"), F.min(v).alias(f"min__{c}"), F.max(v).alias(f"max__{c}"),
        ]
    return _stack(df.agg(*aggs), columns, ["count", "mean", "stddev", "min", "max"])


def describe_finite(df: DataFrame, columns: list[str], prefix: str = "") -> DataFrame:
    """Like ``describe_columns`` but over values that are neither null nor NaN."""
    aggs = []
    for c in columns:
        v = finite_or_null(F.col(c))
        aggs += [
            F.count(v).alias(f"count__{c}"), F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"{prefix}stddev__{c}"), F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    return _stack(df.agg(*aggs), columns, ["count", "mean", f"{prefix}stddev", "min", "max"])


def summarize_vectors(df: DataFrame, elements: dict[str, Column]) -> DataFrame:
    """Per-element mean, count, sample deviation, min and max of a numeric vector.

    Only rows whose elements are all non-null and not NaN take part, so every element has
    the same count. ``elements`` maps element names to column expressions.
    """
    vals = {n: e.cast("double") for n, e in elements.items()}
    ok = F.lit(True)
    for e in vals.values():
        ok = ok & e.isNotNull() & ~F.isnan(e)
    rows = df.select(*[e.alias(n) for n, e in vals.items()]).where(ok)
    aggs = []
    for n in vals:
        aggs += [F.avg(n).alias(f"mean__{n}"), F.count(n).alias(f"count__{n}"),
                 F.stddev_samp(n).alias(f"std__{n}"), F.min(n).alias(f"min__{n}"), F.max(n).alias(f"max__{n}")]
    out = _stack(rows.agg(*aggs), list(vals), ["count", "mean", "std", "min", "max"], name_col="element")
    return out


def exact_quantiles(df: DataFrame, columns: list[str], probabilities: list[float]) -> DataFrame:
    """Exact interpolated quantiles per column without sorting its values or gathering them in one task.

    Quantile p of n sorted values v0..v(n-1) is v(floor(h)) + (h - floor(h)) *
    (v(floor(h)+1) - v(floor(h))) with h = p * (n - 1). Equal values are counted first, so a
    column of 16-bit numbers shrinks to at most 65,536 rows. The counted values are dealt into
    ranges, and the ranges' totals tell in which of them each wanted value lies. Running totals
    are then taken in those few ranges only. Only one total per range and column and the
    wanted values reach the driver.

    Output: column, count, then ``q0``, ``q1``, ... in the order of ``probabilities``
    (null when the column has no values).
    """
    spark = df.sparkSession
    numbered = df.select(*[finite_or_null(F.col(c)).alias(str(i)) for i, c in enumerate(columns)])
    values = numbered.unpivot([], numbered.columns, "c", "v").where(F.col("v").isNotNull())
    counted = values.groupBy(F.col("c").cast("int").alias("c"), "v").agg(F.count(F.lit(1)).alias("n"))
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counted = cut_lineage(counted.repartitionByRange(parts, "c", "v").withColumn("part", F.spark_partition_id()))
    totals = counted.groupBy("c", "part").agg(F.sum("n").alias("n")).orderBy("c", "part").collect()
    count = {i: sum(r["n"] for r in totals if r["c"] == i) for i in range(len(columns))}
    places = {(i, p): p * (count[i] - 1) for i in range(len(columns)) for p in probabilities if count[i]}
    ranks = {(i, rank) for (i, _), h in places.items() for rank in (int(h), min(int(h) + 1, count[i] - 1))}
    wanted, begin = [], dict.fromkeys(count, 0)
    for r in totals:
        i, end = r["c"], begin[r["c"]] + r["n"]
        wanted += [(i, r["part"], rank, rank - begin[i]) for own, rank in ranks if own == i and begin[i] <= rank < end]
        begin[i] = end
    at = {}
    if wanted:
        asked = spark.createDataFrame(wanted, "c int, part int, rank long, place long")
        upto = Window.partitionBy("c", "part").orderBy("v")
        near = counted.join(F.broadcast(asked.select("c", "part").distinct()), ["c", "part"])
        near = near.withColumn("upto", F.sum("n").over(upto))
        found = near.join(F.broadcast(asked), ["c", "part"]).where("place < upto AND place >= upto - n")
        at = {(r["c"], r["rank"]): r["v"] for r in found.select("c", "rank", "v").collect()}

    def quantile(i: int, p: float) -> float | None:
        if not count[i]:
            return None
        h = places[i, p]
        low, high = at[i, int(h)], at[i, min(int(h) + 1, count[i] - 1)]
        return low + (h - int(h)) * (high - low)

    fields = [T.StructField("column", T.StringType()), T.StructField("count", T.LongType())]
    fields += [T.StructField(f"q{j}", T.DoubleType()) for j in range(len(probabilities))]
    return spark.createDataFrame([(c, count[i], *(quantile(i, p) for p in probabilities)) for i, c in enumerate(columns)],
                                 T.StructType(fields))
