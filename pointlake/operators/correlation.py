"""Correlation of every two columns of a table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOMENTS = ("pair int, n long, mean_a double, mean_b double, aa double, bb double, ab double, "
           "min_a double, max_a double, min_b double, max_b double")


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Means, extremes and products of deviations of one partition's rows, a row per pair of columns."""
    n = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        mean, low, high = x.mean(axis=1), x.min(axis=1), x.max(axis=1)
        x = x - mean[:, None]
        products = x @ x.T
        if not n:
            n, means, lows, highs, total = x.shape[1], mean, low, high, products
            continue
        # deviations from two means merge exactly into those from the common one
        step, both = mean - means, n + x.shape[1]
        total = total + products + np.outer(step, step) * (n * x.shape[1] / both)
        means = means + step * (x.shape[1] / both)
        lows, highs, n = np.minimum(lows, low), np.maximum(highs, high), both
    if n:
        a, b = np.triu_indices(len(means), 1)
        spread = np.diag(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(a), dtype=np.int32)), pa.array(np.full(len(a), n)), *map(pa.array, (
                means[a], means[b], spread[a], spread[b], total[a, b], lows[a], highs[a], lows[b], highs[b]))],
            ["pair", "n", "mean_a", "mean_b", "aa", "bb", "ab", "min_a", "max_a", "min_b", "max_b"])


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every two ``columns``, which hold neither null nor NaN.

    One row per pair: feature_a, feature_b, points and correlation, which is null if either column
    is constant. Each partition sums up its rows once for all pairs; Spark merges those few sums.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    parts = values.mapInArrow(_moments, MOMENTS)
    pair = Window.partitionBy("pair")
    n, shift = F.col("n"), {}
    for c in "ab":
        shift[c] = F.col(f"mean_{c}") - F.sum(n * F.col(f"mean_{c}")).over(pair) / F.sum(n).over(pair)
    merged = parts.withColumns({f"shift_{c}": s for c, s in shift.items()}).groupBy("pair").agg(
        F.sum("n").alias("points"),
        *[F.sum(F.col(c + d) + n * F.col(f"shift_{c}") * F.col(f"shift_{d}")).alias(c + d) for c, d in ("aa", "bb", "ab")],
        *[(F.min(f"min_{c}") < F.max(f"max_{c}")).alias(f"varies_{c}") for c in "ab"])
    value = F.try_divide(F.try_divide("ab", F.sqrt("aa")), F.sqrt("bb"))
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(combinations(columns, 2))], "pair int, feature_a string, feature_b string")
    return names.join(merged, "pair", "left").select(
        "feature_a", "feature_b", F.coalesce("points", F.lit(0)).alias("points"),
        F.when(F.col("varies_a") & F.col("varies_b"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("correlation"))
