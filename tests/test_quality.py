"""Quality audits and profiles against the DuckDB reference queries."""

import pytest

from pointlake.plans import quality as P
from tests.conftest import assert_same_bag

CASES = [
    (P.class_count_job, P.CLASS_COUNT_JOB_SQL),
    (P.class_counts_named, P.CLASS_COUNTS_NAMED_SQL),
    (P.split_counts_job, P.SPLIT_COUNTS_SQL),
    (P.null_counts_job, P.NULL_COUNTS_SQL),
    (P.null_row_check, P.NULL_ROW_CHECK_SQL),
    (P.rows_with_nulls_job, P.ROWS_WITH_NULLS_SQL),
    (P.describe_point_columns, P.DESCRIBE_POINT_COLUMNS_SQL),
    (P.describe_quartiles, P.DESCRIBE_QUARTILES_SQL),
    (P.summarize_point_vectors, P.SUMMARIZE_POINT_VECTORS_SQL),
    (P.preview_points, P.PREVIEW_POINTS_SQL),
    (P.load_points_view, P.LOAD_POINTS_VIEW_SQL),
    (P.cast_legacy_columns, P.CAST_LEGACY_COLUMNS_SQL),
    (P.drop_null_rows_job, P.DROP_NULL_ROWS_SQL),
    (P.single_file_null_report, P.SINGLE_FILE_NULL_REPORT_SQL),
    (P.convert_legacy_tiles, P.CONVERT_LEGACY_TILES_SQL),
    (P.tile_null_audit, P.TILE_NULL_AUDIT_SQL),
    (P.legacy_tile_profile, P.LEGACY_TILE_PROFILE_SQL),
    (P.tile_anomalies, P.TILE_ANOMALIES_SQL),
    (P.duplicate_points, P.DUPLICATE_POINTS_SQL),
    (P.legacy_copy_check, P.LEGACY_COPY_CHECK_SQL),
    (P.late_points, P.LATE_POINTS_SQL),
    (P.class_dictionary, P.CLASS_DICTIONARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(job(spark, data_dir), data_dir, sql, rel=1e-7, abs_=1e-6)


def test_sample_points_is_repeatable_and_near_fraction(spark, sf001):
    a = P.sample_points(spark, sf001, 0.1, seed=3)
    b = P.sample_points(spark, sf001, 0.1, seed=3)
    n = spark.read.parquet(f"{sf001}/points.parquet").count()
    ca = a.count()
    assert ca == b.count()
    assert sorted(map(tuple, a.select("tile_file", "GpsTime").collect())) == sorted(
        map(tuple, b.select("tile_file", "GpsTime").collect()))
    sd = (n * 0.1 * 0.9) ** 0.5
    assert abs(ca - 0.1 * n) <= 5 * sd


def test_equal_rows_are_sampled_apart(spark):
    from pointlake.operators.prepare import sample_rows

    rows = spark.range(3_000).selectExpr("IF(id < 1000, -1, id) AS id", "array(1.0D) AS xyz")
    got = sample_rows(rows, 0.3, seed=5)
    assert [r["id"] for r in got.orderBy("id").collect()] == [
        r["id"] for r in sample_rows(rows.repartition(3, "xyz"), 0.3, seed=5).orderBy("id").collect()]
    assert got.exceptAll(rows).count() == 0
    for part, size in (("id < 0", 1_000), ("id > 0", 2_000)):
        assert abs(got.where(part).count() - 0.3 * size) < 5 * (size * 0.21) ** 0.5


def test_rows_that_occur_once_are_sampled_in_place(spark):
    from pointlake.operators.prepare import sample_rows

    plan = sample_rows(spark.range(100).selectExpr("id", "id AS other"), 0.5)._jdf.queryExecution().executedPlan().toString()
    once = plan.split("Project")[1]
    assert "LeftAnti" in once and "BroadcastHashJoin" in once and "Exchange hashpartitioning" not in once, plan


def test_quantiles_of_repeated_odd_and_missing_values(spark):
    import numpy as np

    from pointlake.operators.quality import exact_quantiles

    values = {"a": [n % 7 for n in range(1_001)], "b": [n * 0.1 for n in range(998)] + [float("nan"), None, float("inf")],
              "c": [5.5] + [None] * 1_000, "d": [None] * 1_001}
    df = spark.createDataFrame(list(zip(*values.values())), "a int, b double, c double, d double")
    got = {r["column"]: tuple(r)[1:] for r in exact_quantiles(df, list(values), [0.0, 0.25, 0.99]).collect()}
    for name, column in values.items():
        real = [v for v in column if v is not None and v == v]
        expected = np.quantile(real, [0.0, 0.25, 0.99]) if real else [None] * 3
        assert got[name][0] == len(real)
        assert all(g == e if e is None else np.isclose(g, e) for g, e in zip(got[name][1:], expected))


def test_sample_rows_rejects_bad_fraction(spark, sf001):
    from pointlake.operators.prepare import sample_rows

    df = spark.read.parquet(f"{sf001}/points.parquet")
    with pytest.raises(ValueError):
        sample_rows(df, 1.5)


def test_exact_quantiles_brute_force(spark):
    """Exact quartiles over odd values (repeats, NaN, null) equal a brute-force answer."""
    import numpy as np

    from pointlake.operators.quality import exact_quantiles

    vals = [5.0, 1.0, 1.0, None, float("nan"), 9.5, -3.0, 1.0, 7.25, 2.0, 2.0, 100.0]
    df = spark.createDataFrame([(v, 1.0) for v in vals], "a double, b double")
    got = {r["column"]: r for r in exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75]).collect()}
    clean = sorted(v for v in vals if v is not None and v == v)
    expect = np.percentile(clean, [25, 50, 75], method="linear")
    assert got["a"]["count"] == len(clean)
    assert [got["a"]["q0"], got["a"]["q1"], got["a"]["q2"]] == pytest.approx(list(expect))
    assert [got["b"]["q0"], got["b"]["q1"], got["b"]["q2"]] == [1.0, 1.0, 1.0]


def test_exact_quantiles_with_a_hot_value(spark):
    """A value held by a third of the rows still gives the exact quartiles."""
    import numpy as np

    from pointlake.operators.quality import exact_quantiles

    vals = [7.0] * 300 + [float(i) for i in range(600)]
    df = spark.createDataFrame([(v,) for v in vals], "a double").repartition(5)
    got = exact_quantiles(df, ["a"], [0.25, 0.5, 0.75]).first()
    assert [got["q0"], got["q1"], got["q2"]] == pytest.approx(list(np.percentile(vals, [25, 50, 75])))


def test_approx_height_quantiles_rank_error(spark, sf001):
    """Each returned quartile is an actual height whose rank is within 1% of p * m."""
    import bisect
    import math

    from pointlake.operators import features as FE
    from pointlake.plans.features import approx_height_quantiles

    pts = spark.read.parquet(f"{sf001}/points.parquet")
    heights = FE.height_above_ground(FE.split_xyz(FE.with_split(pts.select("tile_file", "xyz", "Classification"))))
    by_class = {}
    for r in heights.select("Classification", "height_above_ground").collect():
        h = r["height_above_ground"]
        by_class.setdefault(r["Classification"], [])
        if h is not None and not math.isnan(h):
            by_class[r["Classification"]].append(h)
    for row in approx_height_quantiles(spark, sf001).collect():
        values = sorted(by_class[row["Classification"]])
        m = len(values)
        if m == 0:
            assert row["q25"] is None
            continue
        assert 0 <= row["q25"] <= row["q50"] <= row["q75"]
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
            assert lo < hi, "not an actual height"
            # Some rank among the copies of q lies within p * m plus or minus 0.01 * m.
            assert lo - 0.01 * m - 1 <= p * m <= hi + 0.01 * m, (p, q, lo, hi, m)


def test_sample_points_keeps_class_shares(spark, sf001):
    from pyspark.sql import functions as F

    pts = spark.read.parquet(f"{sf001}/points.parquet")
    sample = P.sample_points(spark, sf001, 0.1, seed=11)
    n, k = pts.count(), sample.count()
    full = {r[0]: r[1] / n for r in pts.groupBy("Classification").count().collect()}
    got = {r[0]: r[1] / k for r in sample.groupBy("Classification").count().collect()}
    for code, share in full.items():
        se = (share * (1 - share) / k) ** 0.5
        assert abs(got.get(code, 0.0) - share) <= 5 * se + 1e-12, code
    assert sample.exceptAll(pts).count() == 0
    assert sample.select(F.col("tile_file")).count() == k
