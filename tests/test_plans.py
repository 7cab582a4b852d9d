"""Physical plans: pruned scans, pushed filters, one pass for audits, no Python evaluation."""

import re

import pytest
from pyspark.sql import functions as F

from pointlake.operators import features as FE
from pointlake.plans import features, quality, runs, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_features_one_aggregate_and_no_cell_window(spark, sf001):
    """Points are scanned twice (cell aggregate, final join) and aggregated once; every
    window sits above the aggregate, never directly over points."""
    spark.catalog.clearCache()
    plan = _plan(features.point_features_job(spark, sf001))
    assert plan.count("FileScan parquet") == 2, plan
    assert "Expand" not in plan and "Python" not in plan
    lines = plan.split("\n")
    scans = [i for i, l in enumerate(lines) if "FileScan parquet" in l]
    windows = [i for i, l in enumerate(lines) if "Window [" in l or l.strip().startswith("Window")]
    aggregates = [i for i, l in enumerate(lines) if "HashAggregate" in l]
    assert windows and aggregates
    # Plans print children below parents: each window is above some aggregate.
    assert all(any(a > w for a in aggregates) for w in windows), plan


@pytest.mark.parametrize("add", [FE.height_above_ground, FE.local_stats])
def test_points_of_a_crowded_cell_stay_where_they_are(spark, add):
    """A third of all points lie in one cell. Without adaptive plans, a join on the cell would put them in one task."""
    points = spark.range(90_000, numPartitions=9).selectExpr(
        "'train' AS split", "IF(id % 3 = 0, 1.0D, id * 10.0D) AS x", "1.0D AS y", "CAST(id AS double) AS z", "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = add(points)
        plan = _plan(got)
        largest = got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan and largest < 15_000, largest
    assert got.count() == 90_000
    crowded = got.where("x = 1.0 AND id = 3").first()
    assert crowded["height_above_ground"] == 3 if add is FE.height_above_ground else crowded["local_density"] == 30_000


def test_tile_null_audit_reads_no_tile_again_after_its_report(spark, sf001):
    assert "FileScan" not in _plan(quality.tile_null_audit(spark, sf001))


def test_audits_are_one_scan(spark, sf001):
    from pointlake.operators.prepare import cast_to_double
    from pointlake.operators.quality import file_null_audit
    from pointlake.sources.tiles import LEGACY_COLUMNS

    for df in (quality.null_counts_job(spark, sf001), quality.null_row_check(spark, sf001),
               quality.describe_point_columns(spark, sf001),
               file_null_audit(cast_to_double(spark.read.parquet(f"{sf001}/legacy_points.parquet")), LEGACY_COLUMNS)):
        plan = _plan(df)
        assert plan.count("FileScan parquet") == 1, plan


def test_profile_reads_only_needed_columns(spark, sf001):
    plan = _plan(features.class_height_greenness(spark, sf001))
    read = [set(re.findall(r"(\w+):", schema)) for schema in re.findall("ReadSchema: struct<(.*)>", plan)]
    assert sorted(map(sorted, read)) == [["Classification", "Infrared", "Red"], ["Classification", "tile_file", "xyz"]], plan


@pytest.mark.parametrize("job", [features.class_height_greenness, features.class_feature_profile])
def test_class_profiles_join_groups_but_never_points(spark, sf001, job):
    """Both sides of the only join are aggregates of one scan each."""
    plan = _plan(job(spark, sf001))
    assert plan.count("FileScan parquet") == 2 and plan.count("Join") == 1, plan
    join, *sides = [line for line in plan.split("\n") if "Join" in line or "Aggregate" in line or "FileScan" in line]
    assert "Join" in join
    kinds = ["scan" if "FileScan" in line else "aggregate" for line in sides]
    assert kinds[0] == "aggregate" and kinds[kinds.index("scan") + 1] == "aggregate", plan


def test_legacy_profile_reads_the_text_once(spark, sf001):
    assert "FileScan" not in _plan(quality.legacy_tile_profile(spark, sf001))


def test_stop_words_are_broadcast(spark, sf001):
    plan = _plan(text.remove_stop_words_job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan, plan


@pytest.mark.parametrize("job", [
    features.point_features_job, features.class_feature_profile, quality.cast_legacy_columns,
    text.tokenize_lines, text.corpus_stats_job, runs.run_results_table,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
