"""Point features against the DuckDB reference queries, on clean and on odd data."""

import numpy as np
import pytest

from pointlake.operators.correlation import correlations
from pointlake.plans import features as P
from tests.conftest import assert_same_bag

CASES = [
    (P.split_xyz_job, P.SPLIT_XYZ_SQL),
    (P.grid_cells_job, P.GRID_CELLS_SQL),
    (P.height_above_ground_job, P.HEIGHT_ABOVE_GROUND_SQL),
    (P.local_stats_job, P.LOCAL_STATS_SQL),
    (P.return_features_job, P.RETURN_FEATURES_SQL),
    (P.vegetation_index_job, P.VEGETATION_INDEX_SQL),
    (P.water_index_job, P.WATER_INDEX_SQL),
    (P.point_features_job, P.POINT_FEATURES_SQL),
    (P.class_height_greenness, P.CLASS_HEIGHT_GREENNESS_SQL),
    (P.class_feature_profile, P.CLASS_FEATURE_PROFILE_SQL),
    (P.feature_correlation, P.FEATURE_CORRELATION_SQL),
    (P.land_cover_map, P.LAND_COVER_MAP_SQL),
    (P.tile_summary, P.TILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(job(spark, data_dir), data_dir, sql, rel=1e-7, abs_=1e-7)


def test_correlations_of_columns_far_from_zero(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=4000) + np.repeat([6_400_000, 6_400_900], 2000)  # partitions with means of their own
    b = a * 2 + rng.normal(size=4000) * 500
    rows = spark.createDataFrame([(float(x), float(y), 1.5) for x, y in zip(a, b)], "a double, b double, c double").repartition(5, "a")
    got = {(r.feature_a, r.feature_b): (r.points, r.correlation) for r in correlations(rows, ["a", "b", "c"]).collect()}
    assert got["a", "b"] == (4000, pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9))
    assert got["a", "c"] == got["b", "c"] == (4000, None)
    assert {(r.points, r.correlation) for r in correlations(rows.limit(0), ["a", "b"]).collect()} == {(0, None)}
