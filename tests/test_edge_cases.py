"""Hand-computed cases for the point features, casts, scaling and run metrics."""

import math

import pytest
from pyspark.sql import functions as F

from pointlake.operators import features as FE
from pointlake.operators import prepare as PR

POINT_DDL = ("tile_file string, xyz array<double>, Intensity smallint, Classification smallint, Red smallint, "
             "Green smallint, Blue smallint, Infrared smallint, ReturnNumber smallint, NumberOfReturns smallint")


def _points(spark, rows):
    return spark.createDataFrame(rows, POINT_DDL)


def test_cells_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-4.9,), (4.9,), (5.0,), (-5.0,), (None,), (float("nan"),)], "x double")
    got = [r["cell_x"] for r in FE.grid_cells(df.withColumn("y", F.lit(0.0)), 5.0).collect()]
    assert got == [0, 0, 1, -1, None, None]


def test_cell_size_must_be_positive(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "x double, y double")
    with pytest.raises(ValueError):
        FE.grid_cells(df, 0.0)


def test_one_cell_and_lone_point(spark):
    rows = [("train/A.parquet", [0.5, 0.5, z], 1, 2, 1, 1, 1, 1, 1, 1) for z in (10.0, 12.0, 14.0)]
    rows.append(("train/A.parquet", [101.0, 101.0, 7.0], 1, 2, 1, 1, 1, 1, 1, 1))
    out = {r["z"]: r for r in FE.point_features(_points(spark, rows)).collect()}
    assert [out[z]["height_above_ground"] for z in (10.0, 12.0, 14.0)] == [0.0, 2.0, 4.0]
    assert out[12.0]["local_density"] == 3
    assert out[12.0]["local_z_std"] == pytest.approx(2.0)
    assert out[12.0]["local_z_range"] == pytest.approx(4.0)
    assert out[12.0]["roughness"] == pytest.approx(2 / 4.01)
    lone = out[7.0]
    assert (lone["height_above_ground"], lone["local_density"], lone["local_z_std"], lone["local_z_range"],
            lone["roughness"]) == (0.0, 1, 0.0, 0.0, 0.0)


def test_cells_never_span_splits(spark):
    rows = [("train/A.parquet", [0.5, 0.5, 10.0], 1, 2, 1, 1, 1, 1, 1, 1),
            ("val/B.parquet", [0.5, 0.5, 4.0], 1, 2, 1, 1, 1, 1, 1, 1)]
    out = {r["split"]: r for r in FE.point_features(_points(spark, rows)).collect()}
    assert out["train"]["height_above_ground"] == 0.0 and out["train"]["local_density"] == 1


def test_nan_and_null_elevations(spark):
    rows = [("train/A.parquet", [0.5, 0.5, 10.0], 1, 2, 1, 1, 1, 1, 1, 1),
            ("train/A.parquet", [0.5, 0.5, float("nan")], 1, 2, 1, 1, 1, 1, 1, 1),
            ("train/A.parquet", [0.6, 0.6], 1, 2, 1, 1, 1, 1, 1, 1),
            ("train/A.parquet", None, 1, 2, 1, 1, 1, 1, 1, 1)]
    out = FE.point_features(_points(spark, rows)).collect()
    by_z = {("nan" if r["z"] is not None and math.isnan(r["z"]) else r["z"]): r for r in out if r["x"] is not None}
    assert by_z[10.0]["height_above_ground"] == 0.0
    assert math.isnan(by_z["nan"]["height_above_ground"])
    assert math.isnan(by_z[10.0]["local_z_std"]) and math.isnan(by_z[10.0]["roughness"])
    assert by_z[None]["height_above_ground"] is None
    nulls = [r for r in out if r["x"] is None]
    assert len(nulls) == 1 and nulls[0]["local_density"] == 1 and nulls[0]["height_above_ground"] is None


def test_bands_never_overflow(spark):
    rows = [("t/A.parquet", [0.0, 0.0, 0.0], 1, 2, 30000, 30000, 0, 30000, 1, 1),
            ("t/A.parquet", [0.0, 0.0, 0.0], 1, 2, 0, 0, 0, 0, 1, 1)]
    out = FE.water_index(FE.vegetation_index(_points(spark, rows))).collect()
    assert out[0]["ndvi"] == 0.0 and out[0]["ndwi"] == 0.0
    assert (out[1]["ndvi"], out[1]["green_red_ratio"], out[1]["ndwi"]) == (0.0, 0.0, 0.0)


def test_return_features(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (0, 0), (1, None), (None, 2), (3, 2)],
                               "ReturnNumber smallint, NumberOfReturns smallint")
    got = [(r["return_ratio"], r["is_single_return"], r["is_last_return"]) for r in FE.return_features(df).collect()]
    assert got == [(1.0, 1, 1), (0.5, 0, 0), (0.0, 0, 0), (0.0, None, 0), (None, 0, None), (1.5, 0, 0)]


def test_short_array_gives_null(spark):
    df = spark.createDataFrame([([1.0, 2.0],), (None,)], "xyz array<double>")
    rows = FE.split_xyz(df).collect()
    assert (rows[0]["x"], rows[0]["y"], rows[0]["z"]) == (1.0, 2.0, None)
    assert rows[1]["x"] is None


def test_legacy_casts_and_dropna(spark):
    df = spark.createDataFrame([(" 2.000 ",), ("x",), ("",), ("NaN",), ("-Infinity",), ("n/a",), (None,), ("1e-05",)],
                               "v string")
    got = [r["v"] for r in PR.cast_to_double(df, ["v"]).collect()]
    assert got[0] == 2.0 and got[1] is None and got[2] is None and math.isnan(got[3])
    assert got[4] == float("-inf") and got[5] is None and got[6] is None and got[7] == pytest.approx(1e-05)
    two = spark.createDataFrame([("2.000",), ("x",), ("",), ("NaN",)], "v string")
    kept = PR.drop_null_rows(PR.cast_to_double(two, ["v"]))
    assert [r["v"] for r in kept.collect()] == [2.0]


def test_features_do_not_depend_on_partitioning(spark, sf001):
    pts = spark.read.parquet(f"{sf001}/points.parquet")
    h = F.when(~F.isnan("height_above_ground"), F.col("height_above_ground"))

    def summary(df):
        return FE.point_features(df).agg(F.sum(h), F.sum("local_density"), F.count("*")).first()

    a, b = summary(pts), summary(pts.repartition(13))
    assert a[1] == b[1] and a[2] == b[2] and a[0] == pytest.approx(b[0])


def test_salted_cells_give_the_same_features(spark, sf001):
    """Splitting every cell of more than 3 points into salted parts changes no value."""
    pts = spark.read.parquet(f"{sf001}/points.parquet")
    cols = ["tile_file", "z", "height_above_ground", "local_density", "local_z_std", "local_z_range", "roughness"]
    plain = FE.point_features(pts).select(*cols)
    salted = FE.point_features(pts, hot_cell_rows=3).select(*cols)
    assert salted.count() == plain.count()
    # NaN never equals NaN in a set difference of doubles, so compare with NaN as null.
    def norm(df):
        return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c != "tile_file" and c != "local_density"
                           else F.col(c) for c in cols])
    assert norm(salted).exceptAll(norm(plain)).count() == 0
    assert norm(plain).exceptAll(norm(salted)).count() == 0
