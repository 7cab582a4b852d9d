"""Point-feature jobs: coordinates, cells, terrain statistics, indices and class profiles."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake.functions.common import finite_or_null
from pointlake.functions.spectral import ndvi
from pointlake.operators import features as FE
from pointlake.operators.correlation import correlations
from pointlake.operators.model import valid_features
from pointlake.plans.sql_parts import POINT_FEATURES_CTE
from pointlake.session import scratch_path
from pointlake.sources.tables import read_table
from pointlake.sources.tiles import CLASSIFIER_COLUMNS


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def split_xyz_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """tile_file, xyz and its three coordinates as x, y, z."""
    return FE.split_xyz(_points(spark, data_dir).select("tile_file", "xyz"))


SPLIT_XYZ_SQL = "SELECT tile_file, xyz, xyz[1] AS x, xyz[2] AS y, xyz[3] AS z FROM points"


def grid_cells_job(spark: SparkSession, data_dir: str, size: float = 2.0) -> DataFrame:
    """Ground cell of every point for a square cell of ``size`` metres."""
    df = FE.split_xyz(_points(spark, data_dir).select("tile_file", "xyz"))
    return FE.grid_cells(df, size).select("tile_file", "x", "y", "cell_x", "cell_y")


GRID_CELLS_SQL = """
SELECT tile_file, xyz[1] AS x, xyz[2] AS y,
  CASE WHEN isnan(xyz[1] / 2.0) OR isinf(xyz[1] / 2.0) THEN NULL ELSE trunc(xyz[1] / 2.0)::BIGINT END AS cell_x,
  CASE WHEN isnan(xyz[2] / 2.0) OR isinf(xyz[2] / 2.0) THEN NULL ELSE trunc(xyz[2] / 2.0)::BIGINT END AS cell_y
FROM points
"""


def height_above_ground_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height of each point above the lowest point of its 5 m cell within its split."""
    df = FE.split_xyz(FE.with_split(_points(spark, data_dir).select("tile_file", "xyz")))
    return FE.height_above_ground(df).select("tile_file", "split", "x", "y", "z", "height_above_ground")


HEIGHT_ABOVE_GROUND_SQL = "WITH " + POINT_FEATURES_CTE + """
SELECT tile_file, split, x, y, z, height_above_ground FROM terrain
"""


def local_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density, elevation spread, range and roughness of each point's 2 m cell."""
    df = FE.split_xyz(FE.with_split(_points(spark, data_dir).select("tile_file", "xyz")))
    return FE.local_stats(df).select("tile_file", "split", "x", "y", "z", "local_density",
                                     "local_z_std", "local_z_range", "roughness")


LOCAL_STATS_SQL = "WITH " + POINT_FEATURES_CTE + """
SELECT tile_file, split, x, y, z, local_density, local_z_std, local_z_range, roughness FROM point_features
"""


def return_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratio and single/last-return flags of every point."""
    df = _points(spark, data_dir).select("tile_file", "ReturnNumber", "NumberOfReturns")
    return FE.return_features(df)


RETURN_FEATURES_SQL = """
SELECT tile_file, ReturnNumber, NumberOfReturns,
  CASE WHEN NumberOfReturns IS NOT NULL AND NumberOfReturns <> 0
       THEN ReturnNumber::DOUBLE / NumberOfReturns::DOUBLE ELSE 0.0 END AS return_ratio,
  (NumberOfReturns = 1)::INTEGER AS is_single_return,
  CASE WHEN NumberOfReturns IS NOT NULL AND NumberOfReturns <> 0
       THEN (ReturnNumber = NumberOfReturns)::INTEGER ELSE 0 END AS is_last_return
FROM points
"""


def vegetation_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDVI and green-red ratio of every point."""
    return FE.vegetation_index(_points(spark, data_dir).select("tile_file", "Red", "Green", "Infrared"))


VEGETATION_INDEX_SQL = """
SELECT tile_file, Red, Green, Infrared,
  (Infrared::DOUBLE - Red::DOUBLE) / (Infrared::DOUBLE + Red::DOUBLE + 0.001) AS ndvi,
  Green::DOUBLE / (Red::DOUBLE + 0.001) AS green_red_ratio
FROM points
"""


def water_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDWI of every point."""
    return FE.water_index(_points(spark, data_dir).select("tile_file", "Green", "Infrared"))


WATER_INDEX_SQL = """
SELECT tile_file, Green, Infrared,
  (Green::DOUBLE - Infrared::DOUBLE) / (Green::DOUBLE + Infrared::DOUBLE + 0.001) AS ndwi
FROM points
"""


def point_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-point feature table, cells grouped per split."""
    return FE.point_features(_points(spark, data_dir))


POINT_FEATURES_SQL = "WITH " + POINT_FEATURES_CTE + "SELECT * FROM point_features"


def class_height_greenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, mean height above ground and mean NDVI per land-cover class."""
    pts = _points(spark, data_dir).select("tile_file", "xyz", "Classification", "Red", "Infrared")
    df = FE.split_xyz(FE.with_split(pts)).withColumn("ndvi", ndvi(F.col("Red"), F.col("Infrared")))
    return FE.mean_features(df, ["Classification"], ["height_above_ground", "ndvi"]).withColumnRenamed(
        "mean_height_above_ground", "mean_height")


CLASS_HEIGHT_GREENNESS_SQL = "WITH " + POINT_FEATURES_CTE + """
SELECT Classification, count(*) AS points,
  avg(CASE WHEN NOT isnan(height_above_ground) THEN height_above_ground END) AS mean_height,
  avg(CASE WHEN NOT isnan(ndvi) THEN ndvi END) AS mean_ndvi
FROM point_features GROUP BY Classification
"""


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every feature per (split, class), NaN and null values skipped."""
    df = FE.split_xyz(FE.with_split(_points(spark, data_dir).select("tile_file", *CLASSIFIER_COLUMNS)))
    df = FE.vegetation_index(FE.water_index(FE.return_features(df)))
    return FE.mean_features(df, ["split", "Classification"])


CLASS_FEATURE_PROFILE_SQL = "WITH " + POINT_FEATURES_CTE + """
SELECT split, Classification, count(*) AS points,
""" + ",\n".join(
    f"  avg(CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END) AS mean_{c}" for c in FE.FEATURE_COLUMNS
) + "\nFROM point_features GROUP BY split, Classification\n"


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every two features over points with a complete feature vector.

    Null when a feature is constant. All pairs come from one pass over the features.
    """
    pf = FE.point_features(_points(spark, data_dir).select("tile_file", *CLASSIFIER_COLUMNS)).where(valid_features())
    return correlations(pf, FE.FEATURE_COLUMNS)


FEATURE_CORRELATION_SQL = "WITH " + POINT_FEATURES_CTE + ", v AS (SELECT * FROM point_features WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in FE.FEATURE_COLUMNS) + ")" + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS points, "
    f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS correlation FROM v"
    for a, b in combinations(FE.FEATURE_COLUMNS, 2))


def land_cover_map(spark: SparkSession, data_dir: str, size: float = 5.0, out_dir: str | None = None) -> DataFrame:
    """Ground map: prevailing land cover, ground level and surface height of every cell.

    Points without a full position are left out. The map is saved as Parquet in ``out_dir``
    (default: a fresh folder below the checkpoint root) and read from there. Points are first
    counted per cell and class, so a crowded cell costs one row per class.
    """
    df = FE.split_xyz(FE.with_split(_points(spark, data_dir).select("tile_file", "xyz", "Classification")))
    df = FE.grid_cells(df.dropna(subset=["x", "y", "z"]), size)
    code, n = F.col("Classification"), F.col("n")
    classes = df.groupBy("split", "cell_x", "cell_y", "Classification").agg(
        F.count(F.lit(1)).alias("n"), F.min("z").alias("low"), F.max("z").alias("high"))
    labelled = F.when(code.isNotNull(), n)
    cells = classes.groupBy("split", "cell_x", "cell_y").agg(
        F.sum("n").alias("points"), F.min("low").alias("ground_z"), (F.max("high") - F.min("low")).alias("surface_height"),
        F.max_by(code, F.when(code.isNotNull(), F.struct(n, -code.cast("int")))).alias("Classification"),
        (F.max(labelled) / F.sum(labelled)).alias("class_share"))
    out_dir = out_dir or scratch_path(spark, "land-cover-map")
    cells.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


LAND_COVER_MAP_SQL = """
WITH p AS (SELECT split_part(tile_file, '/', 1) AS split, xyz[1] AS x, xyz[2] AS y, xyz[3] AS z, Classification FROM points),
c AS (SELECT split, CASE WHEN NOT isinf(x) THEN trunc(x / 5.0)::BIGINT END AS cell_x,
        CASE WHEN NOT isinf(y) THEN trunc(y / 5.0)::BIGINT END AS cell_y, z, Classification
      FROM p WHERE NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)),
k AS (SELECT split, cell_x, cell_y, Classification, count(*) AS n FROM c WHERE Classification IS NOT NULL
      GROUP BY split, cell_x, cell_y, Classification),
n AS (SELECT *, row_number() OVER (PARTITION BY split, cell_x, cell_y ORDER BY n DESC, Classification) AS place FROM k)
SELECT c.split, c.cell_x, c.cell_y, count(*) AS points, min(z) AS ground_z, max(z) - min(z) AS surface_height,
  any_value(n.Classification) AS Classification, any_value(n.n)::DOUBLE / count(c.Classification) AS class_share
FROM c LEFT JOIN n ON n.place = 1 AND c.split IS NOT DISTINCT FROM n.split
  AND c.cell_x IS NOT DISTINCT FROM n.cell_x AND c.cell_y IS NOT DISTINCT FROM n.cell_y
GROUP BY c.split, c.cell_x, c.cell_y
"""


def approx_height_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of height above ground per class.

    ``percentile_approx`` keeps a mergeable sketch per class, so a crowded class costs no
    more memory than a small one; with ``accuracy`` 10000 a returned value's rank is off
    by at most a ten-thousandth of the class's heights.
    """
    pts = _points(spark, data_dir).select("tile_file", "xyz", "Classification")
    df = FE.height_above_ground(FE.split_xyz(FE.with_split(pts)))
    h = finite_or_null(F.col("height_above_ground"))
    q = F.percentile_approx(h, [0.25, 0.5, 0.75], accuracy)
    return df.groupBy("Classification").agg(F.count(F.lit(1)).alias("points"), q.alias("__q")).select(
        "Classification", "points", F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"),
        F.col("__q")[2].alias("q75"))


def tile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per tile: size, extent, elevation range, labels and gaps."""
    pts = _points(spark, data_dir).select("tile_file", "xyz", "Classification", "GpsTime")
    df = FE.split_xyz(FE.with_split(pts))
    x, y, z = (finite_or_null(F.col(c)) for c in "xyz")
    return df.groupBy("tile_file").agg(
        F.first("split").alias("split"),
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("x").isNull() | F.col("y").isNull() | F.col("z").isNull()).alias("missing_xyz"),
        F.min(x).alias("min_x"), F.max(x).alias("max_x"),
        F.min(y).alias("min_y"), F.max(y).alias("max_y"),
        F.min(z).alias("min_z"), F.max(z).alias("max_z"),
        F.count_distinct("Classification").alias("classes"),
        F.min("GpsTime").alias("min_gps_time"), F.max("GpsTime").alias("max_gps_time"),
    )


TILE_SUMMARY_SQL = """
WITH b AS (SELECT tile_file, split_part(tile_file, '/', 1) AS split, xyz[1] AS x, xyz[2] AS y, xyz[3] AS z,
                  Classification, GpsTime FROM points)
SELECT tile_file, any_value(split) AS split, count(*) AS points,
  count(*) FILTER (WHERE x IS NULL OR y IS NULL OR z IS NULL) AS missing_xyz,
  min(x) FILTER (WHERE NOT isnan(x)) AS min_x, max(x) FILTER (WHERE NOT isnan(x)) AS max_x,
  min(y) FILTER (WHERE NOT isnan(y)) AS min_y, max(y) FILTER (WHERE NOT isnan(y)) AS max_y,
  min(z) FILTER (WHERE NOT isnan(z)) AS min_z, max(z) FILTER (WHERE NOT isnan(z)) AS max_z,
  count(DISTINCT Classification) AS classes, min(GpsTime) AS min_gps_time, max(GpsTime) AS max_gps_time
FROM b GROUP BY tile_file
"""
