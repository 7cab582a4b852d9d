"""Per-point features for land-cover classification.

Terrain features come from square ground cells: height above the lowest point of a 5 m
cell, and density, elevation spread, range and roughness of a 2 m cell. Cells group the
points of one split (or of any other key the caller names) across tiles.

Cell statistics are computed as an aggregate and joined back, never as a window over the
cell: a window would buffer a whole cell in one task, and one crowded tile can put a large
share of all points into a handful of cells. One aggregate with map-side
partial aggregation combines each cell combination in a single pass and a single shuffle of
partial results, small windows over the aggregated rows roll combinations up into their
cells, and one join attaches the statistics to the points (adaptive execution splits a
skewed cell, or broadcasts the cell table when small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.functions import returns as R
from pointlake.functions import spectral as S
from pointlake.functions.common import finite_or_null
from pointlake.functions.geometry import cell_index, cell_pair, xyz_element
from pointlake.sources.tiles import split_of

# Cell sizes in metres: ground cells for height, neighbourhood cells for local statistics.
GROUND_CELL_SIZE = 5.0
LOCAL_CELL_SIZE = 2.0
# At most this many cells are handled as crowded ones.
CROWDED_CELLS = 10_000
# Denominator offset of roughness (elevation spread over range).
ROUGHNESS_EPSILON = 0.01

# The 21 classification features, in vector order.
FEATURE_COLUMNS = [
    "Intensity", "Red", "Green", "Blue", "Infrared", "ReturnNumber", "NumberOfReturns",
    "x", "y", "z", "height_above_ground", "local_density", "local_z_std", "local_z_range",
    "roughness", "return_ratio", "is_single_return", "is_last_return", "ndvi",
    "green_red_ratio", "ndwi",
]
# The features that depend on a point's neighbours.
TERRAIN_COLUMNS = ["height_above_ground", "local_density", "local_z_std", "local_z_range", "roughness"]


def with_split(df: DataFrame, path_col: str = "tile_file") -> DataFrame:
    """Add ``split``: the text of the tile path before the first '/'."""
    return df.withColumn("split", split_of(F.col(path_col)))


def split_xyz(df: DataFrame, xyz_col: str = "xyz") -> DataFrame:
    """Add x, y, z from elements 0, 1 and 2 of the coordinate array (null when missing)."""
    return df.withColumns({n: xyz_element(F.col(xyz_col), i) for i, n in enumerate("xyz")})


def grid_cells(df: DataFrame, size: float = LOCAL_CELL_SIZE, x: str = "x", y: str = "y") -> DataFrame:
    """Add cell_x, cell_y: coordinates divided by ``size`` and truncated toward zero.

    Each part is computed on its own; a null or NaN coordinate nulls only its part.
    """
    return df.withColumns({"cell_x": cell_index(F.col(x), size), "cell_y": cell_index(F.col(y), size)})


def _valid_z(z: Column) -> Column:
    return F.when(~F.isnan(z), z)


def cell_statistics(df: DataFrame, keys: list[str], ground_size: float = GROUND_CELL_SIZE,
                    local_size: float = LOCAL_CELL_SIZE, within: list[str] | None = None,
                    totals: dict[str, Column] | None = None) -> DataFrame:
    """Terrain statistics for every (keys, ground cell, local cell) combination present.

    Returns the keys and the four cell parts (prefixed ``__s``) plus the height reference and
    local statistics: ``ground_z`` (least non-NaN z of the ground cell), ``local_density``,
    ``local_z_std``, ``local_z_range``, and ``__rows``, the points of the combination.
    Input needs ``keys`` and x, y, z. ``within`` divides each combination further by other
    columns, and ``totals`` names more aggregates to compute per row of the result.

    Each point is aggregated once, into its combination of ground and local cell (count,
    mean, sum of squared deviations, extremes), with map-side partial aggregation. The
    combinations are then rolled up into their cells with windows over the aggregated
    rows, which hold one cell's few combinations each (a 2 m cell meets at most four 5 m
    cells). Deviations merge exactly: M2 = sum(M2_i + n_i * (mean_i - mean)^2).
    """
    gx, gy = cell_pair(F.col("x"), F.col("y"), ground_size)
    lx, ly = cell_pair(F.col("x"), F.col("y"), local_size)
    cells = df.withColumns({"__gx": gx, "__gy": gy, "__lx": lx, "__ly": ly, "__z": F.col("z").cast("double")})
    within, totals = list(within or []), dict(totals or {})
    z = F.col("__z")
    both = [*keys, "__gx", "__gy", "__lx", "__ly"]
    combos = cells.groupBy(*both, *within).agg(
        *[total.alias(name) for name, total in totals.items()],
        F.count(F.lit(1)).alias("__rows"),
        F.count(z).alias("__nz"),
        F.avg(z).alias("__mean"),
        (F.var_pop(z) * F.count(z)).alias("__m2"),
        F.max(F.isnan(z).cast("int")).alias("__has_nan"),
        F.min(z).alias("__zmin"),
        F.max(z).alias("__zmax"),
        F.min(_valid_z(z)).alias("__gmin"),
    )
    w_ground = Window.partitionBy(*keys, "__gx", "__gy")
    w_local = Window.partitionBy(*keys, "__lx", "__ly")
    nz = F.col("__nz")
    weighted = F.when(nz > 0, nz * F.col("__mean")).otherwise(F.lit(0.0))
    local_nz = F.sum(nz).over(w_local)
    rolled = combos.select(
        *both, *within, *totals, "__rows", "__nz", "__mean", "__m2",
        F.min("__gmin").over(w_ground).alias("ground_z"),
        F.sum("__rows").over(w_local).alias("local_density"),
        local_nz.alias("__lnz"),
        F.try_divide(F.sum(weighted).over(w_local), local_nz.cast("double")).alias("__lmean"),
        F.max("__has_nan").over(w_local).alias("__lnan"),
        F.min("__zmin").over(w_local).alias("__lmin"),
        F.max("__zmax").over(w_local).alias("__lmax"),
    )
    spread = F.when(nz > 0, F.col("__m2") + nz * F.pow(F.col("__mean") - F.col("__lmean"), 2)).otherwise(F.lit(0.0))
    rolled = rolled.withColumn("__lm2", F.sum(spread).over(w_local))
    nan = F.lit(float("nan"))
    has_nan = F.col("__lnan") == 1
    std = (
        F.when(has_nan, nan)
        .when(F.col("__lnz") < 2, F.lit(0.0))
        .otherwise(F.sqrt(F.greatest(F.lit(0.0), F.col("__lm2")) / (F.col("__lnz") - 1)))
    )
    z_range = F.when(has_nan, nan).otherwise(F.col("__lmax") - F.col("__lmin"))
    return rolled.select(*[F.col(c).alias("__s" + c) for c in both], "ground_z", "local_density",
                         std.alias("local_z_std"), z_range.alias("local_z_range"), "__rows", *within, *totals)


def mean_features(df: DataFrame, by: list[str], columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Points and the mean of every feature per group, null and NaN values skipped.

    ``df`` needs split, x, y, z, the ``by`` columns and all ``columns`` but the terrain
    features. Those are the same for all points of a cell (height apart, which is z less the
    cell's ground), so they are averaged from counts per cell and group. All other features are
    averaged straight per group. Only the two small results are joined, never the points.
    """
    straight = [c for c in columns if c not in TERRAIN_COLUMNS]
    means = df.groupBy(*by).agg(F.count(F.lit(1)).alias("points"), *[
        F.avg(finite_or_null(F.col(c))).alias(f"mean_{c}") for c in straight])
    terrain = [c for c in columns if c in TERRAIN_COLUMNS]
    if not terrain:
        return means
    z = finite_or_null(F.col("z"))
    cells = cell_statistics(df, ["split"], within=[c for c in by if c != "split"],
                            totals={"__sum_z": F.sum(z), "__n_z": F.count(z)})
    cells = roughness(cells.withColumnRenamed("__ssplit", "split"))

    def mean(c: str) -> Column:
        if c == "height_above_ground":
            total, count = F.col("__sum_z") - F.col("__n_z") * F.col("ground_z"), F.col("__n_z")
        else:
            value = finite_or_null(F.col(c))
            total, count = value * F.col("__rows"), F.when(value.isNotNull(), F.col("__rows"))
        return F.try_divide(F.sum(total), F.sum(count).cast("double")).alias(f"mean_{c}")

    groups = cells.groupBy(*[F.col(c).alias(f"__{c}") for c in by]).agg(*map(mean, terrain))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]
    return means.join(groups, same).select(*by, "points", *[f"mean_{c}" for c in columns])


def add_terrain_features(df: DataFrame, keys: list[str] | None = None,
                         ground_size: float = GROUND_CELL_SIZE, local_size: float = LOCAL_CELL_SIZE,
                         hot_cell_rows: int | None = None) -> DataFrame:
    """Add height_above_ground, local_density, local_z_std, local_z_range and roughness.

    ``df`` needs x, y, z and the ``keys`` columns (default ``split``). Rows are never
    dropped or duplicated: each point meets exactly one row of the cell table.

    By default a crowded cell in the join is left to adaptive execution's skew-join split.
    With ``hot_cell_rows`` the split is explicit: the cell table is materialised once in the
    checkpoint folder, every cell combination with more points than ``hot_cell_rows`` is
    split into ceil(points / hot_cell_rows) salted parts, its statistics row is copied once
    per part, and each of its points picks a part by a hash of its values. There are
    at most rows / ``hot_cell_rows`` crowded combinations; Spark broadcasts them to the points
    if their size allows.
    """
    keys = list(keys or ["split"])
    stats = cell_statistics(df, keys, ground_size, local_size)
    gx, gy = cell_pair(F.col("x"), F.col("y"), ground_size)
    lx, ly = cell_pair(F.col("x"), F.col("y"), local_size)
    pts = df.withColumns({"__gx": gx, "__gy": gy, "__lx": lx, "__ly": ly})
    join_cols = [*keys, "__gx", "__gy", "__lx", "__ly"]
    cond = [F.col(c).eqNullSafe(F.col("__s" + c)) for c in join_cols]
    if hot_cell_rows:
        from pointlake.session import cut_lineage

        stats = cut_lineage(stats)
        salts = F.greatest(F.lit(1), F.ceil(F.col("__rows") / F.lit(hot_cell_rows)))
        hot = stats.where(F.col("__rows") > hot_cell_rows).select(
            *[F.col("__s" + c).alias("__h" + c) for c in join_cols], salts.cast("long").alias("__salts"))
        if not hot.isEmpty():
            hot_cond = [F.col(c).eqNullSafe(F.col("__h" + c)) for c in join_cols]
            pts = pts.join(hot, hot_cond, "left").drop(*["__h" + c for c in join_cols])
            row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
            pts = pts.withColumn("__salt", F.when(F.col("__salts").isNull(), F.lit(0)).otherwise(
                F.pmod(row_hash, F.col("__salts")))).drop("__salts")
            stats = stats.withColumn("__ssalt", F.explode(F.sequence(F.lit(0), salts.cast("long") - 1)))
            cond = cond + [F.col("__salt") == F.col("__ssalt")]
    out = pts.join(stats, cond, "left").drop(*["__s" + c for c in join_cols], "__salt", "__ssalt", "__rows")
    z = F.col("z").cast("double")
    out = out.withColumn("height_above_ground", z - F.col("ground_z"))
    return roughness(out).drop("__gx", "__gy", "__lx", "__ly", "ground_z")


def _attach_cell_aggregate(df: DataFrame, keys: list[str], size: float, aggs: dict[str, Column]) -> DataFrame:
    """Aggregate per (keys, cell) with map-side partial aggregation and join the result
    back to every point of the cell (null cell parts match each other).

    A cell with more than a ten-thousandth of all points is crowded. There are fewer than
    ``CROWDED_CELLS`` of them however large the data, so their statistics are broadcast, and
    their points stay where they are. Only the other points are shuffled by cell.
    """
    cx, cy = cell_pair(F.col("x"), F.col("y"), size)
    pts = df.withColumns({"__cx": cx, "__cy": cy})
    group = [*keys, "__cx", "__cy"]
    stats = pts.groupBy(*group).agg(F.count(F.lit(1)).alias("__points"), *[e.alias(n) for n, e in aggs.items()])
    stats = stats.select(*[F.col(c).alias("__s" + c) for c in group], "__points", *aggs)
    crowded = F.broadcast(stats.where(F.col("__points") > df.count() / CROWDED_CELLS))
    cond = [F.col(c).eqNullSafe(F.col("__s" + c)) for c in group]
    others = pts.join(crowded, cond, "left_anti").join(stats, cond, "left")
    return pts.join(crowded, cond).union(others).drop(*group[len(keys):], "__points", *["__s" + c for c in group])


def height_above_ground(df: DataFrame, keys: list[str] | None = None, size: float = GROUND_CELL_SIZE) -> DataFrame:
    """Add height_above_ground = z minus the least non-NaN z of the point's ground cell."""
    z = F.col("z").cast("double")
    out = _attach_cell_aggregate(df, list(keys or ["split"]), size, {"__ground_z": F.min(_valid_z(z))})
    return out.withColumn("height_above_ground", z - F.col("__ground_z")).drop("__ground_z")


def local_stats(df: DataFrame, keys: list[str] | None = None, size: float = LOCAL_CELL_SIZE) -> DataFrame:
    """Add local_density, local_z_std, local_z_range and roughness of the point's cell.

    density counts every row of the cell; the deviation is the sample deviation of non-null
    z (0.0 below two values); a NaN z makes deviation, range and roughness NaN.
    """
    z = F.col("z").cast("double")
    out = _attach_cell_aggregate(df, list(keys or ["split"]), size, {
        "local_density": F.count(F.lit(1)),
        "__nz": F.count(z),
        "__std": F.stddev_samp(z),
        "__has_nan": F.max(F.isnan(z).cast("int")),
        "__zmin": F.min(z),
        "__zmax": F.max(z),
    })
    nan = F.lit(float("nan"))
    has_nan = F.col("__has_nan") == 1
    std = F.when(has_nan, nan).when(F.col("__nz") < 2, F.lit(0.0)).otherwise(F.col("__std"))
    z_range = F.when(has_nan, nan).otherwise(F.col("__zmax") - F.col("__zmin"))
    out = out.withColumns({"local_z_std": std, "local_z_range": z_range})
    return roughness(out).drop("__nz", "__std", "__has_nan", "__zmin", "__zmax")


def roughness(df: DataFrame) -> DataFrame:
    """Add roughness = local_z_std / (local_z_range + 0.01), 0.0 when that is null."""
    value = F.try_divide(F.col("local_z_std"), F.col("local_z_range") + F.lit(ROUGHNESS_EPSILON))
    return df.withColumn("roughness", F.coalesce(value, F.lit(0.0)))


def return_features(df: DataFrame, r: str = "ReturnNumber", n: str = "NumberOfReturns") -> DataFrame:
    """Add return_ratio, is_single_return and is_last_return."""
    rc, nc = F.col(r), F.col(n)
    return df.withColumns({
        "return_ratio": R.return_ratio(rc, nc),
        "is_single_return": R.is_single_return(nc),
        "is_last_return": R.is_last_return(rc, nc),
    })


def vegetation_index(df: DataFrame) -> DataFrame:
    """Add ndvi and green_red_ratio from the Red, Green and Infrared bands."""
    return df.withColumns({
        "ndvi": S.ndvi(F.col("Red"), F.col("Infrared")),
        "green_red_ratio": S.green_red_ratio(F.col("Green"), F.col("Red")),
    })


def water_index(df: DataFrame) -> DataFrame:
    """Add ndwi from the Green and Infrared bands."""
    return df.withColumn("ndwi", S.ndwi(F.col("Green"), F.col("Infrared")))


def point_features(points: DataFrame, keys: list[str] | None = None,
                   carry: list[str] | None = None, hot_cell_rows: int | None = None) -> DataFrame:
    """The full feature table: one row per point with the 21 features.

    ``points`` holds tile_file, xyz, the label and the bands and return counts. Cells
    group rows sharing ``keys`` (default: the split, derived from tile_file). Output
    columns: tile_file, split, Classification, then the features in vector order, then
    any ``carry`` columns. ``hot_cell_rows`` turns on the explicit split of crowded cells
    described in ``add_terrain_features``.
    """
    carry = list(carry or [])
    df = points if "split" in points.columns else with_split(points)
    df = split_xyz(df)
    df = add_terrain_features(df, keys or ["split"], hot_cell_rows=hot_cell_rows)
    df = vegetation_index(water_index(return_features(df)))
    return df.select("tile_file", "split", "Classification", *FEATURE_COLUMNS, *carry)
