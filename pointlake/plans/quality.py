"""Dataset profiling and quality audits over typed and legacy tiles."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointlake.functions.casts import text_to_double
from pointlake.functions.geometry import xyz_element
from pointlake.operators import prepare as PR
from pointlake.operators import quality as Q
from pointlake.operators.features import with_split
from pointlake.plans.sql_parts import legacy_cast
from pointlake.session import attach_scalars, cut_lineage, scratch_path
from pointlake.sources.tables import read_table, register_view
from pointlake.sources.tiles import LEGACY_COLUMNS, TRAIN_WORD_PATTERN, TYPED_TILE_SCHEMA, base_name

log = logging.getLogger(__name__)

# Columns of the pruned point table and the order of its preview.
PREVIEW_COLUMNS = ["tile_file", "GpsTime", "xyz", "Intensity", "Classification", "Red", "Green", "Blue", "Infrared"]
VIEW_COLUMNS = ["xyz", "Intensity", "Classification", "Red", "Green", "Blue", "Infrared"]


def _points(spark, data_dir):
    return read_table(spark, data_dir, "points")


def class_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class dictionary: code and description of every land-cover class."""
    return read_table(spark, data_dir, "class_codes").select("Classification", "Description")


CLASS_DICTIONARY_SQL = "SELECT Classification, Description FROM class_codes"


def class_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per class code over all tiles (null its own group)."""
    return Q.class_counts(_points(spark, data_dir).select("Classification"))


CLASS_COUNT_JOB_SQL = "SELECT Classification, count(*) AS count FROM points GROUP BY Classification"


def class_counts_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and share per class with its description, unseen dictionary classes and
    undescribed codes included."""
    pts = _points(spark, data_dir).select(F.col("Classification").cast("long").alias("Classification"))
    counts = pts.groupBy("Classification").agg(F.count(F.lit(1)).alias("points"))
    codes = read_table(spark, data_dir, "class_codes").select(
        F.col("Classification").cast("long").alias("__code"), "Description")
    joined = counts.join(codes, counts["Classification"].eqNullSafe(codes["__code"]), "full_outer").select(
        F.coalesce(F.col("Classification"), F.col("__code")).alias("Classification"),
        "Description", F.coalesce(F.col("points"), F.lit(0)).alias("points"))
    total = pts.agg(F.count(F.lit(1)).alias("__total"))
    return attach_scalars(joined, total).select(
        "Classification", "Description", "points",
        F.try_divide(F.col("points").cast("double"), F.col("__total").cast("double")).alias("share"))


CLASS_COUNTS_NAMED_SQL = """
WITH c AS (SELECT Classification::BIGINT AS Classification, count(*) AS points FROM points GROUP BY 1),
t AS (SELECT count(*) AS total FROM points)
SELECT coalesce(c.Classification, k.Classification) AS Classification, k.Description,
       coalesce(c.points, 0) AS points,
       CASE WHEN t.total = 0 THEN NULL ELSE coalesce(c.points, 0)::DOUBLE / t.total END AS share
FROM c FULL OUTER JOIN class_codes k ON c.Classification IS NOT DISTINCT FROM k.Classification, t
"""


def split_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and tile files per split."""
    return Q.split_counts(with_split(_points(spark, data_dir).select("tile_file")))


SPLIT_COUNTS_SQL = """
SELECT split_part(tile_file, '/', 1) AS split, count(*) AS points, count(DISTINCT tile_file) AS files
FROM points GROUP BY 1
"""


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls (and NaNs for float columns) in every column of the point table, one pass."""
    return Q.null_counts(_points(spark, data_dir))


def null_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding at least one null, next to the total row count."""
    return Q.null_row_count(_points(spark, data_dir))


def rows_with_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows holding at least one null, unchanged."""
    return PR.rows_with_nulls(_points(spark, data_dir))


def describe_point_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min and max for the 21 numeric point columns."""
    pts = _points(spark, data_dir)
    cols = [c for c in pts.columns if c not in ("tile_file", "xyz")]
    return Q.describe_columns(pts, cols)


QUARTILE_COLUMNS = ["Intensity", "Red", "Green", "Blue", "Infrared", "GpsTime"]


def describe_quartiles(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Summary statistics with exact interpolated quartiles over non-null, non-NaN values."""
    cols = list(columns or QUARTILE_COLUMNS)
    pts = _points(spark, data_dir).select(*cols)
    stats = Q.describe_finite(pts, cols)
    qs = Q.exact_quantiles(pts, cols, [0.25, 0.5, 0.75]).select(
        F.col("column").alias("__c"), F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    return stats.join(F.broadcast(qs), stats["column"] == qs["__c"], "left").select(
        "column", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def summarize_point_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-element summary of (x, y, z, intensity, red, green, blue, infrared)."""
    pts = _points(spark, data_dir)
    xyz = F.col("xyz")
    elements = {
        "x": xyz_element(xyz, 0), "y": xyz_element(xyz, 1), "z": xyz_element(xyz, 2),
        "intensity": F.col("Intensity"), "red": F.col("Red"), "green": F.col("Green"),
        "blue": F.col("Blue"), "infrared": F.col("Infrared"),
    }
    return Q.summarize_vectors(pts, elements)


def preview_points(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of the pruned point table under a full, stable ordering."""
    pts = _points(spark, data_dir).select(*PREVIEW_COLUMNS)
    return PR.preview(pts, n, PREVIEW_COLUMNS)


PREVIEW_POINTS_SQL = """
SELECT tile_file, GpsTime, xyz, Intensity, Classification, Red, Green, Blue, Infrared FROM points
ORDER BY tile_file NULLS FIRST, GpsTime NULLS FIRST, xyz NULLS FIRST, Intensity NULLS FIRST,
  Classification NULLS FIRST, Red NULLS FIRST, Green NULLS FIRST, Blue NULLS FIRST, Infrared NULLS FIRST
LIMIT 20
"""


def sample_points(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of about ``fraction`` of all points.

    A row is told apart by its values, and copies of a row by their number, so copies are
    sampled independently and the choice depends neither on partitioning nor on files.
    """
    return PR.sample_rows(_points(spark, data_dir), fraction, seed)


def load_points_view(spark: SparkSession, data_dir: str, view: str = "points") -> DataFrame:
    """Pruned points, cached and registered as a temporary view, with the class dictionary.

    The view lets analysts query the points by name with SQL; the cache keeps the pruned
    columns in executor memory (spilling to disk) for repeated queries.
    """
    pts = register_view(_points(spark, data_dir).select(*VIEW_COLUMNS), view, cache=True)
    register_view(class_dictionary(spark, data_dir), "class_codes", cache=False)
    for row in preview_points(spark, data_dir).collect():
        log.info("preview: %s", row)
    return pts


LOAD_POINTS_VIEW_SQL = "SELECT xyz, Intensity, Classification, Red, Green, Blue, Infrared FROM points"


# --- legacy text tiles ---------------------------------------------------------------------

def _legacy(spark, data_dir):
    return read_table(spark, data_dir, "legacy_points")


def cast_legacy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """tile_file and the 22 legacy value columns as doubles (unreadable text -> null)."""
    return PR.cast_to_double(_legacy(spark, data_dir)).select("tile_file", *LEGACY_COLUMNS)


CAST_LEGACY_COLUMNS_SQL = "SELECT tile_file, " + ", ".join(
    f"{legacy_cast(c)} AS {c}" for c in LEGACY_COLUMNS) + " FROM legacy_points"


def convert_legacy_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legacy text tiles in the columns and types of typed tiles.

    Whole-number columns take only whole numbers that fit; other values become null. The rows
    are also written to ``out_dir`` (default: a fresh folder below the checkpoint root): one
    file per tile in ``tiles``, and in ``report`` the number of texts per column that became
    null, counted while writing.
    """
    text = {c: F.col(f"text.{c}") for c in LEGACY_COLUMNS}
    number = {c: text_to_double(v) for c, v in text.items()}

    def typed(field: T.StructField) -> Column:
        if field.name == "xyz":
            return F.array(number["x"], number["y"], number["z"])
        value = number[field.name.lower()]
        if field.dataType == T.ShortType():
            value = F.when((value == F.rint(value)) & value.between(-32768, 32767), value)
        return value.cast(field.dataType)

    path = F.regexp_replace("tile_file", "^legacy/", "").alias("tile_file")
    rows = _legacy(spark, data_dir).select(path, F.struct(*LEGACY_COLUMNS).alias("text"))
    rows = rows.select("tile_file", "text", *[typed(f).alias(f.name) for f in TYPED_TILE_SCHEMA])
    names = [f.name for f in TYPED_TILE_SCHEMA if f.name != "xyz"]
    lost = Observation()
    out_dir = out_dir or scratch_path(spark, "typed-tiles")
    watched = rows.observe(lost, *[
        F.count_if(text[c.lower()].isNotNull() & F.col(c).isNull()).alias(c) for c in names])
    watched.drop("text").repartition("tile_file").write.partitionBy("tile_file").parquet(f"{out_dir}/tiles")
    report = [(c, lost.get[c]) for c in names]
    spark.createDataFrame(report, "column string, texts_lost long").coalesce(1).write.parquet(f"{out_dir}/report")
    return rows.drop("text")


def _typed_sql(name: str, kind: str) -> str:
    value = legacy_cast(name.lower())
    if kind != "SMALLINT":
        return f"({value})::{kind} AS {name}"
    return f"CASE WHEN {value} = trunc({value}) AND {value} BETWEEN -32768 AND 32767 THEN ({value})::SMALLINT END AS {name}"


CONVERT_LEGACY_TILES_SQL = (
    "SELECT regexp_replace(tile_file, '^legacy/', '') AS tile_file, ["
    + ", ".join(legacy_cast(c) for c in "xyz") + "] AS xyz, "
    + ", ".join(_typed_sql(f.name, {"short": "SMALLINT"}.get(f.dataType.typeName(), f.dataType.typeName()))
                for f in TYPED_TILE_SCHEMA if f.name != "xyz") + " FROM legacy_points")


def drop_null_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast legacy rows that hold no null and no NaN in any column."""
    return PR.drop_null_rows(cast_legacy_columns(spark, data_dir))


DROP_NULL_ROWS_SQL = "SELECT * FROM (" + CAST_LEGACY_COLUMNS_SQL + ") WHERE tile_file IS NOT NULL AND " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" for c in LEGACY_COLUMNS)


def single_file_null_report(spark: SparkSession, data_dir: str, tile_file: str | None = None) -> DataFrame:
    """Null audit of one legacy tile after casting: nulls per column and the file's rows.

    Without ``tile_file`` the alphabetically first legacy tile is audited.
    """
    legacy = _legacy(spark, data_dir)
    if tile_file is None:
        tile_file = legacy.agg(F.min("tile_file")).first()[0]
    one = PR.cast_to_double(legacy.where(F.col("tile_file") == F.lit(tile_file)))
    report = Q.null_report(one, LEGACY_COLUMNS)
    return report.select(F.lit(tile_file).alias("tile_file"), "column", "null_count", "file_has_nulls", "total_rows")


def tile_null_audit(spark: SparkSession, data_dir: str, pattern: str = TRAIN_WORD_PATTERN) -> DataFrame:
    """Nulls per legacy training file and column after casting, in one pass over all files."""
    legacy = _legacy(spark, data_dir).where(base_name(F.col("tile_file")).rlike(pattern))
    report = Q.file_null_audit(PR.cast_to_double(legacy), LEGACY_COLUMNS)
    audit = cut_lineage(report.select("tile_file", "column", "null_count", "file_has_nulls"))
    log.info("legacy training files with nulls: %s", files_with_nulls(audit).first()[0])
    return audit


TILE_NULL_AUDIT_SQL = """
WITH c AS (SELECT tile_file, """ + ", ".join(f"{legacy_cast(c)} AS {c}" for c in LEGACY_COLUMNS) + """
  FROM legacy_points
  WHERE regexp_matches(lower(regexp_extract(tile_file, '[^/]*$')), '(^|[^a-z0-9_])train([^a-z0-9_]|$)')),
n AS (SELECT tile_file, """ + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in LEGACY_COLUMNS) + """
  FROM c GROUP BY tile_file),
u AS (UNPIVOT n ON """ + ", ".join(LEGACY_COLUMNS) + """ INTO NAME "column" VALUE null_count)
SELECT tile_file, "column", null_count, max(null_count) OVER (PARTITION BY tile_file) > 0 AS file_has_nulls FROM u
"""


def files_with_nulls(audit: DataFrame) -> DataFrame:
    """Number of audited files holding any null."""
    return audit.where("file_has_nulls").agg(F.count_distinct("tile_file").alias("files_with_nulls"))


# Columns left after dropping the acquisition columns and renaming the label.
PROFILE_COLUMNS = ["x", "y", "z", "intensity", "returnnumber", "numberofreturns", "scandirectionflag", "label",
                   "gpstime", "scanchannel", "red", "green", "blue", "infrared"]


def legacy_tile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of cast legacy tiles: complete rows only, acquisition columns dropped.

    Also reports points per class code and nulls per column after the cast. The text is read and
    cast once, into one small row per class code that holds everything; deviations are merged
    exactly from those of the classes.
    """
    cast = PR.cast_to_double(_legacy(spark, data_dir)).withColumn("label", F.col("classification"))
    complete = ~PR.any_null(cast, PROFILE_COLUMNS)
    for c in PROFILE_COLUMNS:
        complete = complete & ~F.isnan(c)
    aggregates = [F.count(F.lit(1)).alias("rows")]
    aggregates += [F.count_if(F.col(c).isNull()).alias(f"nulls__{c}") for c in LEGACY_COLUMNS]
    for c in PROFILE_COLUMNS:
        v = F.when(complete, F.col(c))
        aggregates += [F.count(v).alias(f"n__{c}"), F.avg(v).alias(f"mean__{c}"), F.min(v).alias(f"min__{c}"),
                       F.max(v).alias(f"max__{c}"), (F.var_pop(v) * F.count(v)).alias(f"m2__{c}")]
    classes = cut_lineage(cast.groupBy(F.col("classification").alias("code")).agg(*aggregates))
    for row in classes.orderBy("code").collect():
        log.info("legacy class %s: %s points", row["code"], row["rows"])
    for name, nulls in classes.agg(*[F.sum(f"nulls__{c}").alias(c) for c in LEGACY_COLUMNS]).first().asDict().items():
        log.info("legacy nulls %s: %s", name, nulls or 0)
    parts = classes.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), *[
        F.col(f"{part}__{c}").alias(part) for part in ("n", "mean", "min", "max", "m2")]) for c in PROFILE_COLUMNS])))
    count = F.coalesce(F.sum("n"), F.lit(0))
    whole = parts.groupBy("column").agg(count.alias("count"), F.try_divide(F.sum(F.col("n") * F.col("mean")), count).alias("average"))
    spread = F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("average"), 2))
    found = parts.join(whole, "column").groupBy("column", "count", "average").agg(
        F.when(F.col("count") > 1, F.sqrt(spread / (F.col("count") - 1))).alias("stddev"),
        F.min("min").alias("min"), F.max("max").alias("max"))
    names = F.array(*map(F.lit, PROFILE_COLUMNS))
    empty = spark.range(1).select(F.explode(names).alias("column"))
    return empty.join(found, "column", "left").select(
        "column", F.coalesce("count", F.lit(0).cast("long")).alias("count"), F.col("average").alias("mean"), "stddev", "min", "max")


# --- reference SQL for DuckDB ----------------------------------------------------------------

_POINT_COLUMNS = [
    "tile_file", "xyz", "Intensity", "ReturnNumber", "NumberOfReturns", "ScanDirectionFlag", "Classification",
    "Synthetic", "Keypoint", "Withheld", "Overlap", "ScanAngleRank", "UserData", "PointSourceId", "GpsTime",
    "ScanChannel", "Red", "Green", "Blue", "Infrared", "X", "Y", "Z",
]
_FLOAT_COLUMNS = {"ScanAngleRank", "GpsTime", "X", "Y", "Z"}

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE isnan({c})) AS nan_count" if c in _FLOAT_COLUMNS else "NULL::BIGINT AS nan_count")
    + " FROM points"
    for c in _POINT_COLUMNS
)

NULL_ROW_CHECK_SQL = (
    "SELECT count(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in _POINT_COLUMNS)
    + ") AS rows_with_nulls, count(*) AS total_rows FROM points"
)

ROWS_WITH_NULLS_SQL = "SELECT * FROM points WHERE " + " OR ".join(f"{c} IS NULL" for c in _POINT_COLUMNS)

DESCRIBE_POINT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max FROM points"
    for c in _POINT_COLUMNS if c not in ("tile_file", "xyz")
)

DESCRIBE_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS v FROM points)"
    for c in QUARTILE_COLUMNS
)

_VECTOR_ELEMENTS = {"x": "xyz[1]", "y": "xyz[2]", "z": "xyz[3]", "intensity": "Intensity::DOUBLE",
                    "red": "Red::DOUBLE", "green": "Green::DOUBLE", "blue": "Blue::DOUBLE",
                    "infrared": "Infrared::DOUBLE"}

SUMMARIZE_POINT_VECTORS_SQL = "WITH v AS (SELECT " + ", ".join(
    f"{e} AS {n}" for n, e in _VECTOR_ELEMENTS.items()) + " FROM points), ok AS (SELECT * FROM v WHERE " + " AND ".join(
    f"{n} IS NOT NULL AND NOT isnan({n})" for n in _VECTOR_ELEMENTS) + ") " + " UNION ALL ".join(
    f"SELECT '{n}' AS element, count({n}) AS count, avg({n}) AS mean, stddev_samp({n}) AS std, "
    f"min({n}) AS min, max({n}) AS max FROM ok" for n in _VECTOR_ELEMENTS)

SINGLE_FILE_NULL_REPORT_SQL = """
WITH f AS (SELECT min(tile_file) AS tile_file FROM legacy_points),
c AS (SELECT """ + ", ".join(f"{legacy_cast(c)} AS {c}" for c in LEGACY_COLUMNS) + """
  FROM legacy_points WHERE tile_file = (SELECT tile_file FROM f)),
n AS (SELECT count(*) AS total_rows, """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in LEGACY_COLUMNS) + """ FROM c),
u AS (UNPIVOT n ON """ + ", ".join(LEGACY_COLUMNS) + """ INTO NAME "column" VALUE null_count)
SELECT (SELECT tile_file FROM f) AS tile_file, "column", null_count,
       max(null_count) OVER () > 0 AS file_has_nulls, total_rows FROM u
"""

LEGACY_TILE_PROFILE_SQL = """
WITH c AS (SELECT """ + ", ".join(
    f"{legacy_cast(c)} AS {'label' if c == 'classification' else c}" for c in LEGACY_COLUMNS
    if c not in PR.ACQUISITION_COLUMNS) + """ FROM legacy_points),
k AS (SELECT * FROM c WHERE """ + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in PROFILE_COLUMNS) + """)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM k" for c in PROFILE_COLUMNS)


# --- per-tile anomaly audits ---------------------------------------------------------------

# Largest value of a 16-bit signed band; a band sum above it overflows 16-bit arithmetic.
SHORT_MAX = 32767


def tile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile, in one pass: rows and counts of each known defect of laser points.

    short_xyz: coordinate array null or with fewer than three values; nan_z: NaN
    elevation; null_bands: any of the four bands null; zero_returns: pulse with 0 returns;
    return_above_count: return number above the number of returns; black_bands: all four
    bands 0; band_sum_overflow: Red + Infrared above the 16-bit range; null_label: no class.
    """
    pts = _points(spark, data_dir)
    z = xyz_element(F.col("xyz"), 2)
    bands = [F.col(c) for c in ("Red", "Green", "Blue", "Infrared")]
    any_null_band = bands[0].isNull() | bands[1].isNull() | bands[2].isNull() | bands[3].isNull()
    black = (bands[0] == 0) & (bands[1] == 0) & (bands[2] == 0) & (bands[3] == 0)
    return pts.groupBy("tile_file").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("xyz").isNull() | (F.size("xyz") < 3)).alias("short_xyz"),
        F.count_if(F.isnan(z)).alias("nan_z"),
        F.count_if(any_null_band).alias("null_bands"),
        F.count_if(F.col("NumberOfReturns") == 0).alias("zero_returns"),
        F.count_if(F.col("ReturnNumber") > F.col("NumberOfReturns")).alias("return_above_count"),
        F.count_if(black).alias("black_bands"),
        F.count_if(F.col("Red").cast("int") + F.col("Infrared").cast("int") > SHORT_MAX).alias("band_sum_overflow"),
        F.count_if(F.col("Classification").isNull()).alias("null_label"),
    )


TILE_ANOMALIES_SQL = """
SELECT tile_file, count(*) AS points,
  count(*) FILTER (WHERE xyz IS NULL OR len(xyz) < 3) AS short_xyz,
  count(*) FILTER (WHERE isnan(xyz[3])) AS nan_z,
  count(*) FILTER (WHERE Red IS NULL OR Green IS NULL OR Blue IS NULL OR Infrared IS NULL) AS null_bands,
  count(*) FILTER (WHERE NumberOfReturns = 0) AS zero_returns,
  count(*) FILTER (WHERE ReturnNumber > NumberOfReturns) AS return_above_count,
  count(*) FILTER (WHERE Red = 0 AND Green = 0 AND Blue = 0 AND Infrared = 0) AS black_bands,
  count(*) FILTER (WHERE Red::INTEGER + Infrared::INTEGER > 32767) AS band_sum_overflow,
  count(*) FILTER (WHERE Classification IS NULL) AS null_label
FROM points GROUP BY tile_file
"""


def duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile: rows, distinct rows and exact repeats (rows beyond the first copy).

    Rows are grouped by all their values with map-side partial aggregation, so a tile's
    copies are combined before the shuffle; the per-tile totals then sum small counts.
    """
    pts = _points(spark, data_dir)
    copies = pts.groupBy(*pts.columns).agg(F.count(F.lit(1)).alias("__n"))
    return copies.groupBy("tile_file").agg(
        F.sum("__n").alias("points"), F.count(F.lit(1)).alias("distinct_points"),
        (F.sum("__n") - F.count(F.lit(1))).alias("repeated_points"))


DUPLICATE_POINTS_SQL = """
WITH c AS (SELECT tile_file, count(*) AS n FROM points GROUP BY """ + ", ".join(_POINT_COLUMNS) + """)
SELECT tile_file, sum(n)::BIGINT AS points, count(*) AS distinct_points, (sum(n) - count(*))::BIGINT AS repeated_points
FROM c GROUP BY tile_file
"""


def legacy_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy text copies next to their typed tiles.

    Per legacy tile: the typed tile path it copies (without the leading ``legacy/``), its
    rows, its complete rows after the cast (no null or NaN value), and the rows of the
    typed tile (0 when the typed tile has none). Both sides are aggregated per tile before
    the join, so the join is between two per-tile tables.
    """
    cast = PR.cast_to_double(_legacy(spark, data_dir))
    complete = F.lit(True)
    for c in LEGACY_COLUMNS:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    legacy = cast.groupBy("tile_file").agg(
        F.count(F.lit(1)).alias("legacy_rows"), F.count_if(complete).alias("legacy_complete_rows")
    ).withColumn("tile_path", F.regexp_replace("tile_file", "^legacy/", ""))
    typed = _points(spark, data_dir).groupBy(F.col("tile_file").alias("__typed")).agg(
        F.count(F.lit(1)).alias("typed_rows"))
    joined = legacy.join(typed, F.col("tile_path") == F.col("__typed"), "left")
    return joined.select(F.col("tile_file").alias("legacy_file"), "tile_path", "legacy_rows", "legacy_complete_rows",
                         F.coalesce("typed_rows", F.lit(0)).alias("typed_rows"))


LEGACY_COPY_CHECK_SQL = """
WITH c AS (SELECT tile_file, """ + ", ".join(f"{legacy_cast(c)} AS {c}" for c in LEGACY_COLUMNS) + """ FROM legacy_points),
l AS (SELECT tile_file, count(*) AS legacy_rows,
             count(*) FILTER (WHERE """ + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in LEGACY_COLUMNS) + """) AS legacy_complete_rows
      FROM c GROUP BY tile_file),
t AS (SELECT tile_file, count(*) AS typed_rows FROM points GROUP BY tile_file)
SELECT l.tile_file AS legacy_file, regexp_replace(l.tile_file, '^legacy/', '') AS tile_path, l.legacy_rows,
       l.legacy_complete_rows, coalesce(t.typed_rows, 0) AS typed_rows
FROM l LEFT JOIN t ON regexp_replace(l.tile_file, '^legacy/', '') = t.tile_file
"""

# A day in GPS seconds: points stamped this long before their tile's latest point are late.
LATE_GAP_SECONDS = 86_400.0


def late_points(spark: SparkSession, data_dir: str, gap_seconds: float = LATE_GAP_SECONDS) -> DataFrame:
    """Per tile: points, points with a GPS time, and late points stamped more than
    ``gap_seconds`` before the tile's latest GPS time, with the earliest and latest times.

    The latest time per tile is a partial aggregate joined back on the tile; a crowded tile
    is split by adaptive execution in that join.
    """
    timed = F.when(~F.isnan("GpsTime"), F.col("GpsTime")).alias("GpsTime")  # NaN is no time
    pts = _points(spark, data_dir).select("tile_file", timed)
    latest = pts.groupBy(F.col("tile_file").alias("__t")).agg(F.max("GpsTime").alias("__latest"))
    j = pts.join(latest, F.col("tile_file") == F.col("__t"), "left")
    late = F.col("GpsTime") < F.col("__latest") - F.lit(float(gap_seconds))
    return j.groupBy("tile_file").agg(
        F.count(F.lit(1)).alias("points"), F.count("GpsTime").alias("timed_points"),
        F.count_if(late).alias("late_points"), F.min("GpsTime").alias("earliest_gps_time"),
        F.max("GpsTime").alias("latest_gps_time"))


LATE_POINTS_SQL = """
WITH p AS (SELECT tile_file, CASE WHEN NOT isnan(GpsTime) THEN GpsTime END AS GpsTime FROM points),
m AS (SELECT tile_file, max(GpsTime) AS latest FROM p GROUP BY tile_file)
SELECT p.tile_file, count(*) AS points, count(p.GpsTime) AS timed_points,
       count(*) FILTER (WHERE p.GpsTime < m.latest - 86400.0) AS late_points,
       min(p.GpsTime) AS earliest_gps_time, max(p.GpsTime) AS latest_gps_time
FROM p JOIN m ON p.tile_file = m.tile_file GROUP BY p.tile_file
"""
