"""Point tiles: typed and legacy layouts, file lists, folders and storage listings.

Tiles reach the engine in two layouts. In the *file* layout every tile is its own Parquet
file below a root folder (``train/TRAIN-0436_6399-002955400.parquet``); in the *table*
layout the points of many tiles sit in one dataset whose ``tile_file`` column carries each
row's tile path. Both are read as one DataFrame with a ``tile_file`` column, so every later
operator works the same way on either.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointlake.sources.footers import literal_path, read_together, stored_footers

# The typed tile schema: column names and Spark types of a stored tile.
TYPED_TILE_SCHEMA = T.StructType(
    [
        T.StructField("xyz", T.ArrayType(T.DoubleType()), True),
        T.StructField("Intensity", T.ShortType(), True),
        T.StructField("ReturnNumber", T.ShortType(), True),
        T.StructField("NumberOfReturns", T.ShortType(), True),
        T.StructField("ScanDirectionFlag", T.ShortType(), True),
        T.StructField("Classification", T.ShortType(), True),
        T.StructField("Synthetic", T.ShortType(), True),
        T.StructField("Keypoint", T.ShortType(), True),
        T.StructField("Withheld", T.ShortType(), True),
        T.StructField("Overlap", T.ShortType(), True),
        T.StructField("ScanAngleRank", T.FloatType(), True),
        T.StructField("UserData", T.ShortType(), True),
        T.StructField("PointSourceId", T.ShortType(), True),
        T.StructField("GpsTime", T.DoubleType(), True),
        T.StructField("ScanChannel", T.ShortType(), True),
        T.StructField("Red", T.ShortType(), True),
        T.StructField("Green", T.ShortType(), True),
        T.StructField("Blue", T.ShortType(), True),
        T.StructField("Infrared", T.ShortType(), True),
        T.StructField("X", T.FloatType(), True),
        T.StructField("Y", T.FloatType(), True),
        T.StructField("Z", T.FloatType(), True),
    ]
)

# The 22 value columns of legacy tiles, all stored as text, in stored order.
LEGACY_COLUMNS = [
    "x", "y", "z", "intensity", "returnnumber", "numberofreturns", "scandirectionflag",
    "edgeofflightline", "classification", "synthetic", "keypoint", "withheld", "overlap",
    "scananglerank", "userdata", "pointsourceid", "gpstime", "scanchannel", "red", "green",
    "blue", "infrared",
]

LEGACY_TILE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LEGACY_COLUMNS])

# The nine columns the classifier reads from a tile.
CLASSIFIER_COLUMNS = [
    "xyz", "Intensity", "Classification", "Red", "Green", "Blue", "Infrared",
    "ReturnNumber", "NumberOfReturns",
]

# A file name holds the word TRAIN, in any case, between non-word characters.
TRAIN_WORD_PATTERN = r"(?i)(^|[^a-z0-9_])train([^a-z0-9_]|$)"


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def split_of(path: Column) -> Column:
    """Split name of a tile path: the text before the first '/'."""
    return F.substring_index(path, "/", 1)


def in_split(path: Column, split: str) -> Column:
    """Rows of one split; a prefix test, so Parquet can skip row groups by statistics."""
    return path.startswith(split + "/")


# --- file layout -------------------------------------------------------------------------

def tile_path_of(file_path: Column) -> Column:
    """A tile's path as the rest of the engine names it: split folder and file name (the
    last two parts of the stored file's path)."""
    return F.regexp_extract(file_path, r"([^/]+/[^/]+)$", 1)


def scan_parquet(spark: SparkSession, root: str, paths: Iterable[str],
                 schema: T.StructType | None = None) -> DataFrame:
    """Read tile files (paths relative to ``root``) as one table with a ``tile_file`` column.

    Only the listed files are opened. A path listed twice is read once. Tiles may store a column in
    different number types; it gets the narrowest type that fits all, or that of ``schema``.
    """
    rel = sorted(set(paths))
    if not rel:
        raise ValueError("no tile files to read")
    root = root.rstrip("/")
    footers = stored_footers(spark, [literal_path(f"{root}/{p}") for p in rel])
    return _tile_file_last(read_together(footers, tile_path_of(stored_path()), schema))


def scan_with_schema(spark: SparkSession, root: str, paths: Iterable[str],
                     schema: T.StructType = LEGACY_TILE_SCHEMA) -> DataFrame:
    """Read tile files with a declared schema (default: the 22 text columns of legacy tiles).

    Stored numbers of any type are cast to the declared one; a value that does not fit is an error."""
    return scan_parquet(spark, root, paths, schema=schema)


def scan_parquet_dir(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every ``*.parquet`` file of a folder as one table (side files are ignored)."""
    footers = stored_footers(spark, folder, recursive=False)
    return _tile_file_last(read_together(footers, tile_path_of(stored_path()), schema))


def _tile_file_last(tiles: DataFrame) -> DataFrame:
    return tiles.select(*[c for c in tiles.columns if c != "tile_file"], "tile_file")


def stored_path() -> Column:
    """The path of the file that a row comes from, spelled as in storage."""
    # Spark gives it URL-encoded, but for '+', which decoding would turn into a space.
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def path_below(root: str, path: Column) -> Column:
    """``path`` without its root folder; scheme and host may be spelled differently in both."""
    host = r"^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/]*)?"
    folder = re.sub("/+", "/", re.sub(host, "", root)).rstrip("/")
    return F.regexp_replace(path, host + re.escape(folder) + "/+", "")


def scan_tile_tree(spark: SparkSession, root: str, schema: T.StructType | None = TYPED_TILE_SCHEMA,
                   skip_damaged: bool = False) -> DataFrame:
    """Read every tile below ``root``, an absolute path, at any depth as one table.

    ``tile_file`` is each file's path below the root, spelled as in storage. Stored numbers of any type are
    cast to ``schema``; with None, every column gets the narrowest type that fits all tiles. A damaged file
    is an error unless ``skip_damaged`` is set; then the rows read before the damage remain.
    """
    return read_together(stored_footers(spark, root), path_below(root, stored_path()), schema, root, skip_damaged)


def list_files(spark: SparkSession, root: str, pattern: str = TRAIN_WORD_PATTERN) -> DataFrame:
    """Recursive storage listing of ``root`` keeping base names that match ``pattern``.

    Uses the ``binaryFile`` source for its listing only: the ``content`` column is never
    selected, so no file body is read.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", "length", "modificationTime")
    )
    return listing.where(base_name(F.col("path")).rlike(pattern))


# --- table layout ------------------------------------------------------------------------

def read_tile_files(points: DataFrame, paths: Iterable[str] | DataFrame,
                    path_col: str = "file_path") -> DataFrame:
    """Rows of ``points`` whose ``tile_file`` equals one of ``paths`` exactly.

    A Python list becomes an ``IN`` filter that Parquet uses to skip row groups; a
    DataFrame of paths (column ``path_col``) becomes a left-semi join, so a path listed
    twice never duplicates rows and the path list never passes through the driver.
    """
    if isinstance(paths, DataFrame):
        chosen = paths.select(F.col(path_col).alias("__path")).distinct()
        return points.join(chosen, points["tile_file"] == chosen["__path"], "left_semi")
    wanted = sorted(set(paths))
    return points.where(F.col("tile_file").isin(wanted))


def read_tile_folder(points: DataFrame, split: str) -> DataFrame:
    """Every tile of one split folder: paths ``<split>/...parquet`` (case matters)."""
    path = F.col("tile_file")
    return points.where(in_split(path, split) & path.endswith(".parquet"))


def train_listing(listing: DataFrame, pattern: str = TRAIN_WORD_PATTERN) -> DataFrame:
    """Stored files whose base name holds the word TRAIN: path, file_name, length."""
    name = base_name(F.col("path"))
    return listing.where(name.rlike(pattern)).select("path", name.alias("file_name"), "length")


def stored_tiles(listing: DataFrame, prefix: str = "data/") -> DataFrame:
    """Tile files of a storage listing, paths relative to the data folder.

    Keeps paths ending in ``.parquet`` (case matters) whose base name does not start with
    a dot, so side files, markers, READMEs and upper-case copies drop out.
    """
    rel = F.regexp_replace(F.col("path"), "^" + re.escape(prefix), "")
    return (
        listing.select(rel.alias("tile_path"), "modification_time", "length")
        .where(F.col("tile_path").endswith(".parquet") & ~base_name(F.col("tile_path")).startswith("."))
    )
