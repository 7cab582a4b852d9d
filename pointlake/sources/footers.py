"""Parquet files as their footers describe them, and files with differing number types as one table.

Tiles from different years store the same column as 16-bit, 32-bit or floating-point numbers, which Spark
cannot read in one go. Here tasks on the cluster read every file's footer (never its data), files with the
same columns are read together, and the groups are cast to types that hold all of their values.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_NUMBERS = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
SIGNED = {pa.uint8(): pa.int16(), pa.uint16(): pa.int32(), pa.uint32(): pa.int64(), pa.uint64(): pa.decimal128(20, 0)}


def _open_store(path: str):
    """The file system that holds ``path``, and the path as that file system wants it."""
    from pyarrow import fs

    scheme, host, below = re.fullmatch(r"(?:([A-Za-z][\w+.-]*):)?(?://([^/]*))?(.*)", path, re.S).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), below
    store, base = fs.FileSystem.from_uri(f"{re.sub('^s3[an]$', 's3', scheme)}://{host or ''}")
    return store, base.rstrip("/") + below


def _spark_schema(stored: pa.Schema) -> T.StructType:
    from pyspark.sql.pandas.types import from_arrow_schema

    def signed(kind: pa.DataType) -> pa.DataType:
        return pa.list_(signed(kind.value_type)) if pa.types.is_list(kind) else SIGNED.get(kind, kind)

    return from_arrow_schema(pa.schema([pa.field(f.name, signed(f.type)) for f in stored]))


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import parquet as pq

    for batch in batches:
        found = []
        for path in batch["path"].to_pylist():
            store, name = _open_store(path)
            with store.open_input_file(name) as file:
                try:
                    footer = pq.read_metadata(file)
                    found.append((path, footer.num_rows, _spark_schema(footer.schema.to_arrow_schema()).json()))
                except (pa.ArrowException, OSError):
                    found.append((path, None, None))
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*found) if found else ((), (), ()), (pa.string(), pa.int64(), pa.string()))], ["path", "rows", "columns"])


def stored_footers(spark: SparkSession, paths: str | list[str], recursive: bool = True) -> DataFrame:
    """path, rows and columns (a schema as JSON) of every ``*.parquet`` file in the given files or folders.

    Rows and columns are null for a file that is no readable Parquet file. Footers are read by the tasks,
    from local or mounted folders, HDFS, Amazon S3 or Google Cloud Storage.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
             .option("pathGlobFilter", "*.parquet").load(paths))
    return files.select("path").mapInArrow(_read_footers, "path string, rows long, columns string")


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds the numbers, or lists of numbers, of both."""
    if a == b:
        return a
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(common_type(a.elementType, b.elementType))
    if a in WHOLE_NUMBERS and b in WHOLE_NUMBERS:
        return max(a, b, key=WHOLE_NUMBERS.index)
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    raise ValueError(f"{a.simpleString()} and {b.simpleString()} have no common number type")


def common_schema(schemas: Iterable[T.StructType]) -> T.StructType:
    """All columns of the given schemas, each with a type that holds every file's values."""
    kinds: dict[str, T.DataType] = {}
    for field in (field for schema in schemas for field in schema):
        try:
            kinds[field.name] = common_type(kinds.get(field.name, field.dataType), field.dataType)
        except ValueError as error:
            raise ValueError(f"column {field.name}: {error}") from None
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


def literal_path(path: str) -> str:
    """A path that Spark takes as it is, without looking for wildcards."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def read_together(footers: DataFrame, file: Column, schema: T.StructType | None = None, folder: str | None = None,
                  skip_damaged: bool = False) -> DataFrame:
    """The rows of the files in ``footers`` as one table, with the column ``tile_file`` made by ``file``.

    Columns are cast to ``schema``, where a value that does not fit is an error; without a schema they get
    types that fit all files. A column that a file lacks is null there. A damaged file is an error unless
    ``skip_damaged`` is set; then the rows read before the damage remain. If all files have the same columns
    and ``folder`` is given, that folder is read whole, without a list of files.
    """
    spark = footers.sparkSession
    groups = footers.groupBy("columns").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    damaged = [row["paths"][0] for row in groups if row["columns"] is None]
    if damaged and not skip_damaged:
        raise ValueError(f"not a readable Parquet file: {damaged[0]}")
    alike = sorted((row["columns"], row["paths"]) for row in groups if row["columns"] is not None)
    stored = [T.StructType.fromJson(json.loads(columns)) for columns, _ in alike]
    target = schema or common_schema(stored)
    reader = (spark.read.option("ignoreCorruptFiles", str(skip_damaged).lower())
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet"))
    tables = []
    for own, (_, paths) in zip(stored, alike):
        whole = folder is not None and len(alike) == 1 and not damaged
        rows = reader.schema(own).parquet(*([folder] if whole else map(literal_path, paths)))
        kinds = {name.lower(): name for name in own.names}
        values = [F.col(f"`{kinds[f.name.lower()]}`") if f.name.lower() in kinds else F.lit(None) for f in target]
        tables.append(rows.select(file.alias("tile_file"), *(v.cast(f.dataType).alias(f.name) for v, f in zip(values, target))))
    if not tables:
        return spark.createDataFrame([], T.StructType([T.StructField("tile_file", T.StringType()), *target]))
    return reduce(DataFrame.union, tables)
