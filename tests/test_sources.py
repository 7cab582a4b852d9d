"""File sources and sinks: tile files and folders, listings, text and CSV, as round trips."""

import os

import pytest
from pyspark.sql import functions as F

from pointlake.sources import text as TXT
from pointlake.sources import tiles as TL


@pytest.fixture(scope="module")
def tile_root(spark, sf001, tmp_path_factory):
    """Write the sf0.01 points as one Parquet file per tile below <root>/<split>/."""
    root = str(tmp_path_factory.mktemp("tiles"))
    pts = spark.read.parquet(f"{sf001}/points.parquet")
    for r in pts.select("tile_file").distinct().collect():
        path = r["tile_file"]
        pts.where(F.col("tile_file") == path).drop("tile_file").coalesce(1).write.parquet(
            os.path.join(root, "_staging", path))
        part = [f for f in os.listdir(os.path.join(root, "_staging", path)) if f.endswith(".parquet")][0]
        os.makedirs(os.path.join(root, os.path.dirname(path)), exist_ok=True)
        os.link(os.path.join(root, "_staging", path, part), os.path.join(root, path))
    return root


def test_scan_parquet_reads_only_listed_files(spark, sf001, tile_root):
    pts = spark.read.parquet(f"{sf001}/points.parquet")
    paths = sorted(r[0] for r in pts.select("tile_file").distinct().collect())[:3]
    got = TL.scan_parquet(spark, tile_root, paths + paths[:1])
    assert got.count() == pts.where(F.col("tile_file").isin(paths)).count()
    assert {r[0] for r in got.select("tile_file").distinct().collect()} == set(paths)


def test_scan_with_declared_schema(spark, sf001, tile_root):
    pts = spark.read.parquet(f"{sf001}/points.parquet")
    path = pts.select("tile_file").first()[0]
    got = TL.scan_parquet(spark, tile_root, [path], schema=TL.TYPED_TILE_SCHEMA)
    assert dict(got.dtypes)["Intensity"] == "smallint"


def test_scan_parquet_dir_ignores_side_files(spark, tile_root):
    folder = os.path.join(tile_root, "val")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("made-up side file for the test\n")
    got = TL.scan_parquet_dir(spark, folder)
    assert got.count() > 0


def test_list_files_keeps_train_names(spark, tile_root):
    names = [os.path.basename(r["path"]) for r in TL.list_files(spark, tile_root).collect()]
    assert names and all("TRAIN" in n.upper() for n in names)


def test_word_count_files_round_trip(spark, tmp_path):
    counts = spark.createDataFrame([("aa", 3), ("bb", 1)], "word string, count long")
    out = str(tmp_path / "wc")
    TXT.write_word_counts(counts, out)
    lines = sorted(r[0] for r in TXT.scan_text(spark, out).select("value").collect())
    assert lines == ["('aa', 3)", "('bb', 1)"]
    with pytest.raises(Exception):
        TXT.write_word_counts(counts, out)
    TXT.write_word_counts(counts.where("word = 'bb'"), out, replace=True)
    assert [r[0] for r in TXT.scan_text(spark, out).select("value").collect()] == ["('bb', 1)"]


def test_csv_round_trip_tagged_by_file(spark, sf001, tmp_path):
    metrics = spark.read.parquet(f"{sf001}/stage_metrics.parquet").select("numStages", "numTasks").limit(2)
    root = tmp_path / "metrics"
    TXT.write_csv(metrics, str(root / "run-a"))
    got = TXT.scan_csv_tagged(spark, str(root))
    assert got.count() == metrics.count()
    assert {r["name_file_csv"] for r in got.collect()} == {"run-a"}


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("numTasks,elapsedTime\n1,10\n")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub/b.csv").write_text("elapsedTime,numTasks\n20,2\n")
    (tmp_path / "c.csv").write_text("numTasks\n3\n")
    got = TXT.scan_csv_tagged(spark, str(tmp_path)).select("csv_file", "name_file_csv", "numTasks", "elapsedTime")
    assert sorted(map(tuple, got.collect())) == [
        ("a.csv", "a", "1", "10"), ("c.csv", "c", "3", None), ("sub/b.csv", "b", "2", "20")]


def test_log_lines_are_numbered_per_file(spark, tmp_path):
    (tmp_path / "x").mkdir()
    (tmp_path / "x/one.log").write_text("made up\n\nlast\n\n")
    (tmp_path / "x/notes.txt").write_text("no log\n")
    spark.createDataFrame([("written by Spark",)], "value string").coalesce(1).write.text(str(tmp_path / "two.log"))
    assert sorted(map(tuple, TXT.scan_logs(spark, str(tmp_path)).collect())) == [
        ("two.log", 1, "written by Spark"), ("x/one.log", 1, "made up"), ("x/one.log", 2, ""), ("x/one.log", 3, "last"),
        ("x/one.log", 4, "")]


def test_large_logs_are_numbered_across_blocks(spark, tmp_path):
    logs = {"a.log": 20_000, "sub/b.log": 3_000}
    (tmp_path / "sub").mkdir()
    for name, lines in logs.items():
        (tmp_path / name).write_text("".join(f"made up {n} {'x' * (n % 90)}\n" for n in range(1, lines + 1)))
    block = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(block)
    spark.conf.set(block, "100k")
    try:
        assert spark.read.text(str(tmp_path / "a.log")).rdd.getNumPartitions() > 5
        got = TXT.scan_logs(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(block, before)
    assert len(got) == sum(logs.values())
    assert all(r["line"].split()[2] == str(r["line_no"]) for r in got)


def test_folder_scan_names_tiles_like_file_scan(spark, tile_root):
    got = {r[0] for r in TL.scan_parquet_dir(spark, os.path.join(tile_root, "val")).select("tile_file").distinct().collect()}
    assert got and all(p.startswith("val/") and p.endswith(".parquet") for p in got)


def test_legacy_files_read_with_declared_text_schema(spark, sf001, tmp_path):
    legacy = spark.read.parquet(f"{sf001}/legacy_points.parquet")
    path = legacy.select("tile_file").first()[0]
    rel = path.split("/", 1)[1]
    legacy.where(F.col("tile_file") == path).drop("tile_file").coalesce(1).write.parquet(str(tmp_path / "stage"))
    part = [f for f in os.listdir(tmp_path / "stage") if f.endswith(".parquet")][0]
    os.makedirs(tmp_path / "root" / os.path.dirname(rel), exist_ok=True)
    os.link(tmp_path / "stage" / part, tmp_path / "root" / rel)
    got = TL.scan_with_schema(spark, str(tmp_path / "root"), [rel])
    assert set(dict(got.dtypes).values()) == {"string"}
    assert got.count() == legacy.where(F.col("tile_file") == path).count()


def test_register_view_is_queryable(spark, sf001):
    from pointlake.sources.tables import register_view

    pts = spark.read.parquet(f"{sf001}/points.parquet").select("Classification")
    view = register_view(pts, "pointlake_test_points")
    try:
        n = spark.sql("SELECT count(*) FROM pointlake_test_points").first()[0]
        assert n == pts.count()
    finally:
        view.unpersist()
        spark.catalog.dropTempView("pointlake_test_points")


def test_point_columns_are_pruned_at_the_scan(spark, sf001):
    from pointlake.operators.prepare import select_point_columns

    df = select_point_columns(spark.read.parquet(f"{sf001}/points.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GpsTime" not in plan and "ScanAngleRank" not in plan
    assert df.columns[0] == "tile_file" and len(df.columns) == 10


@pytest.fixture
def odd_root(spark, tmp_path):
    """Made-up storage: one good tile, one without rows, one that breaks off halfway, one that is no Parquet file."""
    root = tmp_path / "a b+c%20é"
    rows = [([1.0, 2.0, float(i)], i % 1000) for i in range(20_000)] + [(None, 1)]
    schema = "xyz array<double>, Intensity smallint"
    tiles = {"train/x y+%2Fü.parquet": rows, "val/none.parquet": [], "val/broken.parquet": rows}
    for i, (name, content) in enumerate(tiles.items()):
        df = spark.createDataFrame(content, schema).select(*[
            F.col(f.name) if f.name in ("xyz", "Intensity") else F.lit(7).cast(f.dataType).alias(f.name)
            for f in TL.TYPED_TILE_SCHEMA])
        df.coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        part, = (tmp_path / f"stage{i}").glob("part-*")
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        data = bytearray(part.read_bytes())
        if "broken" in name:
            data[200:5000] = b"\xff" * 4800
        (root / name).write_bytes(data)
    (root / "val/text.parquet").write_bytes(b"no Parquet")
    return str(root)


def test_tile_tree_spells_paths_as_stored(spark, odd_root):
    os.remove(os.path.join(odd_root, "val/broken.parquet"))
    os.remove(os.path.join(odd_root, "val/text.parquet"))
    for root in (odd_root, f"file://{odd_root}/"):
        got = TL.scan_tile_tree(spark, root)
        assert got.columns == ["tile_file", *TL.TYPED_TILE_SCHEMA.names]
        assert [tuple(r) for r in got.groupBy("tile_file").count().collect()] == [("train/x y+%2Fü.parquet", 20_001)]


def store_tile(df, tmp_path, name):
    """Write the rows to the one Parquet file ``name``."""
    df.coalesce(1).write.parquet(str(tmp_path / "stage" / name))
    part, = (tmp_path / "stage" / name).glob("part-*")
    (tmp_path / "root" / name).parent.mkdir(parents=True, exist_ok=True)
    os.rename(part, tmp_path / "root" / name)


def test_tiles_of_different_number_types_are_one_table(spark, tmp_path):
    kinds = {"smallint": "float", "bigint": "double", "double": "double", "float": "float"}
    for n, (kind, xyz) in enumerate(kinds.items()):
        rows = spark.range(3).selectExpr(f"array({xyz}(id), {xyz}(1.5)) xyz", f"CAST(id + {n} AS {kind}) Intensity")
        store_tile(rows if n else rows.withColumn("Red", F.lit(1).cast("smallint")), tmp_path, f"val/T [{n}] {{a,b}}.parquet")
    root = str(tmp_path / "root")
    paths = [f"val/T [{n}] {{a,b}}.parquet" for n in range(4)]
    for got in (TL.scan_parquet(spark, root, paths), TL.scan_parquet_dir(spark, f"{root}/val"),
                TL.scan_tile_tree(spark, root, schema=None)):
        assert {"xyz": "array<double>", "Intensity": "double", "Red": "smallint", "tile_file": "string"} == dict(got.dtypes)
        values = {(r["tile_file"], r["Intensity"], r["xyz"][0], r["Red"]) for r in got.collect()}
        assert values == {(p, i + n, i, None if n else 1) for n, p in enumerate(paths) for i in range(3)}
    declared = TL.scan_tile_tree(spark, root)
    assert declared.dtypes[1:] == [(f.name, f.dataType.simpleString()) for f in TL.TYPED_TILE_SCHEMA]
    assert declared.agg(F.sum("Intensity")).first()[0] == 30
    whole = TL.scan_parquet(spark, root, paths[:2])
    assert dict(whole.dtypes)["Intensity"] == "bigint"


def test_unsigned_numbers_and_text_in_tiles(spark, tmp_path):
    import pyarrow as pa
    from pyarrow import parquet as pq

    for name, kind, value in (("a", pa.uint16(), 65_535), ("b", pa.int16(), -1), ("c", pa.string(), "1.000")):
        pq.write_table(pa.table({"Intensity": pa.array([value], kind)}), tmp_path / f"{name}.parquet")
    got = TL.scan_parquet(spark, str(tmp_path), ["a.parquet", "b.parquet"])
    assert {r["Intensity"] for r in got.collect()} == {65_535, -1}
    with pytest.raises(ValueError, match="Intensity"):
        TL.scan_parquet_dir(spark, str(tmp_path))
