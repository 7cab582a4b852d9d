"""Property tests: point features against a brute-force computation on random point sets."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from pointlake.operators import features as FE

DDL = ("tile_file string, xyz array<double>, Intensity smallint, Classification smallint, Red smallint, "
       "Green smallint, Blue smallint, Infrared smallint, ReturnNumber smallint, NumberOfReturns smallint")

coord = st.one_of(st.floats(-12, 12, allow_nan=False).map(lambda v: round(v, 2)), st.just(float("nan")))
point = st.tuples(
    st.sampled_from(["train/A.parquet", "train/B.parquet", "val/C.parquet"]),
    st.one_of(st.none(), st.lists(coord, min_size=2, max_size=3)),
    st.integers(0, 5), st.integers(0, 5),
    st.integers(0, 32767), st.integers(0, 32767),
)


def _cell(v, size):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return int(v / size)


def _brute(rows):
    """Terrain features by direct definition, one point at a time."""
    pts = []
    for tile, xyz, r, n, red, ir in rows:
        x = xyz[0] if xyz and len(xyz) > 0 else None
        y = xyz[1] if xyz and len(xyz) > 1 else None
        z = xyz[2] if xyz and len(xyz) > 2 else None
        split = tile.split("/")[0]
        cells = {}
        for size, name in ((5.0, "g"), (2.0, "l")):
            cx, cy = _cell(x, size), _cell(y, size)
            cells[name] = (cx, cy) if cx is not None and cy is not None else (None, None)
        pts.append(dict(split=split, z=z, g=cells["g"], l=cells["l"]))
    out = []
    for p in pts:
        ground = [q["z"] for q in pts if q["split"] == p["split"] and q["g"] == p["g"]]
        local = [q["z"] for q in pts if q["split"] == p["split"] and q["l"] == p["l"]]
        valid = [v for v in ground if v is not None and not math.isnan(v)]
        h = None if p["z"] is None or not valid else p["z"] - min(valid)
        nz = [v for v in local if v is not None]
        if any(math.isnan(v) for v in nz):
            std = rng = float("nan")
        else:
            std = float(np.std(nz, ddof=1)) if len(nz) >= 2 else 0.0
            rng = (max(nz) - min(nz)) if nz else None
        rough = 0.0 if rng is None else std / (rng + 0.01)
        out.append((h, len(local), std, rng, rough))
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(point, min_size=1, max_size=25))
def test_terrain_features_match_brute_force(spark, rows):
    rows = rows + rows[:2]  # exact repeats
    data = [(t, xyz, 1, 2, red, 0, 0, ir, r, n) for t, xyz, r, n, red, ir in rows]
    df = spark.createDataFrame(data, DDL).withColumn("__i", F.monotonically_increasing_id())
    got = FE.point_features(df, carry=["__i"]).orderBy("__i").collect()
    expect = _brute(rows)
    assert len(got) == len(expect)
    for g, e in zip(got, expect):
        vals = (g["height_above_ground"], g["local_density"], g["local_z_std"], g["local_z_range"], g["roughness"])
        assert _same(vals[0], e[0]) and vals[1] == e[1], (vals, e)
        assert all(_same(a, b) for a, b in zip(vals[2:], e[2:])), (vals, e)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.integers(0, 32767), st.integers(0, 32767), st.integers(0, 32767)), min_size=1, max_size=30))
def test_indices_stay_in_range_for_non_negative_bands(spark, bands):
    df = spark.createDataFrame([(r, g, i) for r, g, i in bands], "Red smallint, Green smallint, Infrared smallint")
    out = FE.water_index(FE.vegetation_index(df)).toPandas()
    assert out["ndvi"].between(-1, 1).all() and out["ndwi"].between(-1, 1).all()
