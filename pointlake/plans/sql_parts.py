"""Shared pieces of the DuckDB reference queries (views are named after the tables)."""

# Point features over the ``points`` view: split, coordinates, 5 m ground cells and 2 m
# local cells per split, return features and spectral indices.
POINT_FEATURES_CTE = """
base AS (
  SELECT * EXCLUDE (X, Y, Z), split_part(tile_file, '/', 1) AS split,
         xyz[1] AS x, xyz[2] AS y, xyz[3] AS z
  FROM points
),
cells AS (
  SELECT *,
    CASE WHEN x IS NULL OR isnan(x / 5.0) OR isinf(x / 5.0) OR y IS NULL OR isnan(y / 5.0) OR isinf(y / 5.0)
         THEN NULL ELSE trunc(x / 5.0)::BIGINT END AS gx,
    CASE WHEN x IS NULL OR isnan(x / 5.0) OR isinf(x / 5.0) OR y IS NULL OR isnan(y / 5.0) OR isinf(y / 5.0)
         THEN NULL ELSE trunc(y / 5.0)::BIGINT END AS gy,
    CASE WHEN x IS NULL OR isnan(x / 2.0) OR isinf(x / 2.0) OR y IS NULL OR isnan(y / 2.0) OR isinf(y / 2.0)
         THEN NULL ELSE trunc(x / 2.0)::BIGINT END AS lx,
    CASE WHEN x IS NULL OR isnan(x / 2.0) OR isinf(x / 2.0) OR y IS NULL OR isnan(y / 2.0) OR isinf(y / 2.0)
         THEN NULL ELSE trunc(y / 2.0)::BIGINT END AS ly
  FROM base
),
terrain AS (
  SELECT *,
    z - min(CASE WHEN NOT isnan(z) THEN z END) OVER (PARTITION BY split, gx, gy) AS height_above_ground,
    count(*) OVER wl AS local_density,
    CASE WHEN max(CASE WHEN isnan(z) THEN 1 ELSE 0 END) OVER wl = 1 THEN 'NaN'::DOUBLE
         WHEN count(z) OVER wl < 2 THEN 0.0
         ELSE stddev_samp(z) OVER wl END AS local_z_std,
    CASE WHEN max(CASE WHEN isnan(z) THEN 1 ELSE 0 END) OVER wl = 1 THEN 'NaN'::DOUBLE
         ELSE max(z) OVER wl - min(z) OVER wl END AS local_z_range
  FROM cells
  WINDOW wl AS (PARTITION BY split, lx, ly)
),
point_features AS (
  SELECT tile_file, split, Classification, Intensity, Red, Green, Blue, Infrared,
    ReturnNumber, NumberOfReturns, x, y, z, height_above_ground, local_density,
    local_z_std, local_z_range,
    coalesce(local_z_std / (local_z_range + 0.01), 0.0) AS roughness,
    CASE WHEN NumberOfReturns IS NOT NULL AND NumberOfReturns <> 0
         THEN ReturnNumber::DOUBLE / NumberOfReturns::DOUBLE ELSE 0.0 END AS return_ratio,
    (NumberOfReturns = 1)::INTEGER AS is_single_return,
    CASE WHEN NumberOfReturns IS NOT NULL AND NumberOfReturns <> 0
         THEN (ReturnNumber = NumberOfReturns)::INTEGER ELSE 0 END AS is_last_return,
    (Infrared::DOUBLE - Red::DOUBLE) / (Infrared::DOUBLE + Red::DOUBLE + 0.001) AS ndvi,
    Green::DOUBLE / (Red::DOUBLE + 0.001) AS green_red_ratio,
    (Green::DOUBLE - Infrared::DOUBLE) / (Green::DOUBLE + Infrared::DOUBLE + 0.001) AS ndwi
  FROM terrain
)
"""

# Legacy text to double: trimmed decimal, NaN or infinity text, else null.
def legacy_cast(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match(lower({t}), '[+-]?(inf|infinity)') OR lower({t}) = 'nan' "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )
