"""End-to-end jobs over a folder of tables.

Each public job takes ``(spark, data_dir, **parameters)`` and returns a DataFrame; the
folder holds one Parquet dataset per table (``points``, ``legacy_points``, ...). Where a
job's result can be stated in SQL, a reference query for DuckDB sits beside it as a
module constant, so tests can compare the two engines.
"""
