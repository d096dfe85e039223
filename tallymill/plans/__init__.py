"""Predefined queries over a data directory that stores each table as `<name>.parquet`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables or run
streams use a scratch directory. Where a query can be expressed in plain SQL, an adjacent constant
ending in `_SQL` holds the DuckDB reference query that the tests compare its result against.
"""
