"""Predefined queries over a folder of the standard Parquet tables.

Each query takes `(spark, tables)` and returns a DataFrame. Queries that persist output write it to a new
folder under `spark.checkpoint.dir` and return the data read back from it. Each module has a companion
`_sql` module with DuckDB reference queries that the tests use to compute expected results.
"""
