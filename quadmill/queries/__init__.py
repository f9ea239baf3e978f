"""Predefined jobs for a business register stored as Parquet tables in a single directory.

Each job takes a session and that directory, and returns a DataFrame. Jobs that write data also take an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``. Each module ending in ``_sql`` is a DuckDB
SQL reference implementation of the corresponding job module, which the tests use to verify its results.
"""
