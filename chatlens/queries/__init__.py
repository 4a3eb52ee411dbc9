"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data write to
a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
