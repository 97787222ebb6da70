"""Prebuilt batch jobs that run on a directory of sales tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with the DuckDB reference queries used by the tests.
"""
