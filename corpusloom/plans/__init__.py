"""Whole jobs over named tables.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that have an
exact SQL statement of their result keep it beside their code as a constant
ending in ``_SQL``, written for DuckDB over the same tables.
"""
