"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that also write tables accept an ``out_dir``, which defaults to a new subdirectory of the shared directory.
Each ``<name>_sql`` module provides DuckDB reference queries to independently verify the results of ``<name>``.
"""
