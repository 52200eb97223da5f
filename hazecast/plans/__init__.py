"""Predefined jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Jobs that write data also take an ``output`` directory, which defaults to a new directory in the
cluster's shared storage. The ``*_sql`` modules provide equivalent DuckDB queries, which the tests
use as an independent reference implementation.
"""
