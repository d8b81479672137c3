"""Predefined queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that publish tables write to a new working directory; call the underlying job to choose the
location. The ``*_sql`` modules define equivalent DuckDB queries that the tests use as a reference.
"""
