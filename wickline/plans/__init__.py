"""Predefined queries over a directory of input datasets.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job or a stream
write to a new working directory and return the stored output, so inputs are never modified.
Companion ``<module>_sql`` modules provide equivalent DuckDB SQL for the tests.
"""
