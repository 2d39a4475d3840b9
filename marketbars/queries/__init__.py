"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables or models use a new folder under ``spark.checkpoint.dir``; the jobs in
``plans`` and ``streaming`` do the same work at a caller-supplied path. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
