"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that run a job use a new scratch directory and return the output written there.
The ``*_sql`` modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
