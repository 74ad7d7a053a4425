"""Predefined queries over a data directory, each with the signature ``(spark, data_dir)``.

The directory contains the tables described in :mod:`starsift.sources.tables`. Queries that run a
job write to the session's scratch directory and return the job's main result. The ``*_sql``
modules provide brute-force reference implementations in DuckDB SQL for the tests to compare with.
"""
