"""Batch jobs, one module per subject area.

Each job is a function on DataFrames, paired with a ``(spark, data_dir)`` entry point that runs it
on a directory of input tables. The ``*_sql`` modules compute the same results in DuckDB SQL, which
the tests use as an independent reference implementation.
"""
