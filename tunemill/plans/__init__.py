"""Analyses implemented as DataFrame transformations.

Each module ends with query entry points that take `(spark, data_dir)` and run its analyses on a
directory of Parquet tables. The matching `*_sql` module defines equivalent DuckDB SQL queries,
which the tests use as a reference.
"""
