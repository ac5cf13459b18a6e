"""Predefined queries over a directory of stored tables, each called as ``query(spark, data_dir)``.

Queries that write output take an optional ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with the DuckDB reference queries
that the tests compare against.
"""
