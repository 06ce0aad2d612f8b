"""Built-in jobs that run on a directory of input tables.

A job is a function ``(spark, data_dir)`` that returns a DataFrame. Jobs that also write tables or
reports take an ``output_dir``. Where a result can be expressed in SQL, the matching ``_sql`` module
provides a DuckDB reference query that the tests validate the job against.
"""
