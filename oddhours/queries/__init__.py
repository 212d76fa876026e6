"""Predefined queries over a directory of Parquet tables, as functions of ``(spark, data_dir)``.

Each query demonstrates an operator or a job on the tables described in :mod:`oddhours.queries.inputs`.
Queries that write results take an optional ``output`` directory, which defaults to a new one under
``spark.checkpoint.dir``. Companion ``_sql`` modules provide the equivalent DuckDB SQL for queries that
can be expressed in SQL; the tests compare the two results.
"""
