"""Batch jobs that run on a directory of service tables.

A job is a function ``(spark, data_dir, ...) -> DataFrame``. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql``
module provides equivalent DuckDB queries for the matching job module, which the tests compare against.
"""
