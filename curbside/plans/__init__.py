"""Runnable jobs and reports.

Every job takes a SparkSession and an input directory, and returns its main result. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules hold equivalent DuckDB queries that the tests use as an independent reference.
"""
