"""Runnable jobs. Each takes a SparkSession and a data folder and returns a DataFrame.

A data folder contains the stored tables and ``upload_lines``, each as ``<name>.parquet``. Jobs
never modify it: loads run on a writable copy, and files are written to an output folder. Each job
module has a matching ``*_sql`` module with equivalent DuckDB queries, which the tests use as a
reference.
"""
