"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns its result. Jobs that write take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
