"""Predefined jobs that run on a data directory.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write also take ``work_dir``,
which stores their tables, logs and progress. Reuse it to resume or rerun a job, or omit it to create a new
directory under ``spark.checkpoint.dir``. Streaming jobs here stop after processing all available data.

Each job module has a companion ``<module>_sql`` with independent DuckDB SQL reference queries for the tests.
"""
