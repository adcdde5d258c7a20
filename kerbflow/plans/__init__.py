"""Batch jobs over the landed tables and the broker log.

Each job has two parts: a DataFrame transformation that is independent of the data source,
and an entry point taking `(spark, data_dir)` that applies it to a deployment's stored tables.
"""
