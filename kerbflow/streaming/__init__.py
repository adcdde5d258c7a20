"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame and a `StreamOutput`, whose trigger determines how long
the query runs. Functions that take `(spark, data_dir)` run the same job to completion over a deployment's
stored tables, in a new folder under `spark.checkpoint.dir`, and return its output.
"""
