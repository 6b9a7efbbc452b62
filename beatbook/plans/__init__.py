"""Batch jobs.

Each job is a function that takes `(spark, data_dir)`, loads the stored tables and delegates to a
DataFrame transformation. Jobs that write take their output path as a third argument, which defaults
to a new directory under `spark.checkpoint.dir`.
"""
