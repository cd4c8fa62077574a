"""Predefined queries over a folder of Parquet tables. Each takes `(spark, folder)` and returns a DataFrame.

Queries that save tables or read files use a new folder under `spark.checkpoint.dir`. To write that output
to a custom location, call the jobs in `panelcast.plans` and `panelcast.streaming` directly.
"""
