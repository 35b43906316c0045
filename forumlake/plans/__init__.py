"""Predefined jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

See `forumlake.sources.snapshot` for the directory layout. Jobs treat it as read-only: those that
write tables get their own warehouse under `spark.checkpoint.dir`. Most jobs have a companion `.sql`
file with an equivalent DuckDB query, and the tests compare the two results.
"""
