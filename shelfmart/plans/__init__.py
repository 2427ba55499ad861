"""Jobs: operators composed into the pipelines a data team runs.

Functions named after a job take ``(spark, tables_dir)`` and read the input
tables stored as ``<tables_dir>/<name>.parquet``.
"""
