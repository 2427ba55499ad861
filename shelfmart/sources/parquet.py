"""Parquet sinks and the staged-observation table."""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.operators.columns import date_parts

MAX_RECORDS_PER_FILE = 200_000


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                 max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write Parquet files of at most ``max_records_per_file`` rows."""
    df.write.mode(mode).option("maxRecordsPerFile", max_records_per_file).parquet(path)


def sink_parquet_partitioned(df: DataFrame, path: str, partitions: Sequence[str], mode: str = "overwrite",
                             year_month_day: bool = False, date_col: str | None = None,
                             max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write Parquet under ``partitions`` folders, capped rows per file.

    With ``year_month_day`` the ``year``/``month``/``day`` columns are first
    derived from ``date_col`` (required).  Overwrite replaces only the
    partitions present in ``df``.  The rows are rebalanced on the partition
    columns: adaptive execution packs small partitions into few tasks and
    splits a very large one over several, so one huge day is not written by
    a single task.
    """
    if year_month_day:
        if not date_col:
            raise ValueError("year_month_day partitioning needs a date column")
        df = date_parts(df, date_col)
    (df.hint("rebalance", *partitions)
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*partitions).parquet(path))


def write_staged(df: DataFrame, root: str) -> None:
    """Write staged observations partitioned by ``source`` and
    ``scrape_date``, replacing only the (source, date) partitions present."""
    sink_parquet_partitioned(df, root, ["source", "scrape_date"], mode="overwrite")


def read_staged(spark: SparkSession, root: str, schema: T.StructType, sources: Sequence[str] | None = None,
                scrape_date: dt.date | str | None = None) -> DataFrame:
    """Read staged observations, pruned to ``sources`` and one ``scrape_date``.

    The filters are on partition columns, so only matching folders are listed
    and read (``PartitionFilters`` in the plan).  An empty source list gives
    no rows.
    """
    df = spark.read.schema(schema).parquet(root)
    if sources is not None:
        df = df.where(F.col("source").isin(list(sources))) if sources else df.where(F.lit(False))
    if scrape_date is not None:
        df = df.where(F.col("scrape_date") == F.lit(scrape_date).cast("date"))
    return df.select(*schema.fieldNames())


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Store a result as a named view (recomputed on read) or as a table
    fully rebuilt at ``path`` on each call; return the stored name's rows."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        if not path:
            raise ValueError("a table needs a path")
        df.write.mode("overwrite").parquet(path)
        spark.read.parquet(path).createOrReplaceTempView(name)
    else:
        raise ValueError("kind must be 'view' or 'table'")
    return spark.table(name)
