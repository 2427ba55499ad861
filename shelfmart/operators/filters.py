"""Row filters of the staging models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.workspace import new_workspace


def filter_required(df: DataFrame, for_facts: bool = True, url_col: str = "item_url",
                    price_col: str = "price") -> DataFrame:
    """Drop rows that cannot become facts or dimension members: a null URL
    always, a null price too when ``for_facts``.  Blank text is kept."""
    cond = F.col(url_col).isNotNull()
    if for_facts:
        cond = cond & F.col(price_col).isNotNull()
    return df.where(cond)


def filter_latest_day(df: DataFrame, ts_col: str = "created_at", by: str | None = None) -> DataFrame:
    """Keep rows on or after the newest calendar day of ``ts_col``.

    The maximum is taken over the whole input (per ``by`` group when given),
    before any other filter.  Without ``by`` it is a scalar subquery that Spark
    evaluates first and pushes into the scan as a literal; with ``by`` the
    per-group maxima (one row per group, e.g. per shop) are stored first and
    joined back.  So Spark knows how small they are and leaves the rows where
    they are, instead of moving each group into one task.
    """
    day = F.to_date(F.col(ts_col))
    if by is None:
        newest = df.select(F.max(day)).scalar()
        return df.where(F.col(ts_col) >= newest.cast("timestamp"))
    stored = new_workspace(df.sparkSession, "newest-days")
    df.groupBy(by).agg(F.max(day).alias("_newest_day")).write.parquet(stored)
    return (
        df.join(df.sparkSession.read.parquet(stored), by)
        .where(F.col(ts_col) >= F.col("_newest_day").cast("timestamp"))
        .drop("_newest_day")
    )
