"""Row validation with reasons: failing rows go to a quarantine output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.dates import parse_timestamp
from shelfmart.functions.prices import parse_price


def validate_grid_rows(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split grid feed rows into ``(passing, quarantine)``; quarantine rows
    carry ``reasons``, the failed rules in rule order."""
    rules = [
        ("bad_created_at", parse_timestamp("created_at").isNull()),
        ("null_url", F.col("item_url").isNull() | (F.trim("item_url") == "")),
        ("bad_price", parse_price("price", "cents").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    tagged = feed.withColumn("reasons", reasons)
    return (tagged.where(F.size("reasons") == 0).drop("reasons"),
            tagged.where(F.size("reasons") > 0))
