"""Timestamps, day epochs, date parts and relative date phrases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions._cols import as_col

FEED_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DEFAULT_TIMESTAMP = "2001-01-01 01:01:01"


def parse_timestamp(c: Column | str, fmt: str = FEED_TS_FORMAT) -> Column:
    """Parse text after removing outer spaces; null when it does not match
    the whole format."""
    return F.try_to_timestamp(F.trim(as_col(c)), F.lit(fmt))


def day_epoch(day: Column | str) -> Column:
    """Epoch seconds of a date's 00:00 UTC, as BIGINT (safe past 2038)."""
    return F.unix_date(as_col(day)).cast("bigint") * F.lit(86400)


def second_epoch(ts: Column | str) -> Column:
    """Epoch seconds of a wall-clock timestamp read as UTC."""
    t = as_col(ts)
    return (
        day_epoch(F.to_date(t))
        + F.hour(t).cast("bigint") * 3600
        + F.minute(t).cast("bigint") * 60
        + F.second(t).cast("bigint")
    )


def date_parts_columns(c: Column | str) -> dict[str, Column]:
    """Zero-padded ``year``, ``month``, ``day`` text for folder partitioning."""
    d = as_col(c)
    return {
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "dd"),
    }


# '<n>_<unit>_ago' with a unit of days, weeks, months or years, singular or plural
PHRASE_PATTERN = r"^([0-9]+)_(day|days|week|weeks|month|months|year|years)_ago$"


def resolve_date_phrase(phrase: Column | str, as_of: Column | str) -> Column:
    """Resolve ``today``, ``yesterday`` and ``<n>_<unit>_ago`` against
    ``as_of``.  Month and year steps clamp to the month's last day.  Anything
    else, including case or padding variants, gives null."""
    p, base = as_col(phrase), as_col(as_of)
    n = F.regexp_extract(p, PHRASE_PATTERN, 1).try_cast("int")
    unit = F.regexp_extract(p, PHRASE_PATTERN, 2)
    # steps further back than year 1 give null instead of an overflow
    n = F.when(n <= F.lit(3_000_000), n)
    months = F.try_multiply(n, F.lit(12))
    resolved = (
        F.when(p == "today", base)
        .when(p == "yesterday", F.date_sub(base, 1))
        .when(n.isNull(), None)
        .when(unit.startswith("day"), F.date_sub(base, n))
        .when(unit.startswith("week"), F.date_sub(base, F.try_multiply(n, F.lit(7))))
        .when(unit.startswith("month"), F.add_months(base, -n))
        .when(unit.startswith("year"), F.add_months(base, -months))
    )
    return F.when(F.year(resolved) >= 1, resolved)
