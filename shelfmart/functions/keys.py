"""Natural and surrogate keys of the price mart.

A product is its lower-cased, trimmed URL.  Brand and category keys are the
MD5 of the trimmed text with case kept.  The fact key is the MD5 of the day
epoch, ``-`` and the product URL.  All hashes are 32-character MD5 hex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions._cols import as_col


def url_key(url: Column | str) -> Column:
    """The product identity: URL lower-cased with outer spaces removed."""
    return F.lower(F.trim(as_col(url)))


def md5_or_null(c: Column | str) -> Column:
    """MD5 hex of text; null stays null."""
    return F.md5(as_col(c).cast("string"))


def member_hash(c: Column | str) -> Column:
    """Brand or category key: MD5 of the trimmed, case-kept text."""
    return F.md5(F.trim(as_col(c)))


def fact_key(date_id: Column | str, url: Column | str) -> Column:
    """MD5 of ``<date_id>-<url>``; the epoch is printed as a whole number and
    a null part counts as empty text."""
    did = as_col(date_id).cast("bigint").cast("string")
    return F.md5(F.concat(F.coalesce(did, F.lit("")), F.lit("-"), F.coalesce(as_col(url), F.lit(""))))


def hash_of_columns(cols: list[Column | str], sep: str = "") -> Column:
    """MD5 over several columns' text joined by ``sep``; null reads as ''."""
    parts = [F.coalesce(as_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))
