"""Column -> Column building blocks: prices, URLs, keys and dates."""

from shelfmart.functions.dates import (
    date_parts_columns,
    day_epoch,
    parse_timestamp,
    resolve_date_phrase,
    second_epoch,
)
from shelfmart.functions.keys import (
    fact_key,
    md5_or_null,
    member_hash,
    url_key,
)
from shelfmart.functions.prices import parse_price

__all__ = [
    "date_parts_columns",
    "day_epoch",
    "fact_key",
    "md5_or_null",
    "member_hash",
    "parse_price",
    "parse_timestamp",
    "resolve_date_phrase",
    "second_epoch",
    "url_key",
]
