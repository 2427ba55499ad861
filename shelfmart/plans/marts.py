"""The price mart: staging model, dimensions, facts and calendar.

Flow for one shop: observations -> latest day -> required fields -> keys ->
one newest row per key (``stage_prices``) -> brand and category members
(``distinct_brands`` / ``distinct_categories``) -> fact (``fact_prices``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart import sql_fragments as _q
from shelfmart.functions.dates import day_epoch, parse_timestamp, second_epoch
from shelfmart.functions.keys import fact_key, member_hash, url_key
from shelfmart.functions.prices import parse_price
from shelfmart.operators.dedupe import pick_one
from shelfmart.operators.filters import filter_latest_day, filter_required
from shelfmart.shops import API, GRID, SHOPS, ShopSpec
from shelfmart.workspace import read_table

FACT_COLUMNS = ["date_id", "url_hash", "price", "brand_hash", "category_hash", "dateid_url_hash"]

# Tie-break of the fact staging: newest scrape, then the higher price, then
# the smaller brand and category keys; nulls last everywhere.
NEWEST_FIRST = [
    ("created_at", True, True),
    ("price", True, True),
    ("brand_hash", False, True),
    ("category_hash", False, True),
]


def observations(feed: DataFrame, shop: ShopSpec, keep: Sequence[str] = ()) -> DataFrame:
    """The columns the mart needs from a shop's feed, parsed, and those to ``keep`` as they are.

    Rows whose ``created_at`` does not parse are dropped.  ``category`` is
    the shop's category column (the full path for the API shop).
    """
    return feed.select(
        *keep,
        parse_timestamp("created_at").alias("created_at"),
        F.col("item_url"),
        parse_price("price", shop.price_rule).alias("price"),
        F.col("brand"),
        F.col(shop.category_col).alias("category"),
    ).where(F.col("created_at").isNotNull())


def stage_prices(obs: DataFrame, since: dt.date | str | None = None, grain: str = "day") -> DataFrame:
    """The staging model for facts.

    Latest day (or every day from ``since``), rows with a URL and a price,
    natural keys, and one newest row per fact key.  ``grain='second'`` keys
    each observation by its own epoch second instead of its day.
    """
    if since is None:
        rows = filter_latest_day(obs, "created_at")
    else:
        rows = obs.where(F.to_date("created_at") >= F.lit(since).cast("date"))
    rows = filter_required(rows, for_facts=True)
    if grain == "day":
        date_id = day_epoch(F.to_date("created_at"))
    elif grain == "second":
        date_id = second_epoch("created_at")
    else:
        raise ValueError(f"grain must be 'day' or 'second', not {grain!r}")
    keyed = rows.select(
        date_id.alias("date_id"),
        url_key("item_url").alias("item_url"),
        F.col("price"),
        member_hash("brand").alias("brand_hash"),
        member_hash("category").alias("category_hash"),
        F.col("created_at"),
    )
    newest = pick_one(keyed, ["date_id", "item_url"], NEWEST_FIRST)
    return newest.select(
        "date_id",
        F.md5("item_url").alias("url_hash"),
        "item_url",
        "price",
        "brand_hash",
        "category_hash",
        "created_at",
        fact_key("date_id", "item_url").alias("dateid_url_hash"),
        F.lit(1).alias("entry_order"),
    )


def fact_prices(staged: DataFrame) -> DataFrame:
    """Fact rows from the staging model.

    The fact joins the staged rows to the brand and category dimensions.
    The dimensions are appended from the same latest-day rows first, so
    every non-null key has its member and the inner join reduces to dropping
    null keys; expressing it as that filter saves two shuffles.
    """
    return staged.where(F.col("brand_hash").isNotNull() & F.col("category_hash").isNotNull()).select(
        *FACT_COLUMNS
    )


def latest_day_members(obs: DataFrame) -> DataFrame:
    """Rows of the newest day that carry a URL (input to the dimensions)."""
    return filter_required(filter_latest_day(obs, "created_at"), for_facts=False)


def distinct_brands(obs: DataFrame) -> DataFrame:
    """Distinct trimmed brands of the latest day, case kept, with MD5 keys."""
    return brand_members(latest_day_members(obs))


def brand_members(rows: DataFrame) -> DataFrame:
    """Distinct trimmed brands of the rows given, case kept, with MD5 keys."""
    brands = rows.select(F.trim("brand").alias("brand")).where("brand IS NOT NULL")
    return brands.distinct().select(F.md5("brand").alias("brand_hash"), "brand")


def split_levels(path_col: str = "category", levels: int = 5) -> list:
    """The first ``levels`` pieces of a ``/`` path, untrimmed, '' when missing."""
    return [F.split_part(F.col(path_col), F.lit("/"), F.lit(i)).alias(f"{path_col}_{i}")
            for i in range(1, levels + 1)]


def distinct_categories(obs: DataFrame) -> DataFrame:
    """Distinct trimmed category paths of the latest day with five levels."""
    return category_members(latest_day_members(obs))


def category_members(rows: DataFrame) -> DataFrame:
    """Distinct trimmed category paths of the rows given, with MD5 keys and five levels."""
    paths = rows.select(F.trim("category").alias("category")).where(
        "category IS NOT NULL")
    return paths.distinct().select(
        F.md5("category").alias("category_hash"), "category", *split_levels("category"))


def backfill_prices(obs: DataFrame, since: dt.date | str | None = None) -> DataFrame:
    """Day-grain facts for every day from ``since`` (default: all days).

    Each row counts on its own ``created_at`` day, whatever file it came in,
    so missed or late days reach the mart.
    """
    staged = stage_prices(obs, since=since if since is not None else "0001-01-01")
    return fact_prices(staged)


# ---------------------------------------------------------------- calendar

#: first day of the calendar and the day after its last; facts outside fail the mart's checks
CALENDAR_START, CALENDAR_END = "2020-01-01", "2024-12-01"


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to ``end`` excluded."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    n = max(0, (e - s).days)
    return spark.range(n, numPartitions=1).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias("date_value"))


def dim_dates(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each day; ``day_of_year`` is the day within
    the year and ``day_of_month`` the day within the month."""
    d = F.col("date_value")
    return spine.select(
        day_epoch(d).alias("date_id"),
        d.alias("date_value"),
        F.year(d).alias("year_no"),
        F.quarter(d).alias("qtr_no"),
        F.concat(F.lit("QTR"), F.quarter(d).cast("string")).alias("qtr_name"),
        F.month(d).alias("month_no"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "MMM yyyy").alias("month_year"),
        F.weekofyear(d).alias("week_no"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("dow_no"),
        F.upper(F.date_format(d, "EEE")).alias("day_name"),
        F.dayofweek(d).isin(1, 7).cast("int").alias("is_weekend"),
    )


# ---------------------------------------------------------------- jobs

def shop_observations(spark: SparkSession, tables_dir: str, shop: str) -> DataFrame:
    """A shop's feed table as mart observations."""
    spec = SHOPS[shop]
    return observations(read_table(spark, tables_dir, f"{shop}_feed"), spec)


def fact_grid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What did each grid-shop product cost on the latest scraped day?"""
    return fact_prices(stage_prices(observations(read_table(spark, tables_dir, "grid_feed"), GRID)))


def fact_api_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What did each API-shop product cost on the latest scraped day?"""
    return fact_prices(stage_prices(observations(read_table(spark, tables_dir, "api_feed"), API)))


def stage_grid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact staging model over the grid feed."""
    return stage_prices(observations(read_table(spark, tables_dir, "grid_feed"), GRID))


def grid_distinct_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands seen on the grid shop's newest day, with their keys."""
    return distinct_brands(observations(read_table(spark, tables_dir, "grid_feed"), GRID))


def grid_distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category paths seen on the grid shop's newest day, with keys and levels."""
    return distinct_categories(observations(read_table(spark, tables_dir, "grid_feed"), GRID))


def backfill_fact_history(spark: SparkSession, tables_dir: str, since: str | None = None) -> DataFrame:
    """Day-grain grid facts for every scraped day from ``since`` on."""
    return backfill_prices(observations(read_table(spark, tables_dir, "grid_feed"), GRID), since)


def calendar(spark: SparkSession, tables_dir: str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The calendar dimension from ``start`` up to ``end`` excluded, and how many stored facts each day has."""
    facts = read_table(spark, tables_dir, "price_fact").groupBy("date_id").agg(F.count("*").alias("n_facts"))
    days = dim_dates(date_spine(spark, start, end))
    return days.join(facts, "date_id", "left").fillna(0, ["n_facts"])


# ---------------------------------------------------------------- the same results in SQL (for tests)

_LATEST_FACT_SQL = """
WITH obs AS (
  SELECT {ts} AS created_at, item_url, {price} AS price, brand, {cat} AS category FROM {table}
), p AS (
  SELECT created_at, CAST(created_at AS DATE) AS day, lower(trim(item_url)) AS url, price,
         md5(trim(brand)) AS brand_hash, md5(trim(category)) AS category_hash
  FROM obs WHERE created_at IS NOT NULL
), d AS (
  SELECT * FROM p WHERE day = (SELECT max(day) FROM p) AND url IS NOT NULL AND price IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY created_at DESC, price DESC NULLS LAST,
         brand_hash ASC NULLS LAST, category_hash ASC NULLS LAST) AS rn FROM d
)
SELECT CAST(epoch(day) AS BIGINT) AS date_id, md5(url) AS url_hash, price, brand_hash, category_hash,
       md5(CAST(CAST(epoch(day) AS BIGINT) AS VARCHAR) || '-' || url) AS dateid_url_hash
FROM r WHERE rn = 1 AND brand_hash IS NOT NULL AND category_hash IS NOT NULL
"""

FACT_GRID_PRICES_SQL = _LATEST_FACT_SQL.format(
    ts=_q.ts("created_at"), price=_q.cents("price"), cat="category", table="grid_feed")

FACT_API_PRICES_SQL = _LATEST_FACT_SQL.format(
    ts=_q.ts("created_at"), price=_q.units("price"), cat="category_hierarchy", table="api_feed")

_LATEST_MEMBERS_SQL = """
WITH p AS (SELECT {ts} AS created_at, item_url, brand, category FROM grid_feed),
d AS (SELECT * FROM p WHERE created_at IS NOT NULL),
m AS (SELECT * FROM d WHERE CAST(created_at AS DATE) = (SELECT max(CAST(created_at AS DATE)) FROM d)
      AND item_url IS NOT NULL)
"""

DISTINCT_BRANDS_SQL = _LATEST_MEMBERS_SQL.format(ts=_q.ts("created_at")) + """
SELECT md5(b) AS brand_hash, b AS brand FROM (SELECT DISTINCT trim(brand) AS b FROM m WHERE brand IS NOT NULL)"""

DISTINCT_CATEGORIES_SQL = _LATEST_MEMBERS_SQL.format(ts=_q.ts("created_at")) + """
SELECT md5(c) AS category_hash, c AS category, split_part(c, '/', 1), split_part(c, '/', 2),
split_part(c, '/', 3), split_part(c, '/', 4), split_part(c, '/', 5)
FROM (SELECT DISTINCT trim(category) AS c FROM m WHERE category IS NOT NULL)"""

STAGE_PRICES_SQL = f"""
WITH obs AS (
  SELECT {_q.ts('created_at')} AS created_at, item_url, {_q.cents('price')} AS price, brand, category FROM grid_feed
), p AS (
  SELECT created_at, CAST(created_at AS DATE) AS day, lower(trim(item_url)) AS url, price,
         md5(trim(brand)) AS brand_hash, md5(trim(category)) AS category_hash
  FROM obs WHERE created_at IS NOT NULL
), d AS (
  SELECT * FROM p WHERE day = (SELECT max(day) FROM p) AND url IS NOT NULL AND price IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY created_at DESC, price DESC NULLS LAST,
         brand_hash ASC NULLS LAST, category_hash ASC NULLS LAST) AS rn FROM d
)
SELECT CAST(epoch(day) AS BIGINT) AS date_id, md5(url) AS url_hash, url AS item_url, price, brand_hash,
       category_hash, created_at, md5(CAST(CAST(epoch(day) AS BIGINT) AS VARCHAR) || '-' || url) AS dateid_url_hash,
       1 AS entry_order
FROM r WHERE rn = 1
"""
