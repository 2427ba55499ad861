"""Staging: feed records to typed, trimmed observations partitioned by shop
and scrape date.

Per shop, in order: trim the configured text columns, serialise nested
columns, snake-case the names, parse timestamps (bad ones become the fixed
default) and amounts, tag the shop, then write Parquet partitioned by
``source`` and ``scrape_date`` replacing only the dates being staged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart import sql_fragments as q
from shelfmart.functions.prices import AMOUNT, parse_price
from shelfmart.operators.columns import (
    impute_timestamp,
    nested_to_json,
    snake_case_columns,
    tag_source,
    trim_columns,
)
from shelfmart.shops import SHOPS
from shelfmart.sources import jdbc
from shelfmart.sources.feeds import file_date, read_json_feed, scan_feed_files
from shelfmart.sources.parquet import read_staged, write_staged
from shelfmart.workspace import new_workspace, read_table


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, D, TS, DB, I, B = T.StringType(), T.DateType(), T.TimestampType(), T.DoubleType(), T.IntegerType(), T.BooleanType()

STAGED_SCHEMAS = {
    "grid": _schema(("source", S), ("scrape_date", D), ("created_at", TS), ("sku", S), ("brand", S),
                    ("category", S), ("name", S), ("price", AMOUNT), ("rating", DB), ("voters", I),
                    ("prev_price", AMOUNT), ("discount", DB), ("item_url", S), ("source_website", S)),
    "api": _schema(("source", S), ("scrape_date", D), ("created_at", TS), ("source_id", S), ("sku", S),
                   ("category", S), ("name", S), ("brand", S), ("item_size", S), ("price", AMOUNT),
                   ("item_type", S), ("stock_status", S), ("no_of_stock", I), ("category_hierarchy", S),
                   ("item_url", S), ("origin", S), ("supplier", S), ("type", S),
                   ("availability_status", B), ("availability_max", I), ("source_website", S)),
    "store": _schema(("source", S), ("scrape_date", D), ("created_at", TS), ("name", S), ("sku", S),
                     ("category", S), ("stock_status", S), ("rating", DB), ("votes", I), ("price", AMOUNT),
                     ("item_url", S), ("source_website", S)),
    "pharmacy": _schema(("source", S), ("scrape_date", D), ("created_at", TS), ("name", S), ("brand", S),
                        ("brand_match_ratio", I), ("category", S), ("link", S), ("prev_price", AMOUNT),
                        ("price", AMOUNT), ("item_url", S), ("source_website", S)),
}

STOREFRONT_COLUMNS = ["source", "scrape_date", "created_at", "name", "brand", "brand_match_ratio", "category",
                      "sku", "link", "stock_status", "rating", "votes", "prev_price", "price", "item_url"]


def _number_before(c: str, marker: str) -> Column:
    v = F.regexp_extract(F.col(c), r"(-?\d+(?:\.\d+)?)\s*" + marker, 1)
    return F.when(v != "", v).try_cast("double")


def typed_columns(shop: str) -> dict[str, Column]:
    """Per-shop parsing of the display-text columns."""
    spec = SHOPS[shop]
    out: dict[str, Column] = {"price": parse_price("price", spec.price_rule)}
    if shop == "grid":
        voters = F.regexp_extract(F.col("voters"), r".*\(\s*(\d+)\s*\)", 1)
        out |= {
            "prev_price": parse_price("prev_price", "cents"),
            "rating": _number_before("rating", "out of"),
            "voters": F.when(voters != "", voters).try_cast("int"),
            "discount": _number_before("discount", "%"),
        }
    elif shop == "api":
        out |= {"no_of_stock": F.col("no_of_stock").try_cast("int")}
    elif shop == "store":
        out |= {"rating": F.col("rating").try_cast("double"), "votes": F.col("votes").try_cast("int")}
    elif shop == "pharmacy":
        out |= {"prev_price": parse_price("prev_price", "cents")}
    return out


def stage_feed(feed: DataFrame, shop: str, file_col: str = "feed_file") -> DataFrame:
    """Typed observations of one shop's feed records (one row per record).

    ``scrape_date`` is the date in the feed file's name, or the record's
    existing ``scrape_date`` when the feed was read from dated folders.
    """
    spec = SHOPS[shop]
    df = trim_columns(feed, spec.trim_cols)
    df = nested_to_json(df)
    df = snake_case_columns(df)
    df = impute_timestamp(df, "created_at")
    df = df.withColumns(typed_columns(shop))
    if "scrape_date" not in df.columns:
        df = df.withColumn("scrape_date", file_date(file_col))
    df = tag_source(df, shop)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STAGED_SCHEMAS[shop].fields])


def stage_to(feed: DataFrame, shop: str, root: str, scrape_dates: list[dt.date] | None = None) -> None:
    """Stage a shop's feed into ``root``, replacing only the scrape dates
    present (or the given ones).  Rerunning gives the same table."""
    staged = stage_feed(feed, shop)
    if scrape_dates is not None:
        staged = staged.where(F.col("scrape_date").isin(scrape_dates))
    write_staged(staged, root)


def restage_day(feed: DataFrame, shop: str, root: str, scrape_date: dt.date | str) -> None:
    """Re-stage one scrape date from its feed files, replacing that date's
    partition and nothing else.  Only the files named for the date are read
    (the date is in the file name), and the write is a dynamic partition
    overwrite, so repeating it after a stop leaves the same table."""
    d = F.lit(scrape_date).cast("date")
    day_files = feed.where(file_date("feed_file") == d)
    write_staged(stage_feed(day_files, shop).where(F.col("scrape_date") == d), root)


def stage_feed_files(spark: SparkSession, landing: str, shop: str, root: str, quarantine_path: str,
                     multi_line: bool = True) -> None:
    """Stage every feed file below ``landing``: records read with the shop's
    declared schema, malformed ones written to ``quarantine_path``, and only
    the dates present replaced in ``root``.  The scrape date is that of the
    ``scrape_date=`` folder, as the feed export writes it (JSON Lines, so
    ``multi_line=False``), or of the file name (``<yyyyMMdd>-<batch>.json``)."""
    records = scan_feed_files(spark, landing, SHOPS[shop].feed_schema, quarantine_path,
                              multi_line=multi_line, day_col="scrape_date")
    stage_to(records.withColumnRenamed("file_name", "feed_file"), shop, root)


def restage_day_from_files(spark: SparkSession, landing: str, shop: str, root: str, scrape_date: dt.date | str,
                           multi_line: bool = True) -> DataFrame:
    """Re-stage one scrape date straight from its feed files: only the files
    named ``<yyyyMMdd>-*.json`` for that date are listed and read.  Returns
    the quarantined records of those files."""
    day = dt.date.fromisoformat(str(scrape_date))
    records, quarantine = read_json_feed(spark, f"{landing.rstrip('/')}/{day:%Y%m%d}-*.json",
                                         SHOPS[shop].feed_schema, multi_line=multi_line)
    restage_day(records.withColumnRenamed("file_name", "feed_file"), shop, root, day)
    return quarantine


# ---------------------------------------------------------------- jobs

def _stage_job(spark: SparkSession, tables_dir: str, shop: str) -> DataFrame:
    root = new_workspace(spark, f"staged-{shop}")
    stage_to(read_table(spark, tables_dir, f"{shop}_feed"), shop, root)
    return read_staged(spark, root, STAGED_SCHEMAS[shop], [shop])


def stage_grid_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the grid feed; returns the staged table read back."""
    return _stage_job(spark, tables_dir, "grid")


def stage_api_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the API feed; returns the staged table read back."""
    return _stage_job(spark, tables_dir, "api")


def stage_storefront_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the storefront and pharmacy feeds into one observation table."""
    root = new_workspace(spark, "staged-storefront")
    for shop in ("store", "pharmacy"):
        stage_to(read_table(spark, tables_dir, f"{shop}_feed"), shop, root)
    out = None
    for shop in ("store", "pharmacy"):
        df = read_staged(spark, root, STAGED_SCHEMAS[shop], [shop])
        cols = [F.col(c) if c in df.columns else F.lit(None).cast(_storefront_type(c)).alias(c)
                for c in STOREFRONT_COLUMNS]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def _storefront_type(c: str) -> T.DataType:
    for shop in ("store", "pharmacy"):
        for f in STAGED_SCHEMAS[shop].fields:
            if f.name == c:
                return f.dataType
    return S


def scan_staged(spark: SparkSession, tables_dir: str, sources: list[str] | None = ("grid", "api"),
                scrape_date: str | None = None) -> DataFrame:
    """Stage grid and API feeds, then read back chosen shops and one date, or
    every date without one, touching only those folders."""
    root = new_workspace(spark, "staged")
    for shop in ("grid", "api"):
        stage_to(read_table(spark, tables_dir, f"{shop}_feed"), shop, root)
    schema = _schema(("source", S), ("scrape_date", D), ("created_at", TS), ("item_url", S),
                     ("price", AMOUNT), ("brand", S), ("category", S), ("name", S))
    return read_staged(spark, root, schema, list(sources) if sources is not None else None, scrape_date)


SOURCE_COLUMNS = ["source", "scrape_date", "created_at", "item_url", "price", "brand", "category", "name", "sku"]


def load_source_full_history(spark: SparkSession, tables_dir: str, shop: str = "grid",
                             url: str | None = None) -> DataFrame:
    """Replace the shop's warehouse table with its full staged history and
    return the table's rows.  Without ``url`` an in-process database is used."""
    staged = _stage_job(spark, tables_dir, shop)
    url = url or jdbc.derby_memory_url(new_workspace(spark, "wh").rsplit("/", 1)[-1].replace("-", "_"))
    table = f"src_{shop}"
    jdbc.write_table(staged, url, table, mode="replace")
    return jdbc.read_table_slices(spark, url, table, column="scrape_date").select(*SOURCE_COLUMNS)


def scan_source_table(spark: SparkSession, tables_dir: str, num_slices: int = 8) -> DataFrame:
    """Load the grid shop's warehouse table, then read it in parallel slices
    of ``scrape_date``."""
    staged = _stage_job(spark, tables_dir, "grid")
    url = jdbc.derby_memory_url(new_workspace(spark, "wh").rsplit("/", 1)[-1].replace("-", "_"))
    jdbc.write_table(staged, url, "src_grid", mode="replace")
    return jdbc.read_table_slices(spark, url, "src_grid", column="scrape_date",
                                  num_slices=num_slices).select(*SOURCE_COLUMNS)


STAGE_GRID_OBSERVATIONS_SQL = f"""SELECT 'grid' AS source, CAST(strptime(left(feed_file, 8), '%Y%m%d') AS DATE) AS scrape_date,
coalesce({q.ts('created_at')}, TIMESTAMP '2001-01-01 01:01:01') AS created_at,
trim(sku, ' '), trim(brand, ' '), trim(category, ' '), trim(name, ' '), {q.cents('price')} AS price,
TRY_CAST(nullif(regexp_extract(rating, '(-?\\d+(?:\\.\\d+)?)\\s*out of', 1), '') AS DOUBLE) AS rating,
TRY_CAST(nullif(regexp_extract(voters, '.*\\(\\s*(\\d+)\\s*\\)', 1), '') AS INTEGER) AS voters,
{q.cents('prev_price')} AS prev_price,
TRY_CAST(nullif(regexp_extract(discount, '(-?\\d+(?:\\.\\d+)?)\\s*%', 1), '') AS DOUBLE) AS discount,
trim(item_url, ' '), 'grid' AS source_website FROM grid_feed"""

_STAGED_GRID_COLUMNS_SQL = f"""SELECT 'grid' AS source, CAST(strptime(left(feed_file, 8), '%Y%m%d') AS DATE) AS scrape_date,
coalesce({q.ts('created_at')}, TIMESTAMP '2001-01-01 01:01:01') AS created_at, trim(item_url, ' ') AS item_url,
{q.cents('price')} AS price, trim(brand, ' ') AS brand, trim(category, ' ') AS category, trim(name, ' ') AS name,
trim(sku, ' ') AS sku FROM grid_feed"""

GRID_SOURCE_TABLE_SQL = _STAGED_GRID_COLUMNS_SQL

RESTAGED_GRID_SQL = ("SELECT source, scrape_date, created_at, sku, brand, category, name, price, item_url FROM ("
                     + _STAGED_GRID_COLUMNS_SQL + ")")

STAGE_API_OBSERVATIONS_SQL = f"""SELECT 'api', CAST(strptime(left(feed_file, 8), '%Y%m%d') AS DATE),
coalesce({q.ts('created_at')}, TIMESTAMP '2001-01-01 01:01:01'), trim(source_id, ' '), trim(sku, ' '),
trim(category, ' '), trim(name, ' '), trim(brand, ' '), trim(item_size, ' '), {q.units('price')}, trim(item_type, ' '),
trim(stock_status, ' '), TRY_CAST(CASE WHEN regexp_full_match(trim(no_of_stock, ' '), '\\s*[+-]?[0-9]+\\s*')
THEN trim(no_of_stock, ' ') END AS INTEGER), trim(category_hierarchy, ' '), trim(item_url, ' '), trim(origin, ' '),
trim(supplier, ' '), trim(type, ' '), availability_status, availability_max, 'api' FROM api_feed"""

SCAN_STAGED_SQL = f"""SELECT * FROM (
SELECT source, scrape_date, created_at, item_url, price, brand, category, name FROM ({_STAGED_GRID_COLUMNS_SQL})
UNION ALL
SELECT 'api', CAST(strptime(left(feed_file, 8), '%Y%m%d') AS DATE), coalesce({q.ts('created_at')},
TIMESTAMP '2001-01-01 01:01:01'), trim(item_url, ' '), {q.units('price')}, trim(brand, ' '), trim(category, ' '),
trim(name, ' ') FROM api_feed)"""

STAGE_STOREFRONT_OBSERVATIONS_SQL = f"""SELECT 'store' AS source, CAST(strptime(left(feed_file, 8), '%Y%m%d') AS DATE),
coalesce({q.ts('created_at')}, TIMESTAMP '2001-01-01 01:01:01'), trim(name, ' '), CAST(NULL AS VARCHAR),
CAST(NULL AS INTEGER), trim(category, ' '), trim(sku, ' '), CAST(NULL AS VARCHAR), trim(stock_status, ' '),
TRY_CAST(CASE WHEN regexp_full_match(trim(rating, ' '), '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\s*') THEN trim(rating, ' ') END AS DOUBLE),
TRY_CAST(CASE WHEN regexp_full_match(trim(votes, ' '), '\\s*[+-]?[0-9]+\\s*') THEN trim(votes, ' ') END AS INTEGER),
CAST(NULL AS DECIMAL(18,2)), {q.units('price')}, trim(item_url, ' ') FROM store_feed
UNION ALL
SELECT 'pharmacy', CAST(strptime(left(feed_file, 8), '%Y%m%d') AS DATE),
coalesce({q.ts('created_at')}, TIMESTAMP '2001-01-01 01:01:01'), trim(name, ' '), trim(brand, ' '), brand_match_ratio,
trim(category, ' '), CAST(NULL AS VARCHAR), trim(link, ' '), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE),
CAST(NULL AS INTEGER), {q.cents('prev_price')}, {q.cents('price')}, trim(item_url, ' ') FROM pharmacy_feed"""
