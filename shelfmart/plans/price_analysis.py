"""What the price history of all shops says: price rises, false discounts, the cheapest shop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart import sql_fragments as q
from shelfmart.functions.dates import day_epoch, parse_timestamp
from shelfmart.functions.keys import fact_key, member_hash, url_key
from shelfmart.functions.prices import parse_price
from shelfmart.operators.dedupe import pick_one
from shelfmart.operators.product_match import cheapest_shops, match_products
from shelfmart.plans.marts import FACT_COLUMNS, NEWEST_FIRST
from shelfmart.shops import FEED_TABLES, SHOPS
from shelfmart.sources.parquet import sink_parquet_partitioned
from shelfmart.workspace import new_workspace, read_table


def shop_prices(feed: DataFrame, shop: str) -> DataFrame:
    """A shop's priced observations: source, created_at, day, url, price, brand and category (null where the feed has none)."""
    spec = SHOPS[shop]
    brand = F.col("brand") if "brand" in spec.feed_schema.names else F.lit(None).cast("string")
    rows = feed.select(
        F.lit(shop).alias("source"), parse_timestamp("created_at").alias("created_at"), url_key("item_url").alias("url"),
        parse_price("price", spec.price_rule).alias("price"), brand.alias("brand"), F.col(spec.category_col).alias("category"))
    return rows.where("created_at IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL").withColumn("day", F.to_date("created_at"))


def all_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The priced observations of all four shops."""
    return reduce(DataFrame.unionByName, [shop_prices(read_table(spark, tables_dir, t), s) for s, t in FEED_TABLES.items()])


def all_shops_price_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What did every product of all four shops cost on every scraped day? Written by source and day, and read back."""
    keyed = all_prices(spark, tables_dir).withColumns({"brand_hash": member_hash("brand"), "category_hash": member_hash("category")})
    best = pick_one(keyed.drop("brand", "category"), ["source", "day", "url"], NEWEST_FIRST)
    facts = best.select("source", "day", day_epoch("day").alias("date_id"), F.md5("url").alias("url_hash"), "price", "brand_hash",
                        "category_hash", fact_key(day_epoch("day"), F.col("url")).alias("dateid_url_hash"))
    path = new_workspace(spark, "all-shops-fact")
    sink_parquet_partitioned(facts, path, ["source", "day"])
    return spark.read.schema(facts.schema).parquet(path).select("source", *FACT_COLUMNS)


def price_index(prices: DataFrame) -> DataFrame:
    """A monthly price index per source that compares only products seen in both months.

    ``prices`` are observations as ``shop_prices`` gives them. A product counts once a
    month with its mean day price; months are chained by the geometric mean of the
    products' price ratios.
    """
    newest = F.max(F.struct("created_at", "price"))["price"]
    days = prices.groupBy("source", "url", "day").agg(newest.alias("price")).where("price > 0")
    months = days.groupBy("source", "url", F.trunc("day", "month").alias("month")).agg(F.avg(F.col("price").cast("double")).alias("price"))
    by_product = Window.partitionBy("source", "url").orderBy("month")
    last = months.withColumns({"last_month": F.lag("month").over(by_product), "last_price": F.lag("price").over(by_product)})
    # one row a source, month and earlier month; the source's previous month is the latest of these or of its own rows
    pairs = last.groupBy("source", "month", "last_month").agg(
        F.count("last_price").alias("n"), F.avg(F.log(F.col("price") / F.col("last_price"))).alias("log_ratio"))
    by_source = Window.partitionBy("source").orderBy("month")
    steps = pairs.select("source", "month").distinct().withColumn("previous", F.lag("month").over(by_source))
    matched = steps.join(pairs.where("last_month IS NOT NULL").withColumnRenamed("last_month", "previous"), ["source", "month", "previous"], "left")
    total = F.sum(F.coalesce("log_ratio", F.lit(0.0))).over(by_source.rowsBetween(Window.unboundedPreceding, 0))
    return matched.select("source", "month", F.coalesce("n", F.lit(0)).cast("long").alias("n_matched"),
                          (100 * (F.exp("log_ratio") - 1)).alias("change_pct"), (100 * F.exp(total)).alias("price_index"))


def household_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast do prices rise in each shop, whatever else it starts or stops selling?"""
    return price_index(all_prices(spark, tables_dir))


def false_discounts(feed: DataFrame, days_back: int = 30) -> DataFrame:
    """Grid offers whose crossed-out price was never charged in the days before, by the calendar."""
    rows = feed.select(parse_timestamp("created_at").alias("created_at"), url_key("item_url").alias("url"),
                       parse_price("price", "cents").alias("price"), parse_price("prev_price", "cents").alias("prev_price"))
    rows = rows.where("created_at IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL")
    newest = F.max(F.struct("created_at", "price", "prev_price")).alias("r")
    days = rows.groupBy("url", F.to_date("created_at").alias("day")).agg(newest).select("url", "day", "r.price", "r.prev_price")
    before = Window.partitionBy("url").orderBy(F.unix_date("day")).rangeBetween(-days_back, -1)
    offers = days.withColumn("highest_30d", F.max("price").over(before)).where("prev_price > price AND prev_price > highest_30d")
    over = F.try_divide((F.col("prev_price") - F.col("highest_30d")) * 100, F.col("highest_30d"))
    return offers.select("url", "day", "price", "prev_price", "highest_30d", over.cast("double").alias("overstated_pct"))


def unfounded_old_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which offers of the grid shop cross out a price that nobody had to pay in the last thirty days?"""
    return false_discounts(read_table(spark, tables_dir, "grid_feed"))


def cheapest_shop_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where is each product of the day's listings cheapest, and how much does choosing the right shop save?"""
    listings = read_table(spark, tables_dir, "shop_listings").select("listing_id", "source", "name", "price")
    return cheapest_shops(match_products(listings, "listing_id"))


# ---------------------------------------------------------------- the same results in SQL (for tests)

_PRICES_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS source, {q.ts('created_at')} AS created_at, lower(trim(item_url)) AS url,
    {(q.cents if SHOPS[s].price_rule == 'cents' else q.units)('price')} AS price,
    {'md5(trim(brand))' if s != 'store' else 'NULL'} AS brand_hash, md5(trim({SHOPS[s].category_col})) AS category_hash FROM {t}"""
    for s, t in FEED_TABLES.items())

ALL_SHOPS_PRICE_FACT_SQL = f"""SELECT source, CAST(epoch(day) AS BIGINT), md5(url), price, brand_hash, category_hash,
  md5(CAST(CAST(epoch(day) AS BIGINT) AS VARCHAR) || '-' || url)
FROM (SELECT *, CAST(created_at AS DATE) AS day, row_number() OVER (PARTITION BY source, CAST(created_at AS DATE), url
  ORDER BY created_at DESC, price DESC, brand_hash NULLS LAST, category_hash NULLS LAST) AS rn
  FROM ({_PRICES_SQL}) WHERE created_at IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL) WHERE rn = 1"""

HOUSEHOLD_PRICE_INDEX_SQL = f"""WITH d AS (
  SELECT source, url, CAST(created_at AS DATE) AS day, price, row_number() OVER (
    PARTITION BY source, url, CAST(created_at AS DATE) ORDER BY created_at DESC, price DESC) AS rn
  FROM ({_PRICES_SQL}) WHERE created_at IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL
), m AS (
  SELECT source, url, CAST(date_trunc('month', day) AS DATE) AS month, avg(CAST(price AS DOUBLE)) AS price
  FROM d WHERE rn = 1 AND price > 0 GROUP BY ALL
), s AS (SELECT source, month, lag(month) OVER (PARTITION BY source ORDER BY month) AS previous FROM (SELECT DISTINCT source, month FROM m)),
r AS (
  SELECT s.source, s.month, count(b.price) AS n, avg(ln(a.price / b.price)) AS change
  FROM s JOIN m a ON a.source = s.source AND a.month = s.month
  LEFT JOIN m b ON b.source = s.source AND b.month = s.previous AND b.url = a.url GROUP BY ALL
)
SELECT source, month, n, 100 * (exp(change) - 1), 100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY source ORDER BY month)) FROM r"""

UNFOUNDED_OLD_PRICES_SQL = f"""WITH d AS (
  SELECT *, CAST(created_at AS DATE) AS day, row_number() OVER (
    PARTITION BY url, CAST(created_at AS DATE) ORDER BY created_at DESC, price DESC, prev_price DESC NULLS LAST) AS rn
  FROM (SELECT {q.ts('created_at')} AS created_at, lower(trim(item_url)) AS url, {q.cents('price')} AS price,
        {q.cents('prev_price')} AS prev_price FROM grid_feed) WHERE created_at IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL
), p AS (SELECT url, day, price, prev_price FROM d WHERE rn = 1),
h AS (
  SELECT a.url, a.day, a.price, a.prev_price, max(b.price) AS highest FROM p a JOIN p b
  ON a.url = b.url AND b.day BETWEEN a.day - 30 AND a.day - 1 GROUP BY ALL
)
SELECT url, day, price, prev_price, highest, 100 * (prev_price - highest) / nullif(highest, 0) FROM h
WHERE prev_price > price AND prev_price > highest"""
