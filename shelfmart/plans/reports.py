"""Tables for readers of the mart: the product dimension and the monthly price report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart import sql_fragments as q
from shelfmart.functions.dates import parse_timestamp
from shelfmart.functions.keys import url_key
from shelfmart.operators.dedupe import pick_one
from shelfmart.shops import FEED_TABLES, SHOPS
from shelfmart.sources.parquet import sink_parquet_partitioned
from shelfmart.workspace import new_workspace, read_table

SETTLED = ("name", "brand", "category")


def product_rows(feed: DataFrame, shop: str) -> DataFrame:
    """``(source, url, day, name, brand, category)`` of a shop's dated rows with a URL; null where the feed has no such column."""
    columns = {"name": "name", "brand": "brand", "category": SHOPS[shop].category_col}
    known = [(F.trim(c) if c in SHOPS[shop].feed_schema.names else F.lit(None).cast("string")).alias(k) for k, c in columns.items()]
    return feed.select(F.lit(shop).alias("source"), url_key("item_url").alias("url"), F.to_date(parse_timestamp("created_at")).alias("day"),
                       *known).where("url IS NOT NULL AND day IS NOT NULL")


def settle_products(rows: DataFrame) -> DataFrame:
    """One row per source and URL, each of its texts being the one seen on the most days, ties to the smaller.

    A listing that appears in very many rows is counted by text and day before any of
    them meet, so it never lands whole in one task.
    """
    texts = F.array(F.struct(F.lit("seen").alias("field"), F.lit("").alias("text")), *[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in SETTLED])
    days = rows.select("source", "url", "day", F.explode(texts).alias("t")).select("source", "url", "day", "t.*")
    days = days.where("field = 'seen' OR text != ''").distinct()
    seen = days.groupBy("source", "url", "field", "text").agg(F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"))

    def settled(field: str) -> Column:
        return F.min(F.when(F.col("field") == field, F.struct(-F.col("n"), "text")))["text"].alias(field)

    return seen.groupBy("source", "url").agg(*map(settled, SETTLED), F.min("first").alias("first_day"), F.max("last").alias("last_day")).select(
        "source", F.md5("url").alias("url_hash"), "url", *SETTLED, "first_day", "last_day")


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product stands behind each URL key, for all four shops?"""
    return settle_products(reduce(DataFrame.unionByName, [product_rows(read_table(spark, tables_dir, t), s) for s, t in FEED_TABLES.items()]))


def report_months(facts: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly prices per source, top category and brand, with subtotals per category (brand null) and source (both null).

    A product counts once a day, with its highest price. Facts whose brand or category
    has no text count as ``unknown``.
    """
    def texts(dimension: DataFrame, key: str, text: str, name: str) -> DataFrame:
        return dimension.where(F.trim(text) != "").groupBy("source", key).agg(F.min(F.trim(text)).alias(name))

    day = F.floor(F.col("date_id") / 86400).cast("int")
    priced = facts.where("price IS NOT NULL").select("source", "url_hash", day.alias("day"), "price", "brand_hash", "category_hash")
    daily = pick_one(priced, ["source", "url_hash", "day"], [("price", True, True), ("brand_hash", False, True), ("category_hash", False, True)])
    # one row per product, month and pair of keys is all that the subtotals need
    monthly = daily.groupBy("source", F.trunc(F.date_from_unix_date("day"), "month").alias("month"), "url_hash", "brand_hash", "category_hash").agg(
        F.count("*").alias("n"), F.sum("price").alias("total"), F.min("price").alias("low"), F.max("price").alias("high"))
    named = (monthly.join(texts(brands, "brand_hash", "brand", "brand"), ["source", "brand_hash"], "left")
             .join(texts(categories, "category_hash", "category_1", "category"), ["source", "category_hash"], "left")
             .fillna("unknown", ["brand", "category"]))
    by = [F.col(c) for c in ("source", "month", "category", "brand")]
    return named.groupingSets([by, by[:3], by[:2]], *by).agg(
        F.countDistinct("url_hash").alias("n_products"), F.sum("n").alias("n_facts"),
        (F.sum("total").cast("double") / F.sum("n")).alias("avg_price"), F.min("low").alias("min_price"), F.max("high").alias("max_price"))


def monthly_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mart's monthly prices for dashboards, written by source and month and read back."""
    report = report_months(*[read_table(spark, tables_dir, t) for t in ("price_fact", "brand_dim", "category_dim")])
    path = new_workspace(spark, "monthly-report")
    sink_parquet_partitioned(report, path, ["source", "month"])
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


# ---------------------------------------------------------------- the same results in SQL (for tests)

_PRODUCT_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS source, lower(trim(item_url)) AS url, CAST({q.ts('created_at')} AS DATE) AS day, trim(name) AS name,
    {'NULL' if s == 'store' else 'trim(brand)'} AS brand, trim({SHOPS[s].category_col}) AS category FROM {t}"""
    for s, t in FEED_TABLES.items())


def _settled_sql(field: str) -> str:
    return f"""{field}_of AS (SELECT source, url, {field} FROM (
  SELECT source, url, {field}, row_number() OVER (PARTITION BY source, url ORDER BY count(DISTINCT day) DESC, {field}) AS rn
  FROM r WHERE {field} <> '' GROUP BY source, url, {field}) WHERE rn = 1)"""


DIM_PRODUCTS_SQL = f"""WITH r AS (SELECT * FROM ({_PRODUCT_ROWS_SQL}) WHERE url IS NOT NULL AND day IS NOT NULL),
{', '.join(map(_settled_sql, SETTLED))}
SELECT source, md5(url), url, any_value(name_of.name), any_value(brand_of.brand), any_value(category_of.category), min(day), max(day)
FROM r LEFT JOIN name_of USING (source, url) LEFT JOIN brand_of USING (source, url) LEFT JOIN category_of USING (source, url)
GROUP BY source, url"""

MONTHLY_PRICE_REPORT_SQL = """WITH f AS (
  SELECT *, CAST(to_timestamp(date_id) AS DATE) AS day, row_number() OVER (PARTITION BY source, url_hash, CAST(to_timestamp(date_id) AS DATE)
    ORDER BY price DESC, brand_hash NULLS LAST, category_hash NULLS LAST) AS rn FROM price_fact WHERE price IS NOT NULL
), b AS (SELECT source, brand_hash, min(trim(brand)) AS brand FROM brand_dim WHERE trim(brand) <> '' GROUP BY ALL),
c AS (SELECT source, category_hash, min(trim(category_1)) AS category FROM category_dim WHERE trim(category_1) <> '' GROUP BY ALL),
n AS (
  SELECT f.source, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(category, 'unknown') AS category, coalesce(brand, 'unknown') AS brand, url_hash, price
  FROM f LEFT JOIN b ON b.source = f.source AND b.brand_hash = f.brand_hash LEFT JOIN c ON c.source = f.source AND c.category_hash = f.category_hash
  WHERE rn = 1)
SELECT source, month, category, brand, count(DISTINCT url_hash), count(*), avg(CAST(price AS DOUBLE)), min(price), max(price)
FROM n GROUP BY GROUPING SETS ((source, month, category, brand), (source, month, category), (source, month))"""
