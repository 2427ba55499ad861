"""Days that the stored mart lacks or has wrong: backfill on request, and a comparison with the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart import sql_fragments as q
from shelfmart.functions.dates import resolve_date_phrase
from shelfmart.plans import marts
from shelfmart.plans.columns import EXPAND_DATE_RANGE_SQL
from shelfmart.plans.incremental import FACT_OUT, PriceMart, seeded_mart
from shelfmart.shops import FEED_TABLES, SHOPS
from shelfmart.workspace import new_workspace, read_table

MART_SHOPS = ("grid", "api")


def requested_days(requests: DataFrame, shops: tuple[str, ...] = MART_SHOPS) -> DataFrame:
    """``(source, day)``, once each, however many requests ask for it.

    A request without a source asks for every shop; one for a shop without a mart,
    with an unreadable phrase or an end before its start asks for nothing. Equal
    ranges are merged before they are spread over their days.
    """
    wanted = F.when(F.col("source").isNull(), F.array(*map(F.lit, shops))).otherwise(F.array("source"))
    ranges = requests.select(
        F.explode(wanted).alias("source"), resolve_date_phrase("start_phrase", "as_of").alias("first"),
        resolve_date_phrase("end_phrase", "as_of").alias("last"),
    ).where(F.col("source").isin(*shops) & (F.col("first") <= F.col("last"))).distinct()
    return ranges.select("source", F.explode(F.sequence("first", "last")).alias("day")).distinct()


def run_requests(mart: PriceMart, requests: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Append the facts of every requested shop and day that ``mart`` lacks, with their brands and categories.

    Returns the facts appended. Stored keys block their candidates, so a run that
    stopped is simply started again, and requests may come in any order.
    """
    path = f"{new_workspace(mart.spark, 'requested-days')}"
    requested_days(requests, tuple(feeds)).write.parquet(path)  # a small table whose size Spark then knows
    days = mart.spark.read.parquet(path)
    added = []
    for shop, feed in feeds.items():
        rows = marts.observations(feed, SHOPS[shop]).withColumn("day", F.to_date("created_at"))
        rows = rows.join(days.where(F.col("source") == shop), "day", "left_semi").drop("day").where("item_url IS NOT NULL")
        mart.add_brands(shop, marts.brand_members(rows))
        mart.add_categories(shop, marts.category_members(rows))
        added.append(mart.append_facts(shop, marts.backfill_prices(rows)))
    return reduce(DataFrame.unionByName, added)


def run_backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry out all stored backfill requests on the stored mart; returns the facts that it lacked."""
    feeds = {shop: read_table(spark, tables_dir, FEED_TABLES[shop]) for shop in MART_SHOPS}
    mart = seeded_mart(spark, tables_dir, "backfill", ("price_fact",))
    return run_requests(mart, read_table(spark, tables_dir, "backfill_requests"), feeds)


def compare_facts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """``(source, day, url_hash, stored_price, expected_price, verdict)`` for every product and day on either side.

    ``verdict`` is ``agree``, ``differ``, ``missing`` (from the mart) or ``unfounded``
    (in no feed). Of several stored facts of a product and day the highest price counts.
    """
    def by_day(facts: DataFrame, price: str) -> DataFrame:
        day = F.date_from_unix_date(F.floor(F.col("date_id") / 86400).cast("int")).alias("day")
        return facts.groupBy("source", day, "url_hash").agg(F.max("price").alias(price), F.lit(True).alias(f"has_{price}"))

    both = by_day(stored, "stored_price").join(by_day(expected, "expected_price"), ["source", "day", "url_hash"], "full")
    verdict = (F.when(F.col("has_stored_price").isNull(), "missing").when(F.col("has_expected_price").isNull(), "unfounded")
               .when(F.col("stored_price") == F.col("expected_price"), "agree").otherwise("differ"))
    return both.select("source", "day", "url_hash", "stored_price", "expected_price", verdict.alias("verdict"))


def reconcile_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the stored mart still say what the feeds say?

    Writes every compared fact with both prices under a folder for its verdict, and
    counts them by shop and day.
    """
    expected = [marts.backfill_prices(marts.shop_observations(spark, tables_dir, shop)).withColumn("source", F.lit(shop)) for shop in MART_SHOPS]
    compared = compare_facts(read_table(spark, tables_dir, "price_fact"), reduce(DataFrame.unionByName, expected))
    path = new_workspace(spark, "reconciled")
    compared.write.partitionBy("verdict").parquet(path)
    found = spark.read.schema(compared.schema).parquet(path)
    return found.groupBy("source", "day").agg(*[
        F.count_if(F.col("verdict") == v).alias(f"n_{v}") for v in ("agree", "differ", "missing", "unfounded")])


# ---------------------------------------------------------------- the same results in SQL (for tests)

_DAILY_SQL = """SELECT '{shop}' AS source, day, CAST(epoch(day) AS BIGINT) AS date_id, md5(url) AS url_hash, price, brand_hash, category_hash,
  md5(CAST(CAST(epoch(day) AS BIGINT) AS VARCHAR) || '-' || url) AS dateid_url_hash
FROM (SELECT *, row_number() OVER (PARTITION BY day, url ORDER BY created_at DESC, price DESC, brand_hash NULLS LAST, category_hash NULLS LAST) AS rn
  FROM (SELECT {ts} AS created_at, CAST({ts} AS DATE) AS day, lower(trim(item_url)) AS url, {price} AS price,
        md5(trim(brand)) AS brand_hash, md5(trim({category})) AS category_hash FROM {shop}_feed)
  WHERE created_at IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL)
WHERE rn = 1 AND brand_hash IS NOT NULL AND category_hash IS NOT NULL"""
_ALL_DAYS_SQL = " UNION ALL ".join([
    _DAILY_SQL.format(shop="grid", ts=q.ts("created_at"), price=q.cents("price"), category="category"),
    _DAILY_SQL.format(shop="api", ts=q.ts("created_at"), price=q.units("price"), category="category_hierarchy")])

RUN_BACKFILL_REQUESTS_SQL = f"""SELECT {', '.join(FACT_OUT)} FROM ({_ALL_DAYS_SQL}) c
WHERE EXISTS (SELECT 1 FROM ({EXPAND_DATE_RANGE_SQL}) d JOIN backfill_requests r USING (request_id)
              WHERE d.day = c.day AND coalesce(r.source, c.source) = c.source)
AND NOT EXISTS (SELECT 1 FROM price_fact f WHERE f.source = c.source AND f.dateid_url_hash = c.dateid_url_hash)"""

RECONCILE_MART_SQL = f"""WITH s AS (
  SELECT source, CAST(to_timestamp(date_id) AS DATE) AS day, url_hash, max(price) AS price, true AS stored FROM price_fact GROUP BY ALL
), e AS (SELECT source, day, url_hash, price, true AS expected FROM ({_ALL_DAYS_SQL}))
SELECT source, day, count(*) FILTER (stored AND expected AND s.price = e.price),
  count(*) FILTER (stored AND expected AND s.price IS DISTINCT FROM e.price),
  count(*) FILTER (stored IS NULL), count(*) FILTER (expected IS NULL)
FROM s FULL JOIN e USING (source, day, url_hash) GROUP BY source, day"""
