"""A lasting price mart, built night by night from the shops' feeds.

A night is one date in the feed files' names. It stages its own rows and takes
as facts the prices of the shop's newest scraped day so far, unless their keys are
stored: the first stored price wins, and a late row for a day that is no longer the
newest stays out. A ledger under the mart's root lists the finished nights, so any
later run goes on from there.

All nights of a run are worked out together. A row can only count in the night it
arrives in, if its day is then the newest; per product and day the best row so far is
followed through these nights, and the first night in which it is complete makes the
fact. That gives what one job a night would give, for a few jobs in all.

Layout under the root, beside the mart's own tables:

* ``staged``  - typed observations by ``source`` and ``scrape_date``
* ``nights``  - the ledger: ``source, night, newest_day``
* ``reports`` - the mart checks after each run, by ``source`` and ``last_night``
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart import sql_fragments as q
from shelfmart.functions.dates import day_epoch, parse_timestamp
from shelfmart.functions.keys import fact_key, member_hash, url_key
from shelfmart.operators.dedupe import sort_key
from shelfmart.plans import marts
from shelfmart.plans.incremental import PriceMart
from shelfmart.plans.staging import STAGED_SCHEMAS, stage_feed
from shelfmart.shops import FEED_TABLES, SHOPS
from shelfmart.sources.feeds import file_date, read_json_feed
from shelfmart.sources.parquet import read_staged, write_staged
from shelfmart.workspace import new_workspace, path_exists, read_table, table_path

LEDGER = "source string, night date, newest_day date"


class NightlyMart(PriceMart):
    """A price mart that remembers which nights it has taken in."""

    def finished_nights(self) -> DataFrame:
        """``(source, night, newest_day)``: the newest scraped day that was known after each finished night."""
        if not path_exists(self.spark, self.path("nights")):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(self.path("nights"))

    def run(self, shop: str, feed: DataFrame, first: dt.date | str | None = None, last: dt.date | str | None = None) -> None:
        """Take in the feed's nights from ``first`` to ``last`` that aren't finished yet.

        A run that stopped anywhere is simply started again: staging replaces the
        nights' partitions, facts and members are appended by key, and the ledger is
        written last. Rows of files without a date in their name belong to no night.
        """
        rows = feed.withColumn("night", file_date("feed_file")).where("night IS NOT NULL")
        for limit, inside in ((first, F.col("night") >= F.lit(first)), (last, F.col("night") <= F.lit(last))):
            rows = rows if limit is None else rows.where(inside)
        ledger = self.finished_nights().where(F.col("source") == shop)
        known = ledger.agg(F.max("newest_day")).first()[0]
        rows = rows.join(F.broadcast(ledger.select("night")), "night", "left_anti")  # one row a night, here and below
        nights = self._newest_days(rows, shop, known)
        if not nights.head(1):
            return
        write_staged(stage_feed(rows.drop("night"), shop), self.path("staged"))

        current = by_product_and_day(marts.observations(rows, SHOPS[shop], keep=["night"]))
        current = current.join(F.broadcast(nights.select("night", F.col("newest_day").alias("day"))), ["night", "day"])
        if known is not None:  # what earlier nights brought for the day that may still be the newest
            before = read_staged(self.spark, self.path("staged"), STAGED_SCHEMAS[shop], [shop]).where(F.to_date("created_at") == F.lit(known))
            before = before.join(F.broadcast(ledger.select(F.col("night").alias("scrape_date"))), "scrape_date", "left_semi")
            current = current.unionByName(by_product_and_day(before.select(
                F.lit(None).cast("date").alias("night"), "created_at", "item_url", "price", "brand", F.col(SHOPS[shop].category_col).alias("category"))))
        run = self._run_dir(None)
        current.write.parquet(f"{run}/current_{shop}")
        current = self.spark.read.parquet(f"{run}/current_{shop}")

        self.rebuild_calendar()
        self.add_brands(shop, marts.brand_members(current))
        self.add_categories(shop, marts.category_members(current))
        days = {r["newest_day"] for r in nights.collect()} | {known}
        self.append_facts(shop, first_complete_prices(current), days=days - {None})
        last_night = nights.agg(F.max("night")).first()[0]
        self.check(shop).withColumn("last_night", F.lit(last_night)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("source", "last_night").parquet(self.path("reports"))
        nights.write.mode("append").parquet(self.path("nights"))

    def _newest_days(self, rows: DataFrame, shop: str, known: dt.date | None) -> DataFrame:
        """The run's nights, each with the newest day known after it; one row a night, so one window holds them."""
        days = rows.groupBy("night").agg(F.max(F.to_date(parse_timestamp("created_at"))).alias("day"))
        so_far = F.max("day").over(Window.orderBy("night").rowsBetween(Window.unboundedPreceding, 0))
        return self.spark.createDataFrame(days.select(
            F.lit(shop).alias("source"), "night", F.greatest(so_far, F.lit(known).cast("date")).alias("newest_day")).collect(), LEDGER)


def by_product_and_day(obs: DataFrame) -> DataFrame:
    """Observations with a URL, under the product's URL and the calendar day."""
    return obs.select("night", F.to_date("created_at").alias("day"), url_key("item_url").alias("url"),
                      "created_at", "price", "brand", "category").where("url IS NOT NULL")


def first_complete_prices(rows: DataFrame) -> DataFrame:
    """Day-grain facts of ``(night, day, url, created_at, price, brand, category)``: per product and day,
    the best row as of the first night in which that row has a brand and a category.

    Rows without a night came before all others.
    """
    keyed = rows.where("price IS NOT NULL").select(
        "night", "day", "url", "created_at", "price", F.unhex(member_hash("brand")).alias("brand_hash"),
        F.unhex(member_hash("category")).alias("category_hash"))
    # the sort key holds all that a fact needs, so it moves alone: v1 is the negated price, v2 and v3 are the hashes
    nightly = keyed.groupBy("day", "url", "night").agg(F.min(sort_key(keyed, marts.NEWEST_FIRST)).alias("b"))
    so_far = Window.partitionBy("day", "url").orderBy(F.col("night").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    complete = nightly.select("day", "url", "night", F.min("b").over(so_far).alias("b")).where("b.v2 IS NOT NULL AND b.v3 IS NOT NULL")
    order = F.struct(F.col("night").isNotNull(), "night")
    first = complete.groupBy("day", "url").agg(F.min_by("b", order).alias("b"))
    return first.select(day_epoch("day").alias("date_id"), F.md5("url").alias("url_hash"), (-F.col("b.v1")).alias("price"),
                        F.lower(F.hex("b.v2")).alias("brand_hash"), F.lower(F.hex("b.v3")).alias("category_hash"),
                        fact_key(day_epoch("day"), F.col("url")).alias("dateid_url_hash"))


def read_feed(spark: SparkSession, folder: str, shop: str) -> DataFrame:
    """A shop's feed: the table ``<shop>_feed.parquet`` of a folder, or the JSON files in its folder ``<shop>``."""
    if path_exists(spark, table_path(folder, FEED_TABLES[shop])):
        return read_table(spark, folder, FEED_TABLES[shop])
    records, _ = read_json_feed(spark, f"{folder.rstrip('/')}/{shop}", SHOPS[shop].feed_schema)
    return records.withColumnRenamed("file_name", "feed_file")


def run_nights(spark: SparkSession, folder: str, root: str, shops: Sequence[str] = ("grid", "api"),
               first: dt.date | str | None = None, last: dt.date | str | None = None) -> NightlyMart:
    """Bring the mart at ``root`` up to date with the feeds in ``folder``, for chosen shops and feed dates."""
    mart = NightlyMart(spark, root)
    for shop in shops:
        mart.run(shop, read_feed(spark, folder, shop), first, last)
    return mart


def nightly_mart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nights of the grid and API shop, taken in by a new mart; returns its facts."""
    return run_nights(spark, tables_dir, new_workspace(spark, "nightly-mart")).facts()


_NIGHTS_SQL = """
SELECT '{shop}' AS source, CAST(epoch(day) AS BIGINT) AS date_id, md5(url) AS url_hash, price, brand_hash, category_hash,
       md5(CAST(CAST(epoch(day) AS BIGINT) AS VARCHAR) || '-' || url) AS dateid_url_hash
FROM (
  WITH r AS (
    SELECT * FROM (
      SELECT left(feed_file, 8) AS night, {ts} AS created_at, CAST({ts} AS DATE) AS day, lower(trim(item_url)) AS url,
             {price} AS price, md5(trim(brand)) AS brand_hash, md5(trim({category})) AS category_hash FROM {table})
    WHERE created_at IS NOT NULL
  ), n AS (
    SELECT night, max(max(day)) OVER (ORDER BY night) AS newest FROM r GROUP BY night
  ), c AS (SELECT r.* FROM r JOIN n USING (night) WHERE day = newest AND url IS NOT NULL AND price IS NOT NULL),
  k AS (SELECT DISTINCT night, day, url FROM c),
  b AS (
    SELECT k.night AS as_of, c.*, row_number() OVER (PARTITION BY k.night, k.day, k.url ORDER BY created_at DESC,
      price DESC, brand_hash NULLS LAST, category_hash NULLS LAST) AS rn
    FROM k JOIN c ON c.day = k.day AND c.url = k.url AND c.night <= k.night
  )
  SELECT *, row_number() OVER (PARTITION BY day, url ORDER BY as_of) AS turn FROM b
  WHERE rn = 1 AND brand_hash IS NOT NULL AND category_hash IS NOT NULL
) WHERE turn = 1"""

NIGHTLY_MART_RUNS_SQL = " UNION ALL ".join([
    _NIGHTS_SQL.format(shop="grid", ts=q.ts("created_at"), price=q.cents("price"), category="category", table="grid_feed"),
    _NIGHTS_SQL.format(shop="api", ts=q.ts("created_at"), price=q.units("price"), category="category_hierarchy", table="api_feed")])
