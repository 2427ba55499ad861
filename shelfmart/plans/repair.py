"""Repair of a stored price mart: unique keys at day grain, known to the dimensions.

Hashes can't be turned back, but every key was made from a text that the feeds or the
stored dimensions still hold. So the known texts are hashed again, and a stored fact is
repaired if its hashes are among theirs, else quarantined with the reason.

A repair is written as a new version of the mart under its root, whole, and named in
``versions`` last. Readers of the newest named version never see half a repair.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart import sql_fragments as q
from shelfmart.functions.keys import fact_key, url_key
from shelfmart.operators.dedupe import pick_one
from shelfmart.plans import marts
from shelfmart.plans.incremental import FACT_OUT, PriceMart
from shelfmart.shops import SHOPS
from shelfmart.workspace import new_workspace, path_exists, read_table

REPAIRED_FIRST = [("price", True, True), ("brand_hash", False, True), ("category_hash", False, True)]


def repair_facts(facts: DataFrame, feed: DataFrame, brands: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One shop's facts as ``(repaired, quarantined)``; the latter have the ``reasons``.

    ``brands`` and ``categories`` are the known members with their hashes. Of facts
    that get the same key, that with the highest price stays.
    """
    urls = feed.select(url_key("item_url").alias("url")).where("url IS NOT NULL").distinct().withColumn("url_hash", F.md5("url"))
    known = facts.join(urls, "url_hash", "left")
    for members, key in ((brands, "brand_hash"), (categories, "category_hash")):
        known = known.join(members.select(key).distinct().withColumn(f"_{key}", F.lit(True)), key, "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("url").isNull(), F.lit("unknown_url")),
        *[F.when(F.col(f"_{k}_hash").isNull(), F.when(F.col(f"{k}_hash").isNull(), f"no_{k}").otherwise(f"unknown_{k}"))
          for k in ("brand", "category")]))
    judged = known.withColumn("reasons", reasons)
    midnight = (F.floor(F.col("date_id") / 86400) * 86400).cast("long")
    good = judged.where(F.size("reasons") == 0).select("source", midnight.alias("date_id"), "url", "price", "brand_hash", "category_hash")
    repaired = pick_one(good, ["source", "date_id", "url"], REPAIRED_FIRST).withColumns(
        {"url_hash": F.md5("url"), "dateid_url_hash": fact_key("date_id", F.col("url"))})
    return repaired.select(*FACT_OUT), judged.where(F.size("reasons") > 0).select(*FACT_OUT, "reasons")


def newest_version(spark: SparkSession, root: str) -> PriceMart | None:
    """The last repair that was finished under ``root``."""
    if not path_exists(spark, f"{root}/versions"):
        return None
    name = spark.read.parquet(f"{root}/versions").agg(F.max_by("version", "finished_at")).first()[0]
    return PriceMart(spark, f"{root}/{name}")


def repair_mart(mart: PriceMart, feeds: dict[str, DataFrame], root: str) -> PriceMart:
    """Write a repaired version of ``mart`` under ``root``, for the shops whose feeds are given.

    Beside its tables, the version holds ``quarantine`` and ``checks``, the seventeen
    checks of each shop ``before`` and ``after``.
    """
    spark, name = mart.spark, f"repaired-{uuid.uuid4().hex[:12]}"
    new = PriceMart(spark, f"{root}/{name}", calendar_start=mart.calendar_span[0], calendar_end=mart.calendar_span[1])
    calendar = new.rebuild_calendar()
    for shop, feed in feeds.items():
        def of_shop(table: DataFrame) -> DataFrame:
            return table.where(F.col("source") == shop)

        path = F.col(SHOPS[shop].category_col)
        texts = feed.select("brand", path.alias("category"))
        brands = new.add_brands(shop, marts.brand_members(texts.select("brand").union(of_shop(mart.brands()).select("brand"))))
        categories = new.add_categories(shop, marts.category_members(texts.select("category").union(of_shop(mart.categories()).select("category"))))
        repaired, broken = repair_facts(of_shop(mart.facts()), feed, brands, categories)
        new.append_facts(shop, repaired)
        broken.write.mode("append").partitionBy("source").parquet(new.path("quarantine"))
        for when, tables in (("before", mart), ("after", new)):
            tables.check_against(shop, calendar).withColumn("stage", F.lit(when)).write.mode("append").parquet(new.path("checks"))
    spark.sql("SELECT current_timestamp() AS finished_at").withColumn("version", F.lit(name)).write.mode("append").parquet(f"{root}/versions")
    return new


def repair_stored_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the stored facts of earlier runs for the grid and API shop; returns the repaired facts."""
    stored = PriceMart(spark, new_workspace(spark, "stored-mart"), {t: read_table(spark, tables_dir, t) for t in ("price_fact", "brand_dim", "category_dim")})
    feeds = {shop: read_table(spark, tables_dir, f"{shop}_feed") for shop in ("grid", "api")}
    return repair_mart(stored, feeds, new_workspace(spark, "repaired-mart")).facts()


_REPAIR_SQL = """SELECT source, date_id, url_hash, price, brand_hash, category_hash, md5(CAST(date_id AS VARCHAR) || '-' || url) FROM (
  SELECT f.source, f.date_id - f.date_id % 86400 AS date_id, f.url_hash, f.price, f.brand_hash, f.category_hash, u.url,
    row_number() OVER (PARTITION BY u.url, f.date_id - f.date_id % 86400
      ORDER BY f.price DESC NULLS LAST, f.brand_hash, f.category_hash) AS rn
  FROM price_fact f JOIN (SELECT DISTINCT lower(trim(item_url)) AS url FROM {table}) u ON f.url_hash = md5(u.url)
  WHERE f.source = '{shop}'
    AND f.brand_hash IN (SELECT md5(trim(brand)) FROM {table} WHERE brand IS NOT NULL
      UNION SELECT md5(trim(brand)) FROM brand_dim WHERE source = '{shop}' AND brand IS NOT NULL)
    AND f.category_hash IN (SELECT md5(trim({category})) FROM {table} WHERE {category} IS NOT NULL
      UNION SELECT md5(trim(category)) FROM category_dim WHERE source = '{shop}' AND category IS NOT NULL)
) WHERE rn = 1"""

REPAIR_STORED_MART_SQL = " UNION ALL ".join([
    _REPAIR_SQL.format(shop="grid", table="grid_feed", category="category"),
    _REPAIR_SQL.format(shop="api", table="api_feed", category="category_hierarchy")])
