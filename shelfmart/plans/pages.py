"""From fetched pages to staged observations, and the pages that a crawl still owes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.extract import shops as X
from shelfmart.functions.prices import AMOUNT
from shelfmart.operators.fuzzy import fuzzy_match_brand
from shelfmart.plans.io import extracted_observations
from shelfmart.plans.staging import stage_feed_files
from shelfmart.shops import SHOPS
from shelfmart.sources.feeds import write_json_feed
from shelfmart.sources.parquet import read_staged
from shelfmart.workspace import new_workspace, read_table

STAGED = T.StructType([T.StructField(name, kind) for name, kind in {
    "source": T.StringType(), "scrape_date": T.DateType(), "created_at": T.TimestampType(), "name": T.StringType(),
    "brand": T.StringType(), "brand_match_ratio": T.IntegerType(), "category": T.StringType(), "price": AMOUNT,
    "item_url": T.StringType()}.items()])


def with_matched_brands(records: DataFrame, brands: DataFrame) -> DataFrame:
    """Observations of all shops, those of the pharmacy with the ``brand_name`` closest to their name and its score."""
    pharmacy = F.col("source") == "pharmacy"
    matches = fuzzy_match_brand(records.where(pharmacy), "name", brands, "brand_name").select(
        F.lit("pharmacy").alias("source"), "name", F.col("brand").alias("matched"), F.col("score").alias("brand_match_ratio"))
    return records.join(matches, ["source", "name"], "left").withColumn(
        "brand", F.when(pharmacy, F.col("matched")).otherwise(F.col("brand"))).drop("matched")


def stage_pages(responses: DataFrame, feed: str, staged: str, quarantine: str) -> None:
    """Extract the observations of fetched pages, export them as JSON feed files below ``feed`` and stage these files.

    Staging replaces the partitions of the shops and dates in the feed, so doing it
    again leaves the same table.
    """
    spark = responses.sparkSession
    path = new_workspace(spark, "extracted")  # pages are parsed once, not once a shop and match
    extracted_observations(responses).write.parquet(path)
    records = with_matched_brands(spark.read.parquet(path), X.extract_brand_dictionary(responses))
    write_json_feed(records, feed, {name: shop.items_per_file for name, shop in SHOPS.items()})
    for shop in SHOPS:
        stage_feed_files(spark, f"{feed}/source={shop}", shop, staged, quarantine, multi_line=False)


def stage_fetched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fetched pages of the four shops as staged observations, by way of the exported feed."""
    work = new_workspace(spark, "fetched-pages")
    stage_pages(read_table(spark, tables_dir, "responses"), f"{work}/feed", f"{work}/staged", f"{work}/quarantine")
    return read_staged(spark, f"{work}/staged", STAGED)


def pages_to_fetch(responses: DataFrame) -> DataFrame:
    """Per day, the pages that were asked for or linked as the next one, but never came back whole.

    ``attempts`` counts the day's responses for the page, ``last_status`` is that of the latest.
    """
    decoded = X.decoded_envelopes(responses).select("response_id", F.lit(True).alias("decoded"))
    whole = (F.col("http_status") == 200) & F.col("body").isNotNull() & ((F.col("source") != "pharmacy") | F.col("decoded").isNotNull())
    fetched = responses.join(decoded, "response_id", "left").select(
        "response_id", "source", F.to_date("fetched_at").alias("day"), "url", "fetched_at", "http_status", whole.alias("whole"))
    linked = X.extract_next_pages(responses).where("next_url IS NOT NULL").select("response_id", F.col("next_url").alias("url"))
    linked = responses.select("response_id", "source", F.to_date("fetched_at").alias("day")).join(linked, "response_id").drop("response_id")
    pages = fetched.unionByName(linked.distinct(), allowMissingColumns=True).groupBy("source", "day", "url").agg(
        F.count("response_id").alias("attempts"), F.coalesce(F.bool_or("whole"), F.lit(False)).alias("whole"),
        F.max(F.when(F.col("response_id").isNotNull(), F.struct("fetched_at", "response_id", "http_status")))["http_status"].cast("int").alias("last_status"))
    return pages.where("NOT whole").select("source", "day", "url", "attempts", "last_status")


def missed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listing pages did each day's crawl miss?"""
    return pages_to_fetch(read_table(spark, tables_dir, "responses"))
