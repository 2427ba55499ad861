"""A repaired mart: what changed, what is quarantined, and that a second repair changes nothing."""

from pyspark.sql import functions as F

from shelfmart.functions.keys import member_hash, url_key
from shelfmart.plans.incremental import PriceMart
from shelfmart.plans.repair import newest_version, repair_mart
from shelfmart.workspace import new_workspace

DAY = 1_704_067_200  # 2024-01-01


def test_repair_is_whole_and_stable(spark):
    # made-up facts: off midnight, repeated keys, an orphan brand known to the feed, unknown keys, null keys and prices
    feed = spark.createDataFrame([("a", "B1", "C/D"), (" A", "b2 ", "C/D"), ("b", None, None)], "item_url string, brand string, category string")
    facts = spark.createDataFrame([
        (0, "a", "5", "B1", "C/D"), (3600, "a", "6", "B1", "C/D"), (7200, "a", None, "b2", "C/D"), (86401, "b", None, "b2", "Old"),
        (0, "gone", "1", "B1", "C/D"), (0, "b", "1", "B9", "C/D"), (0, "b", "1", None, None)], "date_id long, url string, price string, brand string, category string")
    facts = facts.select(F.lit("grid").alias("source"), (F.col("date_id") + DAY).alias("date_id"), F.md5(url_key("url")).alias("url_hash"), F.col("price").cast("decimal(18,2)"),
                         member_hash("brand").alias("brand_hash"), member_hash("category").alias("category_hash"), F.lit("old").alias("dateid_url_hash"))
    brands = spark.createDataFrame([("grid", "x", None), ("api", "y", "B9")], "source string, brand_hash string, brand string")
    categories = spark.createDataFrame([("grid", "z", "Old", *"     ")], "source string, category_hash string, category string, "
                                       + ", ".join(f"category_{i} string" for i in range(1, 6)))
    stored = PriceMart(spark, new_workspace(spark, "test"), {"price_fact": facts, "brand_dim": brands, "category_dim": categories})
    root = new_workspace(spark, "test-repair")
    assert newest_version(spark, root) is None
    first = repair_mart(stored, {"grid": feed}, root)
    found = sorted((r.date_id, r.price and float(r.price)) for r in first.facts().collect())
    assert found == [(DAY, 6), (DAY + 86400, None)]
    assert sorted(r.reasons for r in spark.read.parquet(first.path("quarantine")).collect()) == [
        ["no_brand", "no_category"], ["unknown_brand"], ["unknown_url"]]
    failing = {r.stage: r.n for r in spark.read.parquet(first.path("checks")).where("failures > 0").groupBy("stage").agg(F.count("*").alias("n")).collect()}
    assert failing["before"] > 0 and "after" not in failing
    again = repair_mart(newest_version(spark, root), {"grid": feed}, root)
    for table in (PriceMart.facts, PriceMart.brands, PriceMart.categories):
        assert sorted(map(str, table(again).collect())) == sorted(map(str, table(first).collect()))
    assert newest_version(spark, root).root == again.root
