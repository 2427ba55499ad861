"""Jobs whose result SQL cannot state: checked by exact round trips and by
the properties they promise."""

import glob
import os

from pyspark.sql import functions as F

from shelfmart.plans import analytics, columns
from shelfmart.workspace import read_table


def test_lineage_columns(spark, sf001):
    df = columns.add_lineage(spark, sf001)
    assert df.select("last_updated").distinct().count() == 1
    assert df.where(F.col("file_path").isNull()).count() == 0
    names = {os.path.basename(r.file_path) for r in df.select("file_path").distinct().collect()}
    on_disk = {os.path.basename(f) for f in glob.glob(os.path.join(sf001, "grid_feed.parquet", "*"))} | {
        "grid_feed.parquet"}
    assert names <= on_disk
    assert df.count() == read_table(spark, sf001, "grid_feed").count()


def test_nested_json_round_trip(spark, sf001):
    pages = read_table(spark, sf001, "api_pages")
    text = columns.nested_to_json(spark, sf001)
    types = {f.name: f.dataType for f in pages.schema.fields}
    back = text.select("page_id", "fetched_at", F.from_json("products", types["products"]).alias("products"),
                       F.from_json("pagination", types["pagination"]).alias("pagination"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, pages.select(*back.columns).collect()))


def test_chunks_follow_the_key(spark, sf001):
    df = columns.split_chunks(spark, sf001, row_count=5000)
    n = df.count()
    k = max(1, n // 5000)
    assert n == read_table(spark, sf001, "grid_feed").count()
    assert {r.chunk_id for r in df.select("chunk_id").distinct().collect()} <= set(range(k))
    per_key = df.groupBy("item_url").agg(F.countDistinct("chunk_id").alias("c"))
    assert per_key.where("c > 1").count() == 0
    assert df.where("item_url IS NULL AND chunk_id != 0").count() == 0


def test_cross_shop_match_is_a_mapping(spark, sf001):
    m = analytics.cross_shop_product_match(spark, sf001)
    assert m.count() == m.select("source", "url").distinct().count()
    multi = m.where("n_shops > 1")
    assert multi.groupBy("match_key").agg(F.countDistinct("source").alias("s")).where("s < 2").count() == 0


def test_forecast_backtest(spark, sf001):
    fc = analytics.price_forecast_next_day(spark, sf001)
    days = analytics._grid_days(spark, sf001)
    assert fc.count() == days.select("url").distinct().count()
    single = fc.where("n_days = 1")
    assert single.where("backtest_mae IS NOT NULL").count() == 0
