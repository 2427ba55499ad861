"""Fetched pages: nothing is lost on the way to the staged table, and pages that never came back are listed."""

import datetime as dt
import json

from pyspark.sql import functions as F
from shelfmart.plans import backfill, marts
from shelfmart.plans.incremental import PriceMart
from shelfmart.plans.pages import STAGED, pages_to_fetch, stage_pages
from shelfmart.operators.fuzzy import fuzzy_match_brand
from shelfmart.sources.parquet import read_staged
from shelfmart.workspace import new_workspace, read_table

COMPARED = ["source", "scrape_date", "created_at", "name", "brand", "brand_match_ratio", "category", "price", "item_url"]


def rows(df):
    return sorted(map(str, df.select(*COMPARED).collect()))


def test_pages_without_any_response(spark, tiny):
    work = new_workspace(spark, "test-no-pages")
    stage_pages(read_table(spark, tiny, "responses").limit(0), f"{work}/feed", f"{work}/staged", f"{work}/bad")
    assert read_staged(spark, f"{work}/staged", STAGED).count() == 0


def test_pages_to_fetch_again(spark):
    # made-up responses: a linked page never fetched, one mended later that day, one only on another day, a broken envelope
    def page(current):
        return json.dumps({"products": [], "pagination": {"currentPage": current, "totalPages": 3}})

    day, url = dt.datetime(2024, 1, 1, 8), "https://shop.example/list?currentPage="
    responses = spark.createDataFrame([
        (1, "api", url + "1", 1, 200, day, page(1)),
        (2, "api", url + "2", 2, 500, day, None), (3, "api", url + "2", 2, 200, day + dt.timedelta(hours=1), page(2)),
        (4, "api", url + "9", 9, 404, day, "gone"), (5, "api", url + "9", 9, 503, day, None), (6, "api", url + "9", 9, 200, day + dt.timedelta(days=1), page(3)),
        (7, "pharmacy", "p", 1, 200, day, json.dumps({"d": json.dumps({"status": "error"})})),
        (8, "pharmacy", "q", 1, 200, day, json.dumps({"d": json.dumps({"status": "success", "products": "", "brands": ""})})),
    ], "response_id long, source string, url string, page_no int, http_status int, fetched_at timestamp, body string")
    assert sorted(map(tuple, pages_to_fetch(responses).collect())) == [
        ("api", day.date(), url + "3", 0, None), ("api", day.date(), url + "9", 2, 503), ("pharmacy", day.date(), "p", 1, 200)]


def test_backfill_requests_run_again_add_nothing(spark, tiny):
    feeds = {"grid": read_table(spark, tiny, "grid_feed")}
    newest = marts.shop_observations(spark, tiny, "grid").agg(F.max(F.to_date("created_at"))).first()[0]
    requests = spark.createDataFrame([
        (None, "3_days_ago", "today", newest), ("grid", "yesterday", "today", newest), ("store", "3_days_ago", "today", newest),
        ("grid", "today", "yesterday", newest), ("grid", "", "soon", newest)], "source string, start_phrase string, end_phrase string, as_of date")
    days = {newest - dt.timedelta(days=i) for i in range(4)}
    assert sorted(map(tuple, backfill.requested_days(requests, ("grid",)).collect())) == sorted(("grid", d) for d in days)
    mart = PriceMart(spark, new_workspace(spark, "test-backfill"))
    added = backfill.run_requests(mart, requests, feeds)
    stored = mart.facts().count()
    assert added.count() == stored > 0
    assert backfill.run_requests(mart, requests, feeds).count() == 0
    assert mart.facts().count() == stored
