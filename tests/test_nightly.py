"""The nightly mart: one run, consecutive runs, reruns, and one job a night give the same facts."""

import os

from pyspark.sql import functions as F
from shelfmart.plans import marts
from shelfmart.plans.nightly import NightlyMart, run_nights
from shelfmart.shops import GRID
from shelfmart.workspace import new_workspace, read_table

COLUMNS = "feed_file string, created_at string, sku string, brand string, category string, name string, price string, " \
          "rating string, voters string, prev_price string, discount string, item_url string"


def row(night: str, created_at: str | None, url: str | None, price: str | None, brand: str | None = "B") -> tuple:
    return (f"{night}-000.json", created_at, None, brand, "C/D", None, price, None, None, None, None, url)


# made-up feed rows: a day spread over three nights, late and early rows, prices that come without a brand first
ROWS = [
    row("20240101", "2024-01-01 08:00:00", "a", "10"), row("20240101", "2024-01-01 09:00:00", "b", "20", None),
    row("20240102", "2024-01-01 10:00:00", "A ", "11"), row("20240102", "2024-01-01 10:00:00", "b", "21"),
    row("20240102", "N/A", "c", "5"), row("20240103", "2024-01-03 07:00:00", "a", "12"),
    row("20240104", "2024-01-01 23:00:00", "late", "1"), row("20240104", "2024-01-03 06:00:00", "b", "22"),
    row("20240104", None, "d", "1"), row("20240105", None, "a", "1"), row("20240106", "2024-01-03 05:00:00", "e", "9"),
    row("20240106", "2024-01-03 05:00:00", "f", None), row("undated", "2024-01-09 05:00:00", "g", "9"),
]


def facts(mart: NightlyMart) -> list:
    return sorted(map(tuple, mart.facts().select("source", "date_id", "url_hash", "price", "brand_hash").collect()))


def night_by_night(feed) -> list:
    """What one job a night appends: the newest day's prices of all rows so far whose keys aren't stored."""
    stored = {}
    for night in ("20240101", "20240102", "20240103", "20240104", "20240105", "20240106"):
        so_far = feed.where(F.substring("feed_file", 1, 8) <= night).where("feed_file NOT LIKE 'undated%'")
        for r in marts.fact_prices(marts.stage_prices(marts.observations(so_far, GRID))).collect():
            stored.setdefault(r.dateid_url_hash, ("grid", r.date_id, r.url_hash, r.price, r.brand_hash))
    return sorted(stored.values())


def test_runs_agree_with_one_job_a_night(spark):
    feed = spark.createDataFrame(ROWS, COLUMNS)
    wanted = night_by_night(feed)
    assert len(wanted) == 5
    whole = NightlyMart(spark, new_workspace(spark, "test-nights"))
    whole.run("grid", feed)
    assert facts(whole) == wanted
    parts = NightlyMart(spark, new_workspace(spark, "test-nights"))
    for first, last in ((None, "2024-01-01"), ("2024-01-01", "2024-01-04"), (None, None)):
        parts.run("grid", feed, first, last)
    assert facts(parts) == wanted
    assert parts.finished_nights().count() == 6 and parts.brands().count() == 1
    reports = spark.read.parquet(parts.path("reports"))
    assert reports.where("last_night = '2024-01-06'").count() == 17
    # a run that stopped before its nights were noted down is started again
    whole.finished_nights = lambda: spark.createDataFrame([], "source string, night date, newest_day date")
    whole.run("grid", feed)
    assert facts(whole) == wanted


def test_runs_over_consecutive_dates_of_the_tables(spark, tiny):
    root = new_workspace(spark, "test-nights")
    for first, last in (("2024-01-01", "2024-01-03"), ("2024-01-04", "2024-01-06")):
        mart = run_nights(spark, tiny, root, ["api"], first, last)
    whole = run_nights(spark, tiny, new_workspace(spark, "test-nights"), ["api"], "2024-01-01", "2024-01-06")
    assert facts(mart) == facts(whole) and facts(whole)
    files = {f for (f,) in read_table(spark, tiny, "api_feed").select("feed_file").distinct().collect()}
    assert mart.finished_nights().count() == len({f[:8] for f in files if f < "20240107"})
    assert os.path.isdir(mart.path("staged/source=api"))
