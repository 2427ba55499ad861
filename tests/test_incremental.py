"""Invariants of the insert-only mart: reruns add nothing, a stopped run
resumes without duplicates, day-by-day loads equal one backfill."""

from pyspark.sql import functions as F

from shelfmart.plans import marts
from shelfmart.plans.incremental import PriceMart, check_stored_mart, seeded_mart
from shelfmart.shops import GRID
from shelfmart.workspace import read_table


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_rerun_appends_nothing(spark, sf001):
    mart = seeded_mart(spark, sf001, "test-rerun")
    feed = read_table(spark, sf001, "grid_feed")
    first = mart.refresh("grid", feed)
    n_new = first["facts"].count()
    assert n_new > 0 and first["brands"].count() >= 0
    facts_after, brands_after, cats_after = rows(mart.facts()), rows(mart.brands()), rows(mart.categories())
    second = mart.refresh("grid", feed)
    assert second["facts"].count() == 0 and second["brands"].count() == 0
    assert rows(mart.facts()) == facts_after
    assert rows(mart.brands()) == brands_after and rows(mart.categories()) == cats_after
    checks = {(r.table_name, r.column_name, r.check_name): r.failures for r in second["checks"].collect()}
    assert len(checks) == 17


def test_stop_after_dimensions_then_resume(spark, sf001):
    feed = read_table(spark, sf001, "grid_feed")
    obs = marts.observations(feed, GRID)
    whole = seeded_mart(spark, sf001, "test-whole")
    whole.refresh("grid", feed)
    stopped = seeded_mart(spark, sf001, "test-stopped")
    stopped.rebuild_calendar()
    stopped.append_brands("grid", obs)          # the run stops here
    stopped.refresh("grid", feed)               # and is started again
    assert rows(stopped.facts()) == rows(whole.facts())
    assert rows(stopped.brands()) == rows(whole.brands())
    assert rows(stopped.categories()) == rows(whole.categories())


def test_first_stored_price_wins(spark, tiny):
    feed = read_table(spark, tiny, "grid_feed")
    fact = marts.fact_prices(marts.stage_prices(marts.observations(feed, GRID)))
    stored = fact.limit(1).withColumn("price", F.lit(1).cast("decimal(18,2)")).withColumn("source", F.lit("grid"))
    empty_b = spark.createDataFrame([], "brand_hash string, brand string, source string")
    empty_c = spark.createDataFrame([], "category_hash string, category string, category_1 string, category_2 string, "
                                        "category_3 string, category_4 string, category_5 string, source string")
    from shelfmart.workspace import new_workspace

    mart = PriceMart.seed(spark, new_workspace(spark, "test-first"), stored, empty_b, empty_c)
    added = mart.append_facts("grid", fact)
    assert added.count() == fact.count() - 1
    prices = {r.dateid_url_hash: r.price for r in mart.facts().collect()}
    assert float(prices[stored.first().dateid_url_hash]) == 1.0


def test_day_by_day_equals_backfill(spark, tiny):
    feed = read_table(spark, tiny, "grid_feed")
    obs = marts.observations(feed, GRID)
    backfill = rows(marts.backfill_prices(obs))
    days = sorted(r[0] for r in obs.select(F.to_date("created_at")).distinct().collect())
    per_day = []
    for d in days:
        day_obs = obs.where(F.to_date("created_at") == F.lit(d))
        per_day += marts.fact_prices(marts.stage_prices(day_obs)).collect()
    assert sorted(map(tuple, per_day)) == backfill


def test_second_grain(spark, tiny):
    feed = read_table(spark, tiny, "grid_feed")
    staged = marts.stage_prices(marts.observations(feed, GRID), grain="second")
    assert staged.where(F.col("date_id") % 86400 != 0).count() > 0
    assert staged.select("dateid_url_hash").distinct().count() == staged.count()


def test_one_calendar_for_the_dimension_and_the_checks(spark, sf001):
    def outside(**span):
        checks = check_stored_mart(spark, sf001, **span).where("column_name = 'date_id' AND check_name = 'relationships'")
        return sum(r.failures for r in checks.collect())

    facts = spark.read.parquet(f"{sf001}/price_fact.parquet").where("date_id % 86400 = 0")
    last = facts.selectExpr("CAST(date_from_unix_date(CAST(max(date_id) div 86400 AS INT)) AS STRING) AS d").first().d
    on_last = facts.where(f"date_id div 86400 = unix_date(DATE'{last}')").count()
    assert on_last > 0  # facts keyed by a second within a day are outside any calendar
    assert outside(calendar_end=last) == outside() + on_last
    counted = marts.calendar(spark, sf001, end=last).agg({"n_facts": "sum"}).first()[0]
    assert counted == facts.count() - on_last
