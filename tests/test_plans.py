"""Physical plans: the mart and history jobs stay in the JVM, read only the
columns they need, and reduce per key before shuffling."""

import pytest

from shelfmart.operators.filters import filter_latest_day
from shelfmart.plans import analytics, columns, marts

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [marts.fact_grid_prices, marts.backfill_fact_history, columns.latest_per_key,
                                 analytics.daily_price_changes, analytics.category_price_index,
                                 analytics.sponsored_listing_share])
def test_no_python_stage(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    assert not any(p in plan for p in PYTHON_STAGES)


def test_fact_reads_five_columns_and_reduces_map_side(spark, tiny):
    df = marts.fact_grid_prices(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<created_at:string,brand:string,category:string,price:string,item_url:string>" in plan
    assert "partial_min_by" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, tiny):
    plan = plan_of(analytics.sponsored_listing_share(spark, tiny))
    assert "WindowGroupLimit" in plan


def test_newest_day_by_shop_leaves_rows_in_place(spark, tmp_path):
    spark.range(20000).selectExpr("IF(id % 9 = 0, 'api', 'grid') AS source", "timestamp_seconds(id * 60) AS created_at", "uuid() AS name").write.parquet(f"{tmp_path}/rows")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")  # far less than the rows, so a stand-in for a large table
    try:
        rows = filter_latest_day(spark.read.parquet(f"{tmp_path}/rows"), by="source")
        assert "hashpartitioning(source" not in plan_of(rows)
        assert {r.source: r["count"] for r in rows.groupBy("source").count().collect()} == {"api": 143, "grid": 1137}
    finally:
        spark.conf.set(limit, before)
