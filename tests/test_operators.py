"""Operators on small rows built here: the edge cases each must handle."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfmart.operators import columns as C
from shelfmart.operators.dedupe import dedupe_by_max_date, pick_one
from shelfmart.plans import marts
from shelfmart.shops import GRID


def test_map_and_affix(spark):
    df = spark.createDataFrame([("u", None)], "item_url string, name string")
    out = C.map_columns(df, {"url": "item_url", "title": "name", "colour": "colour"})
    assert out.columns == ["url", "title", "colour"]
    assert out.first().asDict() == {"url": "u", "title": None, "colour": ""}
    assert C.affix_columns(df, "_raw", ["name", "absent"]).columns == ["item_url", "name_raw"]
    assert C.affix_columns(df, "_raw", ["name"], "prefix").columns == ["item_url", "_rawname"]


def test_snake_case(spark):
    assert C.snake_case("createdAt") == "created_at"
    assert C.snake_case("itemURL") == "item_u_r_l"
    assert C.snake_case("productOrigin", ("Origin", "Source")) == "product_source"
    with pytest.raises(ValueError):
        C.snake_case("a", ("x", "y", "z"))
    df = spark.createDataFrame([(1, 2)], "aB int, a_b int")
    with pytest.raises(ValueError):
        C.snake_case_columns(df)


def test_trim_only_spaces(spark):
    df = spark.createDataFrame([("  a b  ", "\ta\t ", None)], "x string, y string, z string")
    r = C.trim_columns(df, ["x", "y", "z", "absent"]).first()
    assert (r.x, r.y, r.z) == ("a b", "\ta\t", None)


def test_cast_columns(spark):
    df = spark.createDataFrame([(" 12 ", "12.5", " 4.40 ", "20240105", "2024-01-05 01:02:03")],
                               "a string, b string, c string, d string, t string")
    r = C.cast_columns(df, {"int_fields": ["a", "b"], "double": ["c"], "date": ["d", "missing"],
                            "timestamp": ["t"], "unknown": ["a"]}).first()
    assert (r.a, r.b, r.c, r.d, r.t) == (12, None, 4.4, dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 1, 2, 3))


def test_impute_from_columns_skips_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), 2.0), (None, float("nan"), None)],
                               "t double, a double, b double")
    got = [r.t for r in C.impute_from_columns(df, {"t": ["a", "missing", "b"]}).collect()]
    assert got[0] == 2.0 and got[1] is None
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)


def test_impute_timestamp_default(spark):
    df = spark.createDataFrame([(None,), ("junk",), ("",), ("2024-01-01 00:00:01",)], "t string")
    got = [r.t for r in C.impute_timestamp(df, "t").collect()]
    assert got[:3] == [dt.datetime(2001, 1, 1, 1, 1, 1)] * 3 and got[3] == dt.datetime(2024, 1, 1, 0, 0, 1)


def test_expand_epoch_past_2038(spark):
    df = spark.createDataFrame([(4102444800 + 3661,), (None,)], "e bigint")
    rows = C.expand_epoch(df, "e").collect()
    assert rows[0].e == "2100-01-01 01:01:01" and rows[0].e_date == dt.date(2100, 1, 1)
    assert rows[1].e is None and rows[1].e_date is None


def test_explode_arrays_and_unstack(spark):
    df = spark.createDataFrame([([1, 2], ["a", "b", "c"]), ([], ["x"])], "p array<int>, q array<string>")
    assert C.explode_arrays(df).count() == 6
    assert C.explode_arrays(df, outer=True).count() == 7
    s = spark.createDataFrame([((1,), (2,))], "x struct<v:int>, y struct<v:int>").select(
        F.struct("x", "y").alias("s"))
    out = C.unstack_struct(s, "s")
    assert out.columns == ["v"] and sorted(r.v for r in out.collect()) == [1, 2]
    scal = spark.createDataFrame([(True, 12)], "a boolean, m int").select(F.struct("a", "m").alias("avail"))
    assert sorted(r.avail for r in C.unstack_struct(scal, "avail").collect()) == ["12", "true"]
    mixed = spark.createDataFrame([((1,), ("x",))], "x struct<v:int>, y struct<w:string>").select(
        F.struct("x", "y").alias("s"))
    assert C.unstack_struct(mixed, "s").columns == ["s"]


def test_nested_to_json_round_trip(spark):
    df = spark.createDataFrame([(1, [("a", None)], None), (2, [], (3,))],
                               "id int, arr array<struct<k:string,v:int>>, st struct<n:int>")
    out = {r.id: (r.arr, r.st) for r in C.nested_to_json(df).collect()}
    assert out[1] == ('[{"k":"a"}]', None)
    assert out[2] == ("[]", '{"n":3}')


def test_split_chunks(spark):
    df = spark.range(250).select(F.col("id").cast("string").alias("k"))
    out = C.split_chunks(df, row_count=100, key="k")
    ids = {r.chunk_id for r in out.collect()}
    assert ids <= {0, 1} and out.count() == 250
    again = C.split_chunks(df, row_count=100, key="k")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    nulls = spark.createDataFrame([(None,)], "k string")
    assert C.split_chunks(nulls, row_count=1, key="k").first().chunk_id == 0


def test_date_parts_requires_column(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),)], "d date")
    r = C.date_parts(df, "d").first()
    assert (r.year, r.month, r.day) == ("2024", "03", "05")
    with pytest.raises(ValueError):
        C.date_parts(df, None)


def test_dedupe_by_max_date_keeps_ties(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([
        ("a", "x", t1, "1"), ("a", "y", t2, "2"),
        ("b", None, t2, "3"), ("b", None, t2, "4"), ("b", None, t2, "4"), ("b", None, t1, "5"),
        ("c", "", None, "6"),
    ], "g string, h string, d timestamp, v string")
    got = sorted((r.g, r.h, r.v) for r in dedupe_by_max_date(df, ["g", "h"], "d").collect())
    assert got == [("a", "x", "1"), ("a", "y", "2"), ("b", None, "3"), ("b", None, "4")]


def test_pick_one_orders_and_is_partition_independent(spark):
    rows = [("u", dt.datetime(2024, 1, 1, 9), 5.0, "b"), ("u", dt.datetime(2024, 1, 1, 17), 1.0, None),
            ("u", dt.datetime(2024, 1, 1, 17), 1.0, "a"), ("v", dt.datetime(2024, 1, 1, 9), None, "z"),
            ("v", dt.datetime(2024, 1, 1, 9), 2.0, "z")]
    df = spark.createDataFrame(rows, "k string, t timestamp, p double, b string")
    order = [("t", True, True), ("p", True, True), ("b", False, True)]
    one = sorted(map(tuple, pick_one(df, ["k"], order).collect()))
    many = sorted(map(tuple, pick_one(df.repartition(5), ["k"], order).collect()))
    assert one == many
    assert one == [("u", dt.datetime(2024, 1, 1, 17), 1.0, "a"), ("v", dt.datetime(2024, 1, 1, 9), 2.0, "z")]


def test_latest_reading_of_a_day_wins(spark):
    feed = spark.createDataFrame([
        ("2024-01-02 09:00:00", "https://g.example/p", "100", "Acme", "Food/Rice"),
        ("2024-01-02 17:00:00", " HTTPS://g.example/p ", "90", "Acme", "Food/Rice"),
        ("2024-01-01 10:00:00", "https://g.example/q", "50", "Acme", "Food/Rice"),
        ("2024-01-02 08:00:00", "https://g.example/r", "50", None, "Food/Rice"),
    ], "created_at string, item_url string, price string, brand string, category string")
    facts = marts.fact_prices(marts.stage_prices(marts.observations(feed, GRID))).collect()
    assert len(facts) == 1 and float(facts[0].price) == 90.0


def test_calendar(spark):
    cal = marts.dim_dates(marts.date_spine(spark))
    assert cal.count() == 1796
    r = cal.where("date_value = DATE'2021-01-03'").first()
    assert (r.date_id, r.year_no, r.qtr_name, r.month_name, r.month_year, r.week_no, r.day_of_year,
            r.dow_no, r.day_name, r.is_weekend) == (1609632000, 2021, "QTR1", "Jan", "Jan 2021", 53, 3, 1, "SUN", 1)
    assert cal.where("date_value = DATE'2024-02-01'").first().day_of_year == 32
