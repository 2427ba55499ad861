"""Edge cases of the column functions on small rows built here, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.functions.dates import day_epoch, parse_timestamp, resolve_date_phrase, second_epoch
from shelfmart.functions.keys import fact_key, hash_of_columns, member_hash, url_key
from shelfmart.functions.prices import parse_price


def one_col(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))


def test_parse_price_rules(spark):
    texts = ["KSh 1,299", "KES1,299.509", "KSh 100 - KSh 200", "Ksh. 450", "free", "", None, "937.95",
             "00", "12,34", "KSh 1,437 - KSh 1,724"]
    df = one_col(spark, texts).select("v", parse_price("v", "cents").alias("c"), parse_price("v", "units").alias("u"),
                                       parse_price("v", "strip").alias("s"))
    got = {r.v: (r.c, r.u, r.s) for r in df.collect()}
    assert got["KSh 1,299"][:2] == (Decimal("1299.00"), Decimal("1299.00"))
    assert got["KES1,299.509"][:2] == (Decimal("1299.50"), Decimal("1299.00"))
    assert got["KSh 100 - KSh 200"] == (Decimal("100.00"), Decimal("100.00"), Decimal("100200.00"))
    assert got["Ksh. 450"] == (Decimal("450.00"), Decimal("450.00"), Decimal("0.45"))
    assert got["free"] == (None, None, None)
    assert got[""] == (None, None, None)
    assert got[None] == (None, None, None)
    assert got["937.95"][0] == Decimal("937.95")
    assert got["00"][1] == Decimal("0.00")
    assert got["12,34"][0] == Decimal("12.00")
    assert got["KSh 1,437 - KSh 1,724"][0] == Decimal("1437.00")


def test_keys(spark):
    df = spark.createDataFrame([(" HTTP://A/x ", " Acme ", None)], "url string, brand string, cat string")
    r = df.select(url_key("url").alias("u"), member_hash("brand").alias("b"), member_hash("cat").alias("c"),
                  fact_key(F.lit(1704067200), url_key("url")).alias("k"),
                  hash_of_columns(["brand", "cat"]).alias("h")).first()
    import hashlib

    def md5(s):
        return hashlib.md5(s.encode()).hexdigest()

    assert r.u == "http://a/x"
    assert r.b == md5("Acme") and r.c is None
    assert r.k == md5("1704067200-http://a/x")
    assert r.h == md5(" Acme ")


def test_dates(spark):
    df = spark.createDataFrame(
        [(" 2024-03-05 07:08:09 ", "1_month_ago", dt.date(2024, 3, 31)),
         ("2024-3-5 7:8:9", "x_days_ago", dt.date(2024, 3, 31)),
         ("N/A", "2_weeks_ago", dt.date(2024, 3, 31)),
         (None, " Today ", dt.date(2024, 3, 31)),
         ("2024-02-29 23:59:59", "1_year_ago", dt.date(2024, 2, 29)),
         (None, "99999999_years_ago", dt.date(2024, 2, 29))],
        "t string, p string, a date")
    rows = df.select(parse_timestamp("t").alias("ts"), resolve_date_phrase("p", "a").alias("d"),
                     day_epoch(F.to_date(parse_timestamp("t"))).alias("de"),
                     second_epoch(parse_timestamp("t")).alias("se")).collect()
    assert rows[0].ts == dt.datetime(2024, 3, 5, 7, 8, 9)
    assert rows[0].d == dt.date(2024, 2, 29)
    assert rows[0].de == 1709596800 and rows[0].se == 1709596800 + 7 * 3600 + 8 * 60 + 9
    assert rows[1].d is None
    assert rows[2].ts is None and rows[2].d == dt.date(2024, 3, 17)
    assert rows[3].ts is None and rows[3].d is None
    assert rows[4].d == dt.date(2023, 2, 28)
    assert rows[5].d is None
