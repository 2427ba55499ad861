"""Price histories per product: day prices, changes, spells, presence.

All of these start from one row per (product, day) produced by an
aggregation with map-side reduction, so a product listed many times a day
(a sponsored listing) is reduced before any shuffle; the per-product
windows afterwards see at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.dates import parse_timestamp
from shelfmart.functions.keys import url_key
from shelfmart.functions.prices import parse_price
from shelfmart.operators.dedupe import pick_one

# The row that sets a product's day price: newest first, then the higher
# price; the remaining columns only break exact ties deterministically.
DAY_PRICE_ORDER = [("created_at", True, True), ("price", True, True), ("brand", False, True),
                   ("category", False, True), ("prev_price", False, True), ("discount", False, True)]


def grid_rows(feed: DataFrame, keep: tuple[str, ...] = ("brand", "category", "prev_price", "discount")) -> DataFrame:
    """Parsed grid rows: created_at, day, url (normalised) and price; rows
    whose created_at, URL or price is missing are dropped."""
    rows = feed.select(
        parse_timestamp("created_at").alias("created_at"),
        url_key("item_url").alias("url"),
        parse_price("price", "cents").alias("price"),
        *[F.col(c) for c in keep],
    ).where("created_at IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL")
    return rows.withColumn("day", F.to_date("created_at"))


def day_prices(rows: DataFrame) -> DataFrame:
    """One row per (url, day): the row that sets the day price."""
    order = [o for o in DAY_PRICE_ORDER if o[0] in rows.columns]
    return pick_one(rows, ["url", "day"], order)


def price_changes(days: DataFrame) -> DataFrame:
    """Days whose price differs from the product's previous observed day."""
    w = Window.partitionBy("url").orderBy("day")
    prev = days.select("url", "day", "price", F.lag("day").over(w).alias("prev_day"),
                       F.lag("price").over(w).alias("prev_price"))
    changed = prev.where(F.col("prev_day").isNotNull() & (F.col("price") != F.col("prev_price")))
    pct = F.try_divide((F.col("price") - F.col("prev_price")) * 100, F.col("prev_price")).cast("double")
    return changed.select("url", "day", "price", "prev_day", "prev_price", pct.alias("change_pct"))


def price_spells(days: DataFrame, with_last_day: bool = False) -> DataFrame:
    """Spells of constant day price per product (gaps between observed days
    do not break a spell); ``with_last_day`` adds each spell's last observed
    day."""
    w = Window.partitionBy("url").orderBy("day")
    flagged = days.select("url", "day", "price",
                          F.when(F.lag("price").over(w) == F.col("price"), 0).otherwise(1).alias("starts"))
    numbered = flagged.withColumn("spell", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spells = numbered.groupBy("url", "spell").agg(
        F.min("day").alias("valid_from"), F.first("price").alias("price"),
        F.count(F.lit(1)).cast("int").alias("days_observed"), F.max("day").alias("last_day"))
    ws = Window.partitionBy("url").orderBy("valid_from")
    nxt = F.lead("valid_from").over(ws)
    return spells.select(
        "url", "valid_from", F.date_sub(nxt, 1).alias("valid_to"), "price",
        nxt.isNull().alias("is_current"), "days_observed", *(["last_day"] if with_last_day else []))


def presence(rows: DataFrame) -> DataFrame:
    """First and last day, days seen and longest gap per product."""
    days = rows.select("url", "day").distinct()
    w = Window.partitionBy("url").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)) - 1)
    return gaps.groupBy("url").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_seen"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
    ).select("url", F.md5("url").alias("url_hash"), "first_day", "last_day", "days_seen", "longest_gap")


def status_spells(days: DataFrame, key: str, status: str, value: str) -> DataFrame:
    """Maximal runs of consecutive observed days whose ``status`` is
    ``value``: ``(key, start_day, end_day, days_observed)``."""
    w = Window.partitionBy(key).orderBy("day")
    hit = (F.col(status) == value)
    flagged = days.select(key, "day", hit.alias("hit"),
                          F.sum(F.when(~hit, 1).otherwise(0)).over(
                              w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    return flagged.where("hit").groupBy(key, "run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days_observed")).drop("run")


def discount_check(days: DataFrame) -> DataFrame:
    """Claimed discount badge against the one implied by old and new price."""
    prev = parse_price("prev_price", "cents")
    claimed_text = F.regexp_extract(F.trim(F.col("discount")), r"^(-?\d+)%$", 1)
    rows = days.select("url", "day", "price", prev.alias("prev_price"),
                       F.when(claimed_text != "", claimed_text).try_cast("int").alias("claimed"))
    rows = rows.where("prev_price IS NOT NULL AND claimed IS NOT NULL")
    implied = F.round(F.try_divide((F.col("prev_price") - F.col("price")) * 100, F.col("prev_price")), 0)
    rows = rows.withColumn("implied", implied.try_cast("int"))
    return rows.select("url", "day", "price", "prev_price", "claimed", "implied",
                       (F.abs(F.col("claimed") - F.col("implied")) <= 1).alias("consistent"))


def category_index(days: DataFrame) -> DataFrame:
    """Per day and top-level category: products, mean, lowest, highest price."""
    top = F.trim(F.split_part(F.col("category"), F.lit("/"), F.lit(1)))
    return days.where("category IS NOT NULL").withColumn("top", top).groupBy("day", "top").agg(
        F.count(F.lit(1)).alias("n_products"), F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
