"""Analytical jobs over the feeds: price histories, indices, sketches,
product identity, brand model, forecasts and feed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart import sql_fragments as q
from shelfmart.functions.dates import parse_timestamp
from shelfmart.functions.keys import url_key
from shelfmart.functions.prices import SHOP_PRICE_RULES, parse_price
from shelfmart.operators import brand_model, history
from shelfmart.operators.dedupe import pick_one
from shelfmart.operators.fuzzy import fuzzy_match_brand as match_names
from shelfmart.operators.graph import connected_components
from shelfmart.operators.product_match import match_products
from shelfmart.operators.validation import validate_grid_rows
from shelfmart.plans.spells import SpellHistory
from shelfmart.plans.staging import stage_to
from shelfmart.shops import FEED_TABLES
from shelfmart.sources.feeds import file_date
from shelfmart.workspace import new_workspace, read_table

FOUR_SHOPS = ("grid", "api", "store", "pharmacy")


def _grid_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.day_prices(history.grid_rows(read_table(spark, tables_dir, "grid_feed")))


def daily_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day a grid product's price differs from its previous observed day."""
    return history.price_changes(_grid_days(spark, tables_dir))


_DAY_PRICE_SQL = f"""WITH r AS (
  SELECT {q.ts('created_at')} AS created_at, lower(trim(item_url)) AS url, {q.cents('price')} AS price,
         brand, category, prev_price, discount FROM grid_feed
), d AS (
  SELECT *, CAST(created_at AS DATE) AS day FROM r
  WHERE created_at IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL
), dp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url, day ORDER BY created_at DESC, price DESC,
    brand ASC NULLS LAST, category ASC NULLS LAST, prev_price ASC NULLS LAST, discount ASC NULLS LAST) AS rn FROM d)
  WHERE rn = 1
)"""

DAILY_PRICE_CHANGES_SQL = _DAY_PRICE_SQL + """, l AS (
  SELECT url, day, price, lag(day) OVER (PARTITION BY url ORDER BY day) AS prev_day,
         lag(price) OVER (PARTITION BY url ORDER BY day) AS prev_price FROM dp)
SELECT url, day, price, prev_day, prev_price, CAST(100 * (price - prev_price) / prev_price AS DOUBLE)
FROM l WHERE prev_day IS NOT NULL AND price <> prev_price"""


def price_history_spells(spark: SparkSession, tables_dir: str, daily_tail: int = 2) -> DataFrame:
    """Spells of constant price per product, kept as a stored history that
    is merged by upsert: the older days as one backfill, then each of the
    newest ``daily_tail`` days on its own and newest first (out of order),
    then the newest day again (a rerun, which changes nothing).  The result
    equals one pass over all days."""
    days = _grid_days(spark, tables_dir).select("url", "day", "price")
    hist = SpellHistory(spark, new_workspace(spark, "spells"))
    newest = [r[0] for r in days.select("day").distinct().orderBy(F.desc("day")).limit(daily_tail).collect()]
    hist.merge(days.where(~F.col("day").isin(newest)) if newest else days)
    for d in newest:
        hist.merge(days.where(F.col("day") == F.lit(d)))
    if newest:
        hist.merge(days.where(F.col("day") == F.lit(newest[0])))
    return hist.spells()


PRICE_HISTORY_SPELLS_SQL = _DAY_PRICE_SQL + """, f AS (
  SELECT url, day, price, CASE WHEN lag(price) OVER (PARTITION BY url ORDER BY day) = price THEN 0 ELSE 1 END AS st FROM dp
), n AS (SELECT *, sum(st) OVER (PARTITION BY url ORDER BY day ROWS UNBOUNDED PRECEDING) AS sp FROM f
), s AS (SELECT url, sp, min(day) AS valid_from, min(price) AS price, count(*) AS days_observed FROM n GROUP BY url, sp)
SELECT url, valid_from, CAST(lead(valid_from) OVER (PARTITION BY url ORDER BY valid_from) - 1 AS DATE) AS valid_to,
  price, lead(valid_from) OVER (PARTITION BY url ORDER BY valid_from) IS NULL AS is_current,
  CAST(days_observed AS INTEGER) FROM s"""


def discount_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimed discount badges against the discount implied by old and new price."""
    return history.discount_check(_grid_days(spark, tables_dir))


DISCOUNT_CONSISTENCY_SQL = _DAY_PRICE_SQL + f""", c AS (
  SELECT url, day, price, {q.cents('prev_price')} AS pp,
         TRY_CAST(nullif(regexp_extract(trim(discount), '^(-?\\d+)%$', 1), '') AS INTEGER) AS claimed FROM dp
), i AS (SELECT *, CAST(round(CAST((pp - price) * 100 AS DOUBLE) / CAST(pp AS DOUBLE) + 1e-9 * sign(pp - price), 0) AS INTEGER) AS implied
  FROM c WHERE pp IS NOT NULL AND claimed IS NOT NULL AND pp <> 0)
SELECT url, day, price, pp, claimed, implied, abs(claimed - implied) <= 1 FROM i"""


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily products, mean, lowest and highest price per top-level category."""
    return history.category_index(_grid_days(spark, tables_dir))


CATEGORY_PRICE_INDEX_SQL = _DAY_PRICE_SQL + """
SELECT day, trim(split_part(category, '/', 1)) AS top, count(*) AS n_products, avg(CAST(price AS DOUBLE)),
  min(price), max(price) FROM dp WHERE category IS NOT NULL GROUP BY 1, 2"""


def product_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day, days seen and longest absence per grid product."""
    feed = read_table(spark, tables_dir, "grid_feed")
    rows = feed.select(F.to_date(parse_timestamp("created_at")).alias("day"), url_key("item_url").alias("url")).where(
        "day IS NOT NULL AND url IS NOT NULL")
    return history.presence(rows)


PRODUCT_PRESENCE_SQL = f"""WITH d AS (SELECT DISTINCT lower(trim(item_url)) AS url, CAST({q.ts('created_at')} AS DATE) AS day
  FROM grid_feed WHERE item_url IS NOT NULL AND {q.ts('created_at')} IS NOT NULL),
g AS (SELECT url, day, day - lag(day) OVER (PARTITION BY url ORDER BY day) - 1 AS gap FROM d)
SELECT url, md5(url), min(day), max(day), CAST(count(*) AS INTEGER), CAST(coalesce(max(gap), 0) AS INTEGER)
FROM g GROUP BY url"""


def stock_out_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of observed days an API product was out of stock."""
    feed = read_table(spark, tables_dir, "api_feed")
    rows = feed.select(parse_timestamp("created_at").alias("created_at"), "source_id", "stock_status").where(
        "created_at IS NOT NULL AND source_id IS NOT NULL").withColumn("day", F.to_date("created_at"))
    days = pick_one(rows, ["source_id", "day"], [("created_at", True, True), ("stock_status", False, True)])
    return history.status_spells(days, "source_id", "stock_status", "outOfStock")


STOCK_OUT_SPELLS_SQL = f"""WITH r AS (SELECT {q.ts('created_at')} AS created_at, source_id, stock_status FROM api_feed),
d AS (SELECT source_id, CAST(created_at AS DATE) AS day, stock_status,
  row_number() OVER (PARTITION BY source_id, CAST(created_at AS DATE) ORDER BY created_at DESC, stock_status ASC NULLS LAST) AS rn
  FROM r WHERE created_at IS NOT NULL AND source_id IS NOT NULL),
s AS (SELECT source_id, day, stock_status = 'outOfStock' AS hit FROM d WHERE rn = 1),
g AS (SELECT *, sum(CASE WHEN hit THEN 0 ELSE 1 END) OVER (PARTITION BY source_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT source_id, min(day), max(day), CAST(count(*) AS INTEGER) FROM g WHERE hit GROUP BY source_id, run"""


def _latest_rows(spark: SparkSession, tables_dir: str, shop: str) -> DataFrame:
    feed = read_table(spark, tables_dir, FEED_TABLES[shop])
    brand = F.col("brand") if shop != "store" else F.split_part(F.trim(F.col("name")), F.lit(" "), F.lit(1))
    rows = feed.select(parse_timestamp("created_at").alias("created_at"), url_key("item_url").alias("url"),
                       parse_price("price", SHOP_PRICE_RULES[shop]).alias("price"), brand.alias("brand"))
    rows = rows.where("created_at IS NOT NULL")
    newest = rows.select(F.max(F.to_date("created_at"))).scalar()
    rows = rows.where((F.to_date("created_at") == newest) & F.col("url").isNotNull() & F.col("price").isNotNull())
    return pick_one(rows, ["url"], [("created_at", True, True), ("price", True, True), ("brand", False, True)])


def cross_shop_brand_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products listed and mean price per brand and shop on each shop's newest day."""
    out = None
    for shop in FOUR_SHOPS:
        part = _latest_rows(spark, tables_dir, shop).select(
            F.lower(F.trim("brand")).alias("brand_key"), F.lit(shop).alias("source"), "price")
        out = part if out is None else out.unionByName(part)
    return out.where("brand_key IS NOT NULL").groupBy("brand_key", "source").agg(
        F.count(F.lit(1)).alias("n_products"), F.avg(F.col("price").cast("double")).alias("avg_price"))


def _cross_shop_sql(shop: str, table: str, brand: str, price: str) -> str:
    return f"""SELECT '{shop}' AS source, brand_key, price FROM (
  SELECT lower(trim({brand})) AS brand_key, price, row_number() OVER (PARTITION BY url ORDER BY created_at DESC,
    price DESC, {brand} ASC NULLS LAST) AS rn FROM (
    SELECT {q.ts('created_at')} AS created_at, lower(trim(item_url)) AS url, {price} AS price, * EXCLUDE (price, created_at)
    FROM {table}) x
  WHERE created_at IS NOT NULL AND url IS NOT NULL AND price IS NOT NULL
    AND CAST(created_at AS DATE) = (SELECT max(CAST({q.ts('created_at')} AS DATE)) FROM {table})) y WHERE rn = 1"""


CROSS_SHOP_BRAND_PRICES_SQL = "SELECT brand_key, source, count(*), avg(CAST(price AS DOUBLE)) FROM (" + " UNION ALL ".join([
    _cross_shop_sql("grid", "grid_feed", "brand", q.cents("price")),
    _cross_shop_sql("api", "api_feed", "brand", q.units("price")),
    _cross_shop_sql("store", "store_feed", "split_part(trim(name), ' ', 1)", q.units("price")),
    _cross_shop_sql("pharmacy", "pharmacy_feed", "brand", q.cents("price")),
]) + ") WHERE brand_key IS NOT NULL GROUP BY 1, 2"


def approx_daily_distinct_products(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct products per shop and day from mergeable HLL sketches
    (exact while a sketch is still in its small list mode)."""
    out = None
    for shop in FOUR_SHOPS:
        feed = read_table(spark, tables_dir, FEED_TABLES[shop])
        part = feed.select(F.lit(shop).alias("source"), F.to_date(parse_timestamp("created_at")).alias("day"),
                           url_key("item_url").alias("url"))
        out = part if out is None else out.unionByName(part)
    out = out.where("day IS NOT NULL AND url IS NOT NULL")
    return out.groupBy("source", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_k)).alias("approx_products"))


APPROX_DAILY_DISTINCT_PRODUCTS_SQL = " UNION ALL ".join(
    f"""SELECT '{s}', CAST({q.ts('created_at')} AS DATE) AS day, count(DISTINCT lower(trim(item_url)))
    FROM {FEED_TABLES[s]} WHERE {q.ts('created_at')} IS NOT NULL AND item_url IS NOT NULL GROUP BY 2"""
    for s in FOUR_SHOPS)


def approx_category_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile price per top-level category on the newest day."""
    rows = _latest_rows_with_category(spark, tables_dir)
    top = F.trim(F.split_part(F.col("category"), F.lit("/"), F.lit(1)))
    qs = F.percentile_approx("price", [0.5, 0.9], accuracy)
    agg = rows.where("category IS NOT NULL").withColumn("top", top).groupBy("top").agg(
        F.count(F.lit(1)).alias("n_products"), qs.alias("q"))
    return agg.select("top", "n_products", F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                      F.col("q")[1].cast("decimal(18,2)").alias("p90"))


def _latest_rows_with_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "grid_feed")
    rows = feed.select(parse_timestamp("created_at").alias("created_at"), url_key("item_url").alias("url"),
                       parse_price("price", "cents").alias("price"), "category").where("created_at IS NOT NULL")
    newest = rows.select(F.max(F.to_date("created_at"))).scalar()
    rows = rows.where((F.to_date("created_at") == newest) & F.col("url").isNotNull() & F.col("price").isNotNull())
    return pick_one(rows, ["url"], [("created_at", True, True), ("price", True, True), ("category", False, True)])


def product_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs sharing a SKU, directly or through a chain, form one product."""
    feed = read_table(spark, tables_dir, "grid_feed")
    links = feed.select(url_key("item_url").alias("url"), F.trim("sku").alias("sku")).where(
        "url IS NOT NULL AND sku IS NOT NULL").distinct()
    urls = feed.select(url_key("item_url").alias("url")).where("url IS NOT NULL").distinct()
    edges = links.select(F.concat(F.lit("u"), "url").alias("a"), F.concat(F.lit("s"), "sku").alias("b"))
    comp = connected_components(edges)
    members = comp.select(
        F.when(F.col("node").startswith("u"), F.expr("substring(node, 2)")).alias("url"),
        F.when(F.col("node").startswith("s"), F.expr("substring(node, 2)")).alias("sku"), "root")
    per = members.groupBy("root").agg(F.min("url").alias("product_key"), F.count("url").alias("n_urls"),
                                      F.count("sku").alias("n_skus"))
    url_root = members.where("url IS NOT NULL").select("url", "root")
    labelled = urls.join(url_root.join(per, "root"), "url", "left")
    lonely = F.col("root").isNull()
    return labelled.select(
        "url", F.when(lonely, F.col("url")).otherwise(F.col("product_key")).alias("product_key"),
        F.when(lonely, F.lit(1)).otherwise(F.col("n_urls")).cast("bigint").alias("n_urls"),
        F.when(lonely, F.lit(0)).otherwise(F.col("n_skus")).cast("bigint").alias("n_skus"))


def brand_training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names with their most frequent trimmed brand (ties to the smaller)."""
    feed = read_table(spark, tables_dir, "grid_feed")
    pairs = feed.select("name", F.trim("brand").alias("brand")).where("name IS NOT NULL AND brand IS NOT NULL")
    counts = pairs.groupBy("name", "brand").agg(F.count(F.lit(1)).alias("n"))
    return pick_one(counts, ["name"], [("n", True, True), ("brand", False, True)]).select("name", "brand")


def held_out(name_col: str = "name") -> F.Column:
    """Names kept out of training to measure the model."""
    return F.substring(F.md5(F.col(name_col)), 1, 1).isin("0", "1", "2")


def brand_imputation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted brand for every name whose brand is missing in all rows."""
    model = brand_model.train(brand_training_examples(spark, tables_dir))
    feed = read_table(spark, tables_dir, "grid_feed")
    missing = feed.where("name IS NOT NULL").groupBy("name").agg(F.count("brand").alias("n")).where(
        "n = 0").select("name")
    return brand_model.predict(model, missing)


def brand_model_holdout_accuracy(spark: SparkSession, tables_dir: str) -> float:
    """Share of held-out names whose predicted brand equals their brand,
    with the model trained without them."""
    examples = brand_training_examples(spark, tables_dir)
    model = brand_model.train(examples.where(~held_out()))
    test = examples.where(held_out())
    pred = brand_model.predict(model, test.select("name"))
    scored = test.join(pred, "name").agg(F.avg((F.col("brand") == F.col("predicted_brand")).cast("double")))
    return scored.first()[0]


def fuzzy_match_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pharmacy product name's closest dictionary brand with a 0-100 score."""
    names = read_table(spark, tables_dir, "pharmacy_feed")
    brands = read_table(spark, tables_dir, "brand_listings")
    return match_names(names, "name", brands, "brand_name")


def sponsored_listing_share(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per month the ``top`` products by listing rows and their row share."""
    feed = read_table(spark, tables_dir, "grid_feed")
    rows = feed.select(F.trunc(F.to_date(parse_timestamp("created_at")), "month").alias("month"),
                       url_key("item_url").alias("url")).where("month IS NOT NULL AND url IS NOT NULL")
    per_url = rows.groupBy("month", "url").agg(F.count(F.lit(1)).alias("rows"))
    month_rows = per_url.groupBy("month").agg(F.sum("rows").alias("month_rows"))
    w = Window.partitionBy("month").orderBy(F.desc("rows"), "url")
    ranked = per_url.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(month_rows, "month").select(
        "month", "rank", "url", "rows", (F.col("rows") / F.col("month_rows")).alias("share"))


SPONSORED_LISTING_SHARE_SQL = f"""WITH r AS (SELECT date_trunc('month', CAST({q.ts('created_at')} AS DATE)) AS month,
  lower(trim(item_url)) AS url FROM grid_feed WHERE {q.ts('created_at')} IS NOT NULL AND item_url IS NOT NULL),
u AS (SELECT month, url, count(*) AS rows FROM r GROUP BY 1, 2),
m AS (SELECT month, sum(rows) AS mr FROM u GROUP BY 1),
k AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY rows DESC, url) AS rank FROM u)
SELECT CAST(k.month AS DATE), CAST(rank AS INTEGER), url, rows, rows / mr FROM k JOIN m USING (month) WHERE rank <= 10"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows exported in a later day's files than their scrape day, per shop."""
    out = None
    for shop in FOUR_SHOPS:
        feed = read_table(spark, tables_dir, FEED_TABLES[shop])
        part = feed.select(F.lit(shop).alias("source"), file_date("feed_file").alias("file_day"),
                           F.to_date(parse_timestamp("created_at")).alias("day"))
        out = part if out is None else out.unionByName(part)
    late = out.where("file_day IS NOT NULL AND day IS NOT NULL AND day < file_day")
    return late.groupBy("source", "file_day", "day").agg(F.count(F.lit(1)).alias("late_rows")).select(
        "source", "file_day", "day", F.datediff("file_day", "day").alias("lag_days"), "late_rows")


LATE_ARRIVALS_SQL = " UNION ALL ".join(
    f"""SELECT '{s}', fd, d, CAST(fd - d AS INTEGER), count(*) FROM (
  SELECT TRY_CAST(try_strptime(left(feed_file, 8), '%Y%m%d') AS DATE) AS fd, CAST({q.ts('created_at')} AS DATE) AS d
  FROM {FEED_TABLES[s]}) WHERE fd IS NOT NULL AND d IS NOT NULL AND d < fd GROUP BY fd, d"""
    for s in FOUR_SHOPS)


def validate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the grid rows that can become facts and quarantine the others,
    with reasons; the quarantine is written to a table and read back."""
    home = new_workspace(spark, "validated")
    return stage_valid_rows(read_table(spark, tables_dir, "grid_feed"), f"{home}/staged", f"{home}/quarantine")


def stage_valid_rows(feed: DataFrame, staged: str, quarantine: str) -> DataFrame:
    """Stage the passing grid rows into ``staged``; write the others to
    ``quarantine`` with the rules they break and return them."""
    good, bad = validate_grid_rows(feed)
    stage_to(good, "grid", staged)
    bad.select("feed_file", "created_at", "item_url", "price", "reasons").write.parquet(quarantine)
    return feed.sparkSession.read.parquet(quarantine)


VALIDATE_FEED_ROWS_SQL = f"""SELECT feed_file, created_at, item_url, price, list_filter([
  CASE WHEN {q.ts('created_at')} IS NULL THEN 'bad_created_at' END,
  CASE WHEN item_url IS NULL OR trim(item_url) = '' THEN 'null_url' END,
  CASE WHEN {q.cents('price')} IS NULL THEN 'bad_price' END], lambda x: x IS NOT NULL) AS reasons
FROM grid_feed WHERE {q.ts('created_at')} IS NULL OR item_url IS NULL OR trim(item_url) = '' OR {q.cents('price')} IS NULL"""


def price_forecast_next_day(spark: SparkSession, tables_dir: str, alpha: float = 0.5) -> DataFrame:
    """Next-day price per grid product from its day-price history.

    ``forecast_price`` is the last observed day price (prices are sticky, so
    persistence is the baseline to beat); ``ewma_price`` is an exponentially
    weighted mean (weight ``alpha`` on the newest day); ``backtest_mae`` is
    the mean absolute error persistence would have made on the product's
    own history (null with one observed day).
    """
    days = _grid_days(spark, tables_dir).select("url", "day", F.col("price").cast("double").alias("p"))
    w = Window.partitionBy("url").orderBy("day")
    ranked = days.select("url", "day", "p", F.row_number().over(w).alias("i"),
                         F.abs(F.col("p") - F.lag("p").over(w)).alias("err"))
    n = F.count(F.lit(1)).over(Window.partitionBy("url"))
    weighted = ranked.withColumn("wt", F.pow(F.lit(1.0 - alpha), n - F.col("i")))
    agg = weighted.groupBy("url").agg(
        F.max("day").alias("last_day"), F.max_by("p", "day").alias("last_price"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        (F.sum(F.col("wt") * F.col("p")) / F.sum("wt")).alias("ewma_price"),
        F.avg("err").alias("backtest_mae"))
    return agg.select("url", "last_day", F.col("last_price").cast("decimal(18,2)").alias("last_price"),
                      F.date_add("last_day", 1).alias("forecast_day"),
                      F.col("last_price").cast("decimal(18,2)").alias("forecast_price"),
                      F.round("ewma_price", 2).alias("ewma_price"), "n_days", "backtest_mae")


def cross_shop_product_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every listing of the four shops a ``match_key``: listings whose
    names mean the same product share it.  ``n_shops`` says how many shops
    list the product.  Listings without a name stay alone."""
    out = None
    for shop in FOUR_SHOPS:
        feed = read_table(spark, tables_dir, FEED_TABLES[shop])
        part = feed.select(F.lit(shop).alias("source"), url_key("item_url").alias("url"), "name").where("url IS NOT NULL")
        out = part if out is None else out.unionByName(part)
    listings = pick_one(out, ["source", "url"], [("name", False, True)])
    keyed = match_products(listings.withColumn("id", F.concat("source", F.lit(" "), "url")), "id")
    shops = keyed.groupBy("product_key").agg(F.countDistinct("source").alias("n_shops"))
    return keyed.join(shops, "product_key").select("source", "url", "name", F.md5("product_key").alias("match_key"), "n_shops")
