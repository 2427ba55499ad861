"""Jobs over the feeds that exercise the column-level operators.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL
constants beside them state the same result in DuckDB SQL over the input
tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart import sql_fragments as q
from shelfmart.functions.dates import parse_timestamp, resolve_date_phrase, second_epoch, day_epoch
from shelfmart.functions.keys import fact_key, member_hash, url_key
from shelfmart.functions.prices import SHOP_PRICE_RULES, parse_price
from shelfmart.functions.urls import absolute_url, category_from_url as url_category, clean_url as normalise_url
from shelfmart.operators import columns as C
from shelfmart.operators.dedupe import dedupe_by_max_date as keep_newest_ties, pick_one
from shelfmart.operators.filters import filter_latest_day as latest_day_rows, filter_required as required_rows
from shelfmart.shops import FEED_TABLES, PHARMACY
from shelfmart.workspace import read_table, table_path

FOUR_SHOPS = ("grid", "api", "store", "pharmacy")


def _feeds(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    out = None
    for shop in FOUR_SHOPS:
        df = read_table(spark, tables_dir, FEED_TABLES[shop]).select(F.lit(shop).alias("source"), *cols)
        out = df if out is None else out.unionByName(df)
    return out


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows projected and renamed by a mapping (absent sources give '')."""
    mapping = {"url": "item_url", "title": "name", "cost": "price", "colour": "colour"}
    return C.map_columns(read_table(spark, tables_dir, "grid_feed"), mapping)


MAP_COLUMNS_SQL = "SELECT item_url AS url, name AS title, price AS cost, '' AS colour FROM grid_feed"


def affix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows with the raw price columns renamed ``*_raw``."""
    return C.affix_columns(read_table(spark, tables_dir, "grid_feed"), "_raw", ["price", "prev_price"])


AFFIX_COLUMNS_SQL = """SELECT feed_file, created_at, sku, brand, category, name, price AS price_raw, rating,
voters, prev_price AS prev_price_raw, discount, item_url FROM grid_feed"""


def snake_case_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API page products flattened to columns, renamed to snake case."""
    pages = read_table(spark, tables_dir, "api_pages")
    flat = pages.select("page_id", F.explode("products").alias("p")).select(
        "page_id", "p.id", "p.ean", "p.name", "p.size", "p.type", "p.supplier", "p.productOrigin",
        "p.productCategoriesHearchi")
    return C.snake_case_columns(flat)


SNAKE_CASE_COLUMNS_SQL = """SELECT page_id, p.id AS id, p.ean AS ean, p.name AS name, p.size AS size,
p.type AS type, p.supplier AS supplier, p.productOrigin AS product_origin,
p.productCategoriesHearchi AS product_categories_hearchi
FROM (SELECT page_id, unnest(products) AS p FROM api_pages)"""


def trim_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows with the text columns of staging trimmed of outer spaces."""
    return C.trim_columns(read_table(spark, tables_dir, "grid_feed"),
                          ["brand", "category", "item_url", "name", "sku"])


TRIM_COLUMNS_SQL = """SELECT feed_file, created_at, trim(sku, ' '), trim(brand, ' '), trim(category, ' '),
trim(name, ' '), price, rating, voters, prev_price, discount, trim(item_url, ' ') FROM grid_feed"""


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storefront rows with counts, ratings and times cast by group."""
    groups = {"int": ["votes", "sku"], "double": ["rating"], "timestamp": ["created_at"],
              "date": ["feed_day"], "bogus": ["name"]}
    return C.cast_columns(read_table(spark, tables_dir, "store_feed"), groups)


CAST_COLUMNS_SQL = f"""SELECT feed_file,
CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
     THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
CASE WHEN regexp_full_match(trim(votes), '[+-]?[0-9]+') THEN TRY_CAST(trim(votes) AS INTEGER) END AS votes,
category, stock_status, {q.ts('created_at')} AS created_at, name,
CASE WHEN regexp_full_match(trim(sku), '[+-]?[0-9]+') THEN TRY_CAST(trim(sku) AS INTEGER) END AS sku,
price, item_url FROM store_feed"""


def expand_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with the epoch day key shown as UTC date-time text and a date."""
    return C.expand_epoch(read_table(spark, tables_dir, "price_fact"), "date_id")


EXPAND_EPOCH_SQL = """SELECT dateid_url_hash, strftime(make_timestamp(date_id * 1000000), '%Y-%m-%d %H:%M:%S'),
CAST(make_timestamp(date_id * 1000000) AS DATE), url_hash, price, brand_hash, category_hash, source
FROM price_fact"""


def impute_from_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API rows with a product code filled from barcode, then shop id."""
    feed = read_table(spark, tables_dir, "api_feed")
    out = C.impute_from_columns(feed, {"product_code": ["sku", "source_id", "missing_col"]})
    return out.select("feed_file", "source_id", "sku", "product_code")


IMPUTE_FROM_COLUMNS_SQL = "SELECT feed_file, source_id, sku, coalesce(sku, source_id) FROM api_feed"


def impute_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows with scrape times parsed; bad or missing ones get the fixed default."""
    feed = read_table(spark, tables_dir, "grid_feed").select("feed_file", "created_at", "item_url", "price")
    return C.impute_timestamp(feed, "created_at")


IMPUTE_TIMESTAMP_SQL = f"""SELECT feed_file, coalesce({q.ts('created_at')}, TIMESTAMP '2001-01-01 01:01:01'),
item_url, price FROM grid_feed"""


def add_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows with the run's timestamp and each row's source file path."""
    return C.add_lineage(spark.read.parquet(table_path(tables_dir, "grid_feed")))


def tag_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows tagged with the shop name."""
    return C.tag_source(read_table(spark, tables_dir, "grid_feed"), "grid")


TAG_SOURCE_SQL = "SELECT *, 'grid' AS source_website, 'grid' AS source FROM grid_feed"


def resolve_date_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill requests' start and end phrases resolved to dates."""
    req = read_table(spark, tables_dir, "backfill_requests")
    kinds = req.select("request_id", "as_of", F.explode(F.array(
        F.struct(F.lit("start").alias("kind"), F.col("start_phrase").alias("phrase")),
        F.struct(F.lit("end").alias("kind"), F.col("end_phrase").alias("phrase")))).alias("k"))
    return kinds.select("request_id", "k.kind", "k.phrase",
                        resolve_date_phrase("k.phrase", "as_of").alias("resolved"))


_PHRASE_SQL = """CASE WHEN {p} = 'today' THEN as_of
 WHEN {p} = 'yesterday' THEN CAST(as_of - INTERVAL 1 DAY AS DATE)
 WHEN regexp_full_match({p}, '[0-9]+_(day|days|week|weeks|month|months|year|years)_ago') THEN
   CASE regexp_extract({p}, '_([a-z]+)_ago', 1)
     WHEN 'day' THEN CAST(as_of - to_days(CAST(split_part({p}, '_', 1) AS INTEGER)) AS DATE)
     WHEN 'days' THEN CAST(as_of - to_days(CAST(split_part({p}, '_', 1) AS INTEGER)) AS DATE)
     WHEN 'week' THEN CAST(as_of - to_days(7 * CAST(split_part({p}, '_', 1) AS INTEGER)) AS DATE)
     WHEN 'weeks' THEN CAST(as_of - to_days(7 * CAST(split_part({p}, '_', 1) AS INTEGER)) AS DATE)
     WHEN 'month' THEN CAST(as_of - to_months(CAST(split_part({p}, '_', 1) AS INTEGER)) AS DATE)
     WHEN 'months' THEN CAST(as_of - to_months(CAST(split_part({p}, '_', 1) AS INTEGER)) AS DATE)
     ELSE CAST(as_of - to_years(CAST(split_part({p}, '_', 1) AS INTEGER)) AS DATE) END
 END"""

RESOLVE_DATE_PHRASE_SQL = f"""SELECT request_id, 'start' AS kind, start_phrase AS phrase,
{_PHRASE_SQL.format(p='start_phrase')} AS resolved FROM backfill_requests
UNION ALL SELECT request_id, 'end', end_phrase, {_PHRASE_SQL.format(p='end_phrase')} FROM backfill_requests"""


def expand_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day of each backfill request's resolved range, ends included."""
    req = read_table(spark, tables_dir, "backfill_requests")
    start = resolve_date_phrase("start_phrase", "as_of")
    end = resolve_date_phrase("end_phrase", "as_of")
    days = req.select("request_id", F.explode(F.when(start <= end, F.sequence(start, end))).alias("day"))
    return days.select("request_id", "day", F.date_format("day", "yyyy-MM-dd").alias("day_text"))


EXPAND_DATE_RANGE_SQL = f"""WITH r AS (SELECT request_id, {_PHRASE_SQL.format(p='start_phrase')} AS s,
{_PHRASE_SQL.format(p='end_phrase')} AS e FROM backfill_requests)
SELECT request_id, CAST(d AS DATE) AS day, strftime(d, '%Y-%m-%d') AS day_text
FROM r, LATERAL (SELECT unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
WHERE s <= e"""


def surrogate_key(spark: SparkSession, tables_dir: str, grain: str = "day") -> DataFrame:
    """Distinct fact keys of the grid feed at day (or second) grain."""
    feed = read_table(spark, tables_dir, "grid_feed")
    ts = parse_timestamp("created_at")
    date_id = day_epoch(F.to_date(ts)) if grain == "day" else second_epoch(ts)
    keyed = feed.where(ts.isNotNull()).select(
        date_id.alias("date_id"), F.coalesce(url_key("item_url"), F.lit("")).alias("url"))
    return keyed.distinct().select("date_id", "url", fact_key("date_id", "url").alias("dateid_url_hash"))


SURROGATE_KEY_SQL = f"""SELECT DISTINCT CAST(epoch(CAST({q.ts('created_at')} AS DATE)) AS BIGINT) AS date_id,
coalesce(lower(trim(item_url)), '') AS url,
md5(CAST(CAST(epoch(CAST({q.ts('created_at')} AS DATE)) AS BIGINT) AS VARCHAR) || '-' ||
    coalesce(lower(trim(item_url)), '')) AS dateid_url_hash
FROM grid_feed WHERE {q.ts('created_at')} IS NOT NULL"""


def hash_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows with an MD5 over SKU, URL and scrape time."""
    feed = read_table(spark, tables_dir, "grid_feed").select("feed_file", "sku", "item_url", "created_at")
    return C.hash_columns(feed, {"row_hash": ["sku", "item_url", "created_at"]})


HASH_COLUMNS_SQL = """SELECT feed_file, sku, item_url, created_at,
md5(coalesce(sku, '') || coalesce(item_url, '') || coalesce(created_at, '')) FROM grid_feed"""


def natural_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct URL, brand and category triples with their mart keys."""
    feed = read_table(spark, tables_dir, "grid_feed").select("item_url", "brand", "category").distinct()
    return feed.select("item_url", "brand", "category", F.md5(url_key("item_url")).alias("url_hash"),
                       member_hash("brand").alias("brand_hash"), member_hash("category").alias("category_hash"))


NATURAL_KEYS_SQL = """SELECT item_url, brand, category, md5(lower(trim(item_url))), md5(trim(brand)),
md5(trim(category)) FROM (SELECT DISTINCT item_url, brand, category FROM grid_feed)"""


def split_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct API category paths split into five levels."""
    paths = read_table(spark, tables_dir, "api_feed").select("category_hierarchy").distinct()
    return C.split_hierarchy(paths, "category_hierarchy")


SPLIT_HIERARCHY_SQL = """SELECT category_hierarchy,
split_part(category_hierarchy, '/', 1), split_part(category_hierarchy, '/', 2),
split_part(category_hierarchy, '/', 3), split_part(category_hierarchy, '/', 4),
split_part(category_hierarchy, '/', 5) FROM (SELECT DISTINCT category_hierarchy FROM api_feed)"""


def parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct price text of the four shops with its parsed amount."""
    texts = _feeds(spark, tables_dir, ["price"]).where("price IS NOT NULL").distinct()
    rule = F.col("source")
    parsed = F.when(rule.isin([s for s, r in SHOP_PRICE_RULES.items() if r == "units"]),
                    parse_price("price", "units")).otherwise(parse_price("price", "cents"))
    return texts.select("source", F.col("price").alias("price_text"), parsed.alias("price"))


PARSE_PRICE_SQL = f"""SELECT DISTINCT source, price AS price_text,
CASE WHEN source IN ('api', 'store') THEN {q.units('price')} ELSE {q.cents('price')} END AS price
FROM (SELECT 'grid' AS source, price FROM grid_feed UNION ALL SELECT 'api', price FROM api_feed
      UNION ALL SELECT 'store', price FROM store_feed UNION ALL SELECT 'pharmacy', price FROM pharmacy_feed)
WHERE price IS NOT NULL"""


def clean_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw product URL with its normalised form."""
    urls = _feeds(spark, tables_dir, ["item_url"]).select(F.col("item_url").alias("raw_url"))
    return urls.where("raw_url IS NOT NULL").distinct().select("raw_url", normalise_url("raw_url").alias("url"))


CLEAN_URL_SQL = """SELECT raw_url, regexp_replace(trim(raw_url, ' '), '/$', '') AS url FROM (
SELECT item_url AS raw_url FROM grid_feed UNION SELECT item_url FROM api_feed
UNION SELECT item_url FROM store_feed UNION SELECT item_url FROM pharmacy_feed) WHERE raw_url IS NOT NULL"""


def absolute_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pharmacy product links made absolute."""
    links = read_table(spark, tables_dir, "pharmacy_feed").select("link").where("link IS NOT NULL").distinct()
    return links.select("link", absolute_url("link", PHARMACY.base_url).alias("url"))


ABSOLUTE_URL_SQL = """SELECT link, CASE WHEN regexp_matches(link, '^https?://') THEN link
WHEN starts_with(link, '/') THEN 'https://www.pharmacy.example' || link
ELSE 'https://www.pharmacy.example/' || link END AS url
FROM (SELECT DISTINCT link FROM pharmacy_feed WHERE link IS NOT NULL)"""


def category_from_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct storefront URLs with the collection they belong to."""
    urls = read_table(spark, tables_dir, "store_feed").select("item_url").where("item_url IS NOT NULL").distinct()
    return urls.select("item_url", url_category("item_url").alias("category"))


CATEGORY_FROM_URL_SQL = """SELECT item_url,
nullif(regexp_extract(item_url, 'collections/([A-Za-z0-9_+\\-]*)', 1), '') AS category
FROM (SELECT DISTINCT item_url FROM store_feed WHERE item_url IS NOT NULL)"""


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid scrape times with zero-padded year, month and day folders."""
    feed = read_table(spark, tables_dir, "grid_feed").select(
        "feed_file", parse_timestamp("created_at").alias("created_at"))
    return C.date_parts(feed, "created_at")


DATE_PARTS_SQL = f"""SELECT feed_file, t, strftime(t, '%Y'), strftime(t, '%m'), strftime(t, '%d')
FROM (SELECT feed_file, {q.ts('created_at')} AS t FROM grid_feed)"""


def filter_required(spark: SparkSession, tables_dir: str, for_facts: bool = True) -> DataFrame:
    """Grid rows that can become facts (URL and, for facts, a price)."""
    return required_rows(read_table(spark, tables_dir, "grid_feed"), for_facts=for_facts)


FILTER_REQUIRED_SQL = "SELECT * FROM grid_feed WHERE item_url IS NOT NULL AND price IS NOT NULL"


def filter_latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid and API rows of each shop's newest scraped day."""
    rows = None
    for shop in ("grid", "api"):
        feed = read_table(spark, tables_dir, FEED_TABLES[shop]).select(
            F.lit(shop).alias("source"), parse_timestamp("created_at").alias("created_at"), "item_url", "price")
        rows = feed if rows is None else rows.unionByName(feed)
    rows = rows.where(F.col("created_at").isNotNull())
    return latest_day_rows(rows, "created_at", by="source")


FILTER_LATEST_DAY_SQL = f"""WITH r AS (
SELECT 'grid' AS source, {q.ts('created_at')} AS created_at, item_url, price FROM grid_feed
UNION ALL SELECT 'api', {q.ts('created_at')}, item_url, price FROM api_feed), m AS (
SELECT source, max(CAST(created_at AS DATE)) AS d FROM r WHERE created_at IS NOT NULL GROUP BY source)
SELECT r.source, created_at, item_url, price FROM r JOIN m USING (source)
WHERE created_at >= CAST(m.d AS TIMESTAMP)"""


LATEST_FIRST_BY_TEXT = [("created_at", True, True), ("price", True, True), ("brand", False, True),
                        ("category", False, True)]


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One newest row per grid product and day, ties broken deterministically."""
    feed = read_table(spark, tables_dir, "grid_feed")
    rows = feed.select(
        parse_timestamp("created_at").alias("created_at"), url_key("item_url").alias("url"),
        parse_price("price", "cents").alias("price"), "brand", "category",
    ).where("created_at IS NOT NULL AND url IS NOT NULL").withColumn("day", F.to_date("created_at"))
    picked = pick_one(rows, ["day", "url"], LATEST_FIRST_BY_TEXT)
    return picked.select("day", "url", "created_at", "price", "brand", "category")


LATEST_PER_KEY_SQL = f"""WITH r AS (SELECT {q.ts('created_at')} AS created_at, lower(trim(item_url)) AS url,
{q.cents('price')} AS price, brand, category FROM grid_feed), k AS (
SELECT *, CAST(created_at AS DATE) AS day, row_number() OVER (PARTITION BY CAST(created_at AS DATE), url
ORDER BY created_at DESC, price DESC NULLS LAST, brand ASC NULLS LAST, category ASC NULLS LAST) AS rn
FROM r WHERE created_at IS NOT NULL AND url IS NOT NULL)
SELECT day, url, created_at, price, brand, category FROM k WHERE rn = 1"""


def dedupe_by_max_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows tied at their (SKU, URL) group's newest time, exact repeats removed."""
    feed = read_table(spark, tables_dir, "grid_feed").withColumn("created_at", parse_timestamp("created_at"))
    return keep_newest_ties(feed, ["sku", "item_url"], "created_at")


DEDUPE_BY_MAX_DATE_SQL = f"""WITH r AS (SELECT feed_file, {q.ts('created_at')} AS created_at, sku, brand,
category, name, price, rating, voters, prev_price, discount, item_url FROM grid_feed), m AS (
SELECT *, max(created_at) OVER (PARTITION BY sku, item_url) AS mx FROM r WHERE created_at IS NOT NULL)
SELECT DISTINCT feed_file, created_at, sku, brand, category, name, price, rating, voters, prev_price,
discount, item_url FROM m WHERE created_at = mx"""


def nested_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API pages with products and pagination serialised to JSON text."""
    return C.nested_to_json(read_table(spark, tables_dir, "api_pages"))


def unstack_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product links unstacked: one row per product with a links struct,
    the child struct's fields (``href``) spread into columns."""
    pages = read_table(spark, tables_dir, "api_pages")
    products = pages.select("page_id", F.posexplode("products").alias("position", "p")).select(
        "page_id", F.col("position").cast("int").alias("position"), F.col("p.links").alias("links"))
    return C.unstack_struct(products.where("links IS NOT NULL"), "links").select(
        "page_id", "position", F.col("href").cast("string").alias("href"))


UNSTACK_STRUCTS_SQL = """SELECT page_id, CAST(pos - 1 AS INTEGER) AS position, p.links.productUrl.href AS href
FROM (SELECT page_id, unnest(products) AS p, generate_subscripts(products, 1) AS pos FROM api_pages)
WHERE p.links IS NOT NULL"""


def split_chunks(spark: SparkSession, tables_dir: str, row_count: int = 100_000) -> DataFrame:
    """Grid rows with a repeatable chunk number from their URL."""
    feed = read_table(spark, tables_dir, "grid_feed").select("feed_file", "created_at", "item_url", "price")
    return C.split_chunks(feed, row_count=row_count, key="item_url")


def explode_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API page products, then each product's category list, exploded: one
    row per (page, product, category level); empty or null lists drop the row."""
    pages = read_table(spark, tables_dir, "api_pages").select("page_id", "products")
    products = C.explode_arrays(pages).select(
        "page_id", F.col("products.id").alias("product_id"), F.col("products.category").alias("category"))
    return C.explode_arrays(products).select("page_id", "product_id", F.col("category.name").alias("category"))


EXPLODE_ARRAYS_SQL = """SELECT page_id, p.id, c.name FROM (
  SELECT page_id, unnest(products) AS p FROM api_pages) x, LATERAL (SELECT unnest(p.category) AS c)"""
