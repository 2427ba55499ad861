"""The insert-only mart on Parquet: dimensions and facts appended by key.

A mart may sit on top of earlier runs' tables, read in place as a
read-only base; its own appends go under its root.  Layout under the root:

* ``brand_dim``    - ``brand_hash, brand``, partitioned by ``source``
* ``category_dim`` - ``category_hash, category, category_1..5``, by ``source``
* ``price_fact``   - fact columns, partitioned by ``source`` and ``day``
* ``calendar``     - rebuilt on every run
* ``_runs/<id>/``  - each run's new rows, written before they are appended

Each step is "new rows = candidates left-anti-joined with the stored keys,
written to the run folder, then appended".  Because a candidate key is
already stored after its append, repeating a step (or a whole run after a
stop) appends nothing twice; Spark's commit protocol keeps a half-written
append invisible.  Only one writer may run against a mart at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart import sql_fragments as _q
from shelfmart.operators.filters import filter_latest_day
from shelfmart.operators.joins import anti_join_new_keys
from shelfmart.operators.quality import check_mart
from shelfmart.plans import marts
from shelfmart.shops import SHOPS
from shelfmart.workspace import new_workspace, path_exists, read_table

FACT_SCHEMA = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("url_hash", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("brand_hash", T.StringType()),
    T.StructField("category_hash", T.StringType()),
    T.StructField("dateid_url_hash", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("day", T.DateType()),
])
BRAND_SCHEMA = T.StructType([
    T.StructField("brand_hash", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("source", T.StringType()),
])
CATEGORY_SCHEMA = T.StructType(
    [T.StructField("category_hash", T.StringType()), T.StructField("category", T.StringType())]
    + [T.StructField(f"category_{i}", T.StringType()) for i in range(1, 6)]
    + [T.StructField("source", T.StringType())]
)
FACT_OUT = ["source", *marts.FACT_COLUMNS]
CATEGORY_COLS = ["category_hash", "category"] + [f"category_{i}" for i in range(1, 6)]


def _fact_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.date_from_unix_date(F.floor(F.col("date_id") / 86400).cast("int")))


class PriceMart:
    """An insert-only price mart stored as partitioned Parquet under ``root``.

    ``base`` optionally names earlier runs' tables (``price_fact``,
    ``brand_dim``, ``category_dim``) that the mart reads in place, read-only,
    beneath its own appended rows; nothing is copied. The calendar runs from
    ``calendar_start`` up to ``calendar_end`` excluded.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None,
                 calendar_start: str = marts.CALENDAR_START, calendar_end: str = marts.CALENDAR_END):
        self.spark = spark
        self.calendar_span = (calendar_start, calendar_end)
        self.root = root.rstrip("/")
        self.base = dict(base or {})

    # -------------------------------------------------------------- storage
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        parts = []
        if table in self.base:
            base = self.base[table]
            if table == "price_fact":
                base = _fact_day(base)
            parts.append(base.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        if path_exists(self.spark, self.path(table)):
            parts.append(self.spark.read.schema(schema).parquet(self.path(table)))
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty, so nothing is shuffled to be joined with it
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def facts(self) -> DataFrame:
        return self._read("price_fact", FACT_SCHEMA).select(*FACT_OUT)

    def brands(self) -> DataFrame:
        return self._read("brand_dim", BRAND_SCHEMA).select("source", "brand_hash", "brand")

    def categories(self) -> DataFrame:
        return self._read("category_dim", CATEGORY_SCHEMA).select("source", *CATEGORY_COLS)

    def calendar(self) -> DataFrame:
        return self.spark.read.parquet(self.path("calendar"))

    def _append(self, df: DataFrame, table: str, partition_by: list[str]) -> None:
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path(table))

    @classmethod
    def seed(cls, spark: SparkSession, root: str, facts: DataFrame | None = None,
             brands: DataFrame | None = None, categories: DataFrame | None = None) -> "PriceMart":
        """Create a mart at ``root`` holding copies of earlier runs' tables
        (only the ones given)."""
        mart = cls(spark, root)
        if facts is not None:
            _fact_day(facts.select(*FACT_OUT)).hint("rebalance", "source", "day").write.mode("errorifexists") \
                .partitionBy("source", "day").parquet(mart.path("price_fact"))
        if brands is not None:
            brands.select("brand_hash", "brand", "source").write.mode("errorifexists") \
                .partitionBy("source").parquet(mart.path("brand_dim"))
        if categories is not None:
            categories.select(*CATEGORY_COLS, "source").write.mode("errorifexists") \
                .partitionBy("source").parquet(mart.path("category_dim"))
        return mart

    def _run_dir(self, run_id: str | None) -> str:
        return f"{self.root}/_runs/{run_id or uuid.uuid4().hex[:12]}"

    # -------------------------------------------------------------- steps
    def rebuild_calendar(self) -> DataFrame:
        marts.dim_dates(marts.date_spine(self.spark, *self.calendar_span)).write.mode("overwrite").parquet(
            self.path("calendar"))
        return self.calendar()

    def append_brands(self, shop: str, obs: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append brands first seen on the shop's latest day; return them."""
        return self.add_brands(shop, marts.distinct_brands(obs), run_id)

    def add_brands(self, shop: str, brands: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append the brands (``brand_hash, brand``) that the shop lacks; return them."""
        cand = brands.withColumn("source", F.lit(shop))
        stored = self.brands().where(F.col("source") == shop)
        new = anti_join_new_keys(cand, stored, ["source", "brand_hash"])
        staged = f"{self._run_dir(run_id)}/brand_dim_{shop}"
        new.select("brand_hash", "brand", "source").write.mode("overwrite").parquet(staged)
        added = self.spark.read.parquet(staged)
        self._append(added, "brand_dim", ["source"])
        return added.select("source", "brand_hash", "brand")

    def append_categories(self, shop: str, obs: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append category paths first seen on the shop's latest day; return them."""
        return self.add_categories(shop, marts.distinct_categories(obs), run_id)

    def add_categories(self, shop: str, categories: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append the category paths, with their hash and levels, that the shop lacks; return them."""
        cand = categories.withColumn("source", F.lit(shop))
        stored = self.categories().where(F.col("source") == shop)
        new = anti_join_new_keys(cand, stored, ["source", "category_hash"])
        staged = f"{self._run_dir(run_id)}/category_dim_{shop}"
        new.select(*CATEGORY_COLS, "source").write.mode("overwrite").parquet(staged)
        added = self.spark.read.parquet(staged)
        self._append(added, "category_dim", ["source"])
        return added.select("source", *CATEGORY_COLS)

    def append_facts(self, shop: str, facts: DataFrame, run_id: str | None = None, days: Collection[dt.date] | None = None) -> DataFrame:
        """Append facts whose key is not stored for the shop; return them.

        A stored key blocks its candidate whatever its stored price, so the
        first stored price wins.  Only the shop's partitions of the
        candidates' days are read for the anti-join; ``days`` names all days
        that these may have, or else the facts are worked out once more for them.
        """
        cand = _fact_day(facts.withColumn("source", F.lit(shop)))
        # a key embeds its day, so only the stored partitions of the
        # candidates' days can hold it: the semi-join lets Spark prune the
        # rest of the history (dynamic partition pruning)
        stored = self._read("price_fact", FACT_SCHEMA).where(F.col("source") == shop)
        if days is None:
            stored = stored.join(cand.select("day").distinct(), "day", "left_semi")
        else:
            stored = stored.where(F.col("day").isin(list(days)))
        new = anti_join_new_keys(cand, stored, ["source", "dateid_url_hash"]).drop("day")
        staged = f"{self._run_dir(run_id)}/price_fact_{shop}"
        _fact_day(new.select(*FACT_OUT)).write.mode("overwrite").parquet(staged)
        added = self.spark.read.schema(FACT_SCHEMA).parquet(staged)
        self._append(added.hint("rebalance", "day"), "price_fact", ["source", "day"])
        return added.select(*FACT_OUT)

    def latest_slice(self, shop: str, obs: DataFrame, run_id: str | None = None) -> DataFrame:
        """The shop's newest-day observations, written once to the run folder.

        Brands, categories and facts all start from this one day; reading
        the (small) slice three times replaces three scans of the whole feed.
        """
        path = f"{self._run_dir(run_id)}/latest_{shop}"
        filter_latest_day(obs, "created_at").write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def check(self, shop: str) -> DataFrame:
        """The seventeen integrity checks of the shop's mart."""
        return self.check_against(shop, self.calendar())

    def check_against(self, shop: str, calendar: DataFrame) -> DataFrame:
        """The checks of the shop's tables against a calendar that the mart itself may lack."""
        tables = [table.where(F.col("source") == shop) for table in (self.facts(), self.brands(), self.categories())]
        return check_mart(*tables, calendar, shop)

    def refresh(self, shop: str, feed: DataFrame, run_id: str | None = None) -> dict[str, DataFrame]:
        """The daily model run for one shop, in order: calendar, new brands,
        new categories, new facts, then the seventeen checks, whose report is
        written to the run folder.  Every step is idempotent, so a run that
        stopped anywhere is simply started again."""
        run_id = run_id or uuid.uuid4().hex[:12]
        obs = self.latest_slice(shop, marts.observations(feed, SHOPS[shop]), run_id)
        self.rebuild_calendar()
        brands = self.append_brands(shop, obs, run_id)
        categories = self.append_categories(shop, obs, run_id)
        facts = self.append_facts(shop, marts.fact_prices(marts.stage_prices(obs)), run_id)
        report = f"{self._run_dir(run_id)}/checks_{shop}"
        self.check(shop).write.mode("overwrite").parquet(report)
        checks = self.spark.read.parquet(report)
        return {"brands": brands, "categories": categories, "facts": facts, "checks": checks}


def seeded_mart(spark: SparkSession, tables_dir: str, label: str,
                tables: tuple[str, ...] = ("price_fact", "brand_dim", "category_dim")) -> PriceMart:
    """A new mart in a fresh workspace over the stored tables named, which
    it reads in place as its read-only base."""
    return PriceMart(spark, new_workspace(spark, label), {name: read_table(spark, tables_dir, name) for name in tables})


# ---------------------------------------------------------------- jobs

def dim_brands_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each shop's new latest-day brands to the stored dimension."""
    mart = seeded_mart(spark, tables_dir, "brands", ("brand_dim",))
    out = None
    for shop in ("grid", "api"):
        obs = marts.shop_observations(spark, tables_dir, shop)
        added = mart.append_brands(shop, obs)
        out = added if out is None else out.unionByName(added)
    return out


def dim_categories_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each shop's new latest-day category paths to the stored dimension."""
    mart = seeded_mart(spark, tables_dir, "categories", ("category_dim",))
    out = None
    for shop in ("grid", "api"):
        obs = marts.shop_observations(spark, tables_dir, shop)
        added = mart.append_categories(shop, obs)
        out = added if out is None else out.unionByName(added)
    return out


def fact_prices_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each shop's unseen latest-day facts (dimensions first)."""
    mart = seeded_mart(spark, tables_dir, "facts")
    out = None
    for shop in ("grid", "api"):
        obs = mart.latest_slice(shop, marts.shop_observations(spark, tables_dir, shop))
        mart.append_brands(shop, obs)
        mart.append_categories(shop, obs)
        added = mart.append_facts(shop, marts.fact_prices(marts.stage_prices(obs)))
        out = added if out is None else out.unionByName(added)
    return out


def daily_mart_refresh(spark: SparkSession, tables_dir: str, shop: str = "grid") -> DataFrame:
    """One shop's daily run; returns the shop's fact rows afterwards."""
    mart = seeded_mart(spark, tables_dir, f"refresh-{shop}")
    mart.refresh(shop, read_table(spark, tables_dir, f"{shop}_feed"))
    return mart.facts().where(F.col("source") == shop)


def check_stored_mart(spark: SparkSession, tables_dir: str, calendar_start: str = marts.CALENDAR_START,
                      calendar_end: str = marts.CALENDAR_END) -> DataFrame:
    """The seventeen checks per shop over the stored tables."""
    fact = read_table(spark, tables_dir, "price_fact")
    brand = read_table(spark, tables_dir, "brand_dim")
    category = read_table(spark, tables_dir, "category_dim")
    cal = marts.dim_dates(marts.date_spine(spark, calendar_start, calendar_end))
    out = None
    for shop in ("grid", "api"):
        part = check_mart(fact.where(F.col("source") == shop), brand.where(F.col("source") == shop),
                          category.where(F.col("source") == shop), cal, shop)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- the same results in SQL (for tests)

_MEMBERS_SQL = """
SELECT '{shop}' AS source, trim({col}) AS member FROM (
  SELECT {ts} AS created_at, item_url, {col} FROM {table}) p
WHERE created_at IS NOT NULL AND item_url IS NOT NULL AND {col} IS NOT NULL
  AND CAST(created_at AS DATE) = (SELECT max(CAST({ts} AS DATE)) FROM {table})
"""


def _members(col_grid: str, col_api: str) -> str:
    return (_MEMBERS_SQL.format(shop="grid", col=col_grid, ts=_q.ts("created_at"), table="grid_feed")
            + " UNION " + _MEMBERS_SQL.format(shop="api", col=col_api, ts=_q.ts("created_at"), table="api_feed"))


DIM_BRANDS_INCREMENTAL_SQL = f"""SELECT DISTINCT source, md5(member) AS brand_hash, member AS brand
FROM ({_members('brand', 'brand')}) m
WHERE NOT EXISTS (SELECT 1 FROM brand_dim b WHERE b.source = m.source AND b.brand_hash = md5(m.member))"""

DIM_CATEGORIES_INCREMENTAL_SQL = f"""SELECT DISTINCT source, md5(member) AS category_hash, member AS category,
split_part(member, '/', 1), split_part(member, '/', 2), split_part(member, '/', 3),
split_part(member, '/', 4), split_part(member, '/', 5)
FROM ({_members('category', 'category_hierarchy')}) m
WHERE NOT EXISTS (SELECT 1 FROM category_dim c WHERE c.source = m.source AND c.category_hash = md5(m.member))"""

_NEW_FACTS_SQL = f"""
SELECT 'grid' AS source, * FROM ({marts.FACT_GRID_PRICES_SQL}) g
WHERE NOT EXISTS (SELECT 1 FROM price_fact f WHERE f.source = 'grid' AND f.dateid_url_hash = g.dateid_url_hash)
UNION ALL
SELECT 'api' AS source, * FROM ({marts.FACT_API_PRICES_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM price_fact f WHERE f.source = 'api' AND f.dateid_url_hash = a.dateid_url_hash)
"""

FACT_PRICES_INCREMENTAL_SQL = _NEW_FACTS_SQL

DAILY_MART_REFRESH_SQL = f"""
SELECT source, date_id, url_hash, price, brand_hash, category_hash, dateid_url_hash FROM price_fact
WHERE source = 'grid'
UNION ALL
SELECT * FROM ({_NEW_FACTS_SQL}) n WHERE source = 'grid'
"""
