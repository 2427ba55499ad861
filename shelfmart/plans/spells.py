"""A stored, slowly changing price history merged day by day.

The history keeps each product's observed day prices, partitioned by day,
and the spells derived from them, partitioned by a hash bucket of the URL.
Merging a batch of days upserts those days' prices (only their partitions
are rewritten) and refreshes the spells of the products the batch touches:

* a product whose only new day comes after its last observed day (the
  usual daily case) just extends or closes its current spell - no history
  is read for it;
* any other product (a day arriving late, a rerun, several days at once)
  has its spells recomputed from its day prices.

Either way the result equals one pass over all days, whatever the order of
arrival, and re-merging a day changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.operators.history import price_spells
from shelfmart.workspace import path_exists

DAY_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("price", T.DecimalType(18, 2)),
                           T.StructField("day", T.DateType())])
SPELL_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()), T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("is_current", T.BooleanType()), T.StructField("days_observed", T.IntegerType()),
    T.StructField("last_day", T.DateType()), T.StructField("bucket", T.IntegerType()),
])
SPELL_COLUMNS = ["url", "valid_from", "valid_to", "price", "is_current", "days_observed"]


class SpellHistory:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("url"), F.lit(self.buckets)).cast("int")

    def day_prices(self) -> DataFrame:
        return self.spark.read.schema(DAY_SCHEMA).parquet(f"{self.root}/day_prices")

    def _stored_spells(self) -> DataFrame | None:
        path = f"{self.root}/spells"
        return self.spark.read.schema(SPELL_SCHEMA).parquet(path) if path_exists(self.spark, path) else None

    def spells(self) -> DataFrame:
        return self.spark.read.schema(SPELL_SCHEMA).parquet(f"{self.root}/spells").select(*SPELL_COLUMNS)

    def merge(self, days: DataFrame, run: str | None = None) -> None:
        """Upsert ``(url, day, price)`` rows and refresh the touched spells."""
        run_dir = f"{self.root}/_runs/{run or uuid.uuid4().hex[:12]}"
        days.select("url", "price", "day").write.mode("overwrite").parquet(f"{run_dir}/incoming")
        new = self.spark.read.schema(DAY_SCHEMA).parquet(f"{run_dir}/incoming")
        stored_spells = self._stored_spells()

        # which products can take the fast path: one new day, after their last day
        per_url = new.groupBy("url").agg(F.count(F.lit(1)).alias("n_new"), F.min("day").alias("new_day"),
                                         F.first("price").alias("new_price"))
        if stored_spells is not None:
            current = stored_spells.where("is_current").select(
                "url", F.col("last_day").alias("cur_last"), F.col("price").alias("cur_price"),
                F.col("valid_from").alias("cur_from"), F.col("days_observed").alias("cur_n"))
            per_url = per_url.join(current, "url", "left")
        else:
            per_url = per_url.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
                ("cur_last", "date"), ("cur_price", "decimal(18,2)"), ("cur_from", "date"), ("cur_n", "int"))])
        fast = (F.col("n_new") == 1) & (F.col("cur_last").isNull() | (F.col("new_day") > F.col("cur_last")))
        per_url = per_url.withColumn("fast", fast)
        per_url.write.mode("overwrite").parquet(f"{run_dir}/per_url")
        per_url = self.spark.read.parquet(f"{run_dir}/per_url")

        # upsert the day prices of the batch's days
        merged = new
        if path_exists(self.spark, f"{self.root}/day_prices"):
            same_days = self.day_prices().join(new.select("day").distinct(), "day", "left_semi")
            merged = same_days.join(new.select("url", "day"), ["url", "day"], "left_anti").unionByName(new)
        merged.write.mode("overwrite").parquet(f"{run_dir}/day_prices")
        self.spark.read.schema(DAY_SCHEMA).parquet(f"{run_dir}/day_prices").hint("rebalance", "day") \
            .write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{self.root}/day_prices")

        # fast path: extend the current spell, or close it and open a new one
        f = per_url.where("fast")
        same = F.col("cur_price").isNotNull() & (F.col("cur_price") == F.col("new_price"))
        extended = f.where(same).select(
            "url", F.col("cur_from").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
            F.col("cur_price").alias("price"), F.lit(True).alias("is_current"),
            (F.col("cur_n") + 1).alias("days_observed"), F.col("new_day").alias("last_day"))
        opened = f.where(~same).select(
            "url", F.col("new_day").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
            F.col("new_price").alias("price"), F.lit(True).alias("is_current"),
            F.lit(1).alias("days_observed"), F.col("new_day").alias("last_day"))
        closed = f.where(~same & F.col("cur_price").isNotNull()).select(
            "url", F.col("cur_from").alias("valid_from"), F.date_sub("new_day", 1).alias("valid_to"),
            F.col("cur_price").alias("price"), F.lit(False).alias("is_current"),
            F.col("cur_n").alias("days_observed"), F.col("cur_last").alias("last_day"))

        # slow path: recompute from the product's day prices
        slow_urls = per_url.where("NOT fast").select("url")
        history = self.day_prices().join(slow_urls, "url", "left_semi")
        recomputed = price_spells(history, with_last_day=True)

        changed = extended.unionByName(opened).unionByName(closed).unionByName(recomputed) \
            .withColumn("bucket", self._bucket())
        if stored_spells is not None:
            # keep untouched products' spells and fast products' closed spells
            buckets = per_url.select(self._bucket().alias("bucket")).distinct()
            in_buckets = stored_spells.join(buckets, "bucket", "left_semi").join(slow_urls, "url", "left_anti")
            fast_urls = per_url.where("fast").select("url")
            kept = in_buckets.where("NOT is_current").unionByName(
                in_buckets.where("is_current").join(fast_urls, "url", "left_anti"))
            changed = kept.select(*SPELL_SCHEMA.fieldNames()).unionByName(changed.select(*SPELL_SCHEMA.fieldNames()))
        changed.select(*SPELL_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{run_dir}/spells")
        self.spark.read.schema(SPELL_SCHEMA).parquet(f"{run_dir}/spells").hint("rebalance", "bucket") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket") \
            .parquet(f"{self.root}/spells")

