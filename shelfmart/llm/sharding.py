"""Jump consistent hashing of stable keys to shards.

The shard follows from the key and the number of shards alone, without a table
of ring positions. When shards are appended, each new shard takes its even part
of the keys and no key moves between the old ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STEP = np.uint64(2862933555777941757)
SLOT_RANGES = 4096


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each 64-bit key, from 0 to ``n_shards`` - 1."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    state = np.asarray(keys).astype(np.int64).view(np.uint64).copy()
    shard, jump = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * _STEP + np.uint64(1)
        ahead = (shard[moving] + 1) * (2.0**31 / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1))
        jump[moving] = np.minimum(ahead, 2.0**40).astype(np.int64)
        moving = moving[jump[moving] < n_shards]
    return shard


def shard_of(key: Column, n_shards: int) -> Column:
    """Shard of a key of any type; a null key has a shard of its own choosing like any value."""

    def assign(codes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(codes.to_numpy(), n_shards), dtype="int32")

    return F.pandas_udf(assign, T.IntegerType())(F.xxhash64(key))


def number_within_shards(rows: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in no particular order.

    A shard is numbered in many ranges of key hashes at once: rows count within
    their range, ranges start where the previous ones end. Keys must be unique.
    """
    part = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_RANGES))
    ranged = rows.withColumn("_part", part)
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(shard, "_part").count()
              .select(shard, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(key)) - 1
    return (ranged.join(starts, [shard, "_part"]).withColumn(slot, (F.col("_start") + within).cast("long"))
            .drop("_part", "_start"))
