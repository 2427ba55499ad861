"""One row per key, and keep-all-ties-at-the-newest deduplication.

``pick_one`` is an aggregation, not a window: each map task first reduces
its rows to one candidate per key (partial aggregation) before the shuffle,
so a key holding a large share of all rows (a sponsored listing, say)
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OrderSpec = tuple[str, bool, bool]  # (column, descending, nulls_last)


def _descending(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.NumericType,)):
        return -c
    if isinstance(dtype, T.BooleanType):
        return ~c
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported")


def sort_key(df: DataFrame, order: Sequence[OrderSpec]) -> Column:
    """A struct that compares ascending in the requested order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts: list[Column] = []
    for i, (name, desc, nulls_last) in enumerate(order):
        c = F.col(name)
        v = _descending(c, types[name]) if desc else c
        flag = c.isNull() if nulls_last else c.isNotNull()
        parts += [flag.alias(f"n{i}"), v.alias(f"v{i}")]
    return F.struct(*parts)


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[OrderSpec]) -> DataFrame:
    """Keep exactly one row per key: the first under ``order``.

    The order must be total over the columns that matter for the output, so
    that reruns agree; rows equal in every ordered column are interchangeable.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), sort_key(df, order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in others])


def dedupe_by_max_date(df: DataFrame, group_by: Sequence[str], date_col: str) -> DataFrame:
    """Keep every row tied at its group's newest ``date_col``; drop null dates,
    then collapse exact duplicate rows.  Null group values are their own group.

    The group maximum comes from a pre-aggregated ``groupBy`` joined back,
    so a very large group is reduced map-side instead of being windowed in
    one task.
    """
    dated = df.where(F.col(date_col).isNotNull())
    newest = dated.groupBy(*group_by).agg(F.max(date_col).alias("_newest"))
    cond = [dated[g].eqNullSafe(newest[g]) for g in group_by]
    joined = dated.join(newest, cond + [dated[date_col] == newest["_newest"]], "left_semi")
    return joined.dropDuplicates()
