"""Column-level reshaping: select/rename, cast, impute, lineage, nesting.

Each operator is one projection (``select`` / ``withColumns``) so Catalyst
collapses a chain of them into a single codegen stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.functions.dates import (
    DEFAULT_TIMESTAMP,
    FEED_TS_FORMAT,
    date_parts_columns,
    parse_timestamp,
)
from shelfmart.functions.keys import hash_of_columns


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename by ``{output: source}`` in mapping order; a source
    column that is absent becomes the empty string."""
    present = set(df.columns)
    return df.select(*[
        (F.col(src) if src in present else F.lit("")).alias(out) for out, src in mapping.items()
    ])


def affix_columns(df: DataFrame, text: str, cols: Sequence[str], position: str = "suffix") -> DataFrame:
    """Add ``text`` to the names of ``cols`` (absent ones ignored)."""
    if position not in ("suffix", "prefix"):
        raise ValueError("position must be 'suffix' or 'prefix'")
    renames = {c: (c + text if position == "suffix" else text + c) for c in cols if c in df.columns}
    return df.withColumnsRenamed(renames)


def snake_case(name: str, replace: Sequence[str] | None = None) -> str:
    """``_`` before every upper-case letter that is not the first character,
    then lower-case: ``itemURL`` becomes ``item_u_r_l``.  An optional
    ``(old, new)`` pair is substituted first."""
    if replace:
        if len(replace) != 2:
            raise ValueError("replace takes exactly one (old, new) pair")
        name = name.replace(replace[0], replace[1])
    return "".join("_" + ch if ch.isupper() and i > 0 else ch for i, ch in enumerate(name)).lower()


def snake_case_columns(df: DataFrame, replace: Sequence[str] | None = None) -> DataFrame:
    """Rename every column by ``snake_case``; two names colliding is an error."""
    names = [snake_case(c, replace) for c in df.columns]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"snake-case names collide: {dup}")
    return df.toDF(*names)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing U+0020 from the listed columns present."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols if c in df.columns})


CAST_GROUP_KEYS = {
    "int": "int", "int_fields": "int",
    "double": "double", "double_fields": "double",
    "date": "date", "date_fields": "date",
    "timestamp": "timestamp", "timestamp_fields": "timestamp",
}


def cast_columns(df: DataFrame, groups: Mapping[str, Sequence[str]], date_fmt: str = "yyyyMMdd",
                 ts_fmt: str = FEED_TS_FORMAT) -> DataFrame:
    """Cast text columns by group; a value that does not fully parse as its
    type becomes null.  Absent columns and unknown groups are skipped."""
    present = set(df.columns)
    out: dict[str, Column] = {}
    for key, cols in groups.items():
        kind = CAST_GROUP_KEYS.get(key)
        for c in cols:
            if kind is None or c not in present:
                continue
            v = F.trim(F.col(c).cast("string"))
            if kind == "int":
                out[c] = v.try_cast("int")
            elif kind == "double":
                out[c] = v.try_cast("double")
            elif kind == "date":
                out[c] = F.to_date(F.try_to_timestamp(v, F.lit(date_fmt)))
            else:
                out[c] = F.try_to_timestamp(v, F.lit(ts_fmt))
    return df.withColumns(out)


def epoch_text(c: Column | str) -> Column:
    """Epoch seconds to ``yyyy-MM-dd HH:mm:ss`` text of the UTC instant,
    independent of the session time zone."""
    s = F.col(c) if isinstance(c, str) else c
    day = F.date_from_unix_date(F.floor(s / 86400).cast("int"))
    secs = F.pmod(s, F.lit(86400))
    hms = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                          (F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)).cast("int"))
    return F.when(s.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), hms))


def expand_epoch(df: DataFrame, col: str) -> DataFrame:
    """Replace epoch seconds with UTC date-time text and add ``<col>_date``."""
    day = F.date_from_unix_date(F.floor(F.col(col) / 86400).cast("int"))
    cols = []
    for c in df.columns:
        if c == col:
            cols += [epoch_text(col).alias(col), day.alias(col + "_date")]
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def impute_from_columns(df: DataFrame, targets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Fill each target with its first candidate value that is neither null
    nor NaN; absent candidates are skipped; the target is always created."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out: dict[str, Column] = {}
    for target, cands in targets.items():
        vals = []
        for c in cands:
            if c not in types:
                continue
            v = F.col(c)
            if isinstance(types[c], (T.FloatType, T.DoubleType)):
                v = F.nanvl(v, F.lit(None).cast(types[c]))
            vals.append(v)
        out[target] = F.coalesce(*vals) if vals else F.lit(None)
    return df.withColumns(out)


def impute_timestamp(df: DataFrame, col: str, fmt: str = FEED_TS_FORMAT,
                     default: str = DEFAULT_TIMESTAMP) -> DataFrame:
    """Parse ``col``; null or unparseable text becomes ``default``."""
    fallback = F.to_timestamp(F.lit(default), "yyyy-MM-dd HH:mm:ss")
    return df.withColumn(col, F.coalesce(parse_timestamp(col, fmt), fallback))


def add_lineage(df: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Add ``last_updated`` (one timestamp per run) and ``file_path`` (the
    file each row was read from).  ``df`` must come straight from a file scan."""
    stamp = run_ts or dt.datetime.now().replace(microsecond=0)
    return df.withColumns({
        "last_updated": F.lit(stamp).cast("timestamp"),
        "file_path": F.col("_metadata.file_path"),
    })


def tag_source(df: DataFrame, shop: str) -> DataFrame:
    """Tag rows with the shop name as ``source_website`` and ``source``."""
    return df.withColumns({"source_website": F.lit(shop), "source": F.lit(shop)})


def date_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Add zero-padded ``year``, ``month``, ``day`` text from ``date_col``."""
    if not date_col or date_col not in df.columns:
        raise ValueError(f"date column {date_col!r} is required")
    return df.withColumns(date_parts_columns(date_col))


def split_hierarchy(df: DataFrame, col: str, prefix: str = "category", levels: int = 5) -> DataFrame:
    """Add ``<prefix>_1..<prefix>_<levels>``: pieces of a ``/`` path, not
    trimmed, '' when missing, deeper pieces ignored."""
    return df.withColumns({
        f"{prefix}_{i}": F.split_part(F.col(col), F.lit("/"), F.lit(i)) for i in range(1, levels + 1)
    })


def hash_columns(df: DataFrame, spec: Mapping[str, Sequence[str]], sep: str = "") -> DataFrame:
    """Add MD5 columns over input columns; null reads as '', parts joined by ``sep``."""
    return df.withColumns({name: hash_of_columns(list(cols), sep) for name, cols in spec.items()})


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialise top-level struct, array and map columns to JSON text."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
        for f in df.schema.fields
    ])


def explode_arrays(df: DataFrame, outer: bool = False) -> DataFrame:
    """Explode each top-level array column once; two arrays multiply.  A null
    or empty array drops the row unless ``outer``."""
    fn = F.explode_outer if outer else F.explode
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            df = df.withColumn(f.name, fn(F.col(f.name)))
    return df


def unstack_struct(df: DataFrame, col: str) -> DataFrame:
    """Turn a struct's children into rows, child names discarded.

    Children that are all structs of one type become one row per child with
    the child's fields as columns; scalar children become one row per child
    under ``col`` as text.  Other structs are left as they are.
    """
    dtype = df.schema[col].dataType
    if not isinstance(dtype, T.StructType) or not dtype.fields:
        return df
    kids = [f.dataType for f in dtype.fields]
    rest = [c for c in df.columns if c != col]
    children = [F.col(f"{col}.{f.name}") for f in dtype.fields]
    if all(isinstance(k, T.StructType) for k in kids):
        if any(k != kids[0] for k in kids):
            return df
        return df.select(*rest, F.inline(F.array(*children)))
    if any(isinstance(k, (T.StructType, T.ArrayType, T.MapType)) for k in kids):
        return df
    return df.select(*rest, F.explode(F.array(*[c.cast("string") for c in children])).alias(col))


def split_chunks(df: DataFrame, row_count: int = 100_000, key: str | None = None,
                 seed: int = 1234) -> DataFrame:
    """Add ``chunk_id`` in ``0..k-1`` with ``k = max(1, rows // row_count)``.

    With a key, the chunk depends only on the key's hash, so equal keys share
    a chunk and reruns agree; a null key goes to chunk 0.  Without a key,
    rows are spread by a seeded random number.
    """
    n = df.count()
    k = max(1, n // row_count)
    if key is None:
        chunk = F.floor(F.rand(seed) * k).cast("int")
    else:
        chunk = F.when(F.col(key).isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(F.col(key)), F.lit(k))).cast("int")
    return df.withColumn("chunk_id", chunk)
