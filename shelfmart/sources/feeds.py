"""Exported JSON feed files.

Scrapers export one JSON array per file named ``<yyyyMMdd>-<batch>.json``;
the exporter here writes JSON Lines into ``scrape_date=`` folders.  Both are
read with a declared schema (no inference pass) and malformed records go to
a quarantine output instead of the main one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RECORD_START = re.compile(r'(?:^|[\[,\n])\s*(?=\{\s*")')


def split_records(text: str) -> list[str]:
    """The records of a JSON array that doesn't parse as a whole, broken ones as they are.

    A record that can't be read ends where the next one starts: at a ``{"`` after
    a comma, a bracket or a line end, which inside a JSON text value would be escaped.
    """
    decode, out, at = json.JSONDecoder().raw_decode, [], 0
    while at < len(text):
        if text[at] in "[], \t\r\n":
            at += 1
            continue
        try:
            end = decode(text, at)[1]
        except (ValueError, RecursionError):
            following = _RECORD_START.search(text, at + 1)
            end = following.start() if following else len(text)
        out.append(text[at:end].rstrip())
        at = end
    return out


def _pieces(value: str) -> F.Column:
    """The elements of a JSON array's text; only files that don't parse as a whole go through Python."""
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else split_records(t))

    whole = F.from_json(F.col(value), T.ArrayType(T.StringType()))
    return F.coalesce(whole, split(F.when(whole.isNull(), F.col(value))))


def parse_records(raw: DataFrame, schema: T.StructType, multi_line: bool) -> tuple[DataFrame, DataFrame]:
    """Split feed text in column ``value`` into ``(records, quarantine)``, batch or stream.

    A row is a whole file if ``multi_line``, else a line. Records have the declared
    fields, the quarantine the text ``raw`` of whatever isn't a JSON object; the
    other columns stay in both.
    """
    kept = [c for c in raw.columns if c != "value"]
    if multi_line:
        pieces = raw.select(*kept, F.explode(_pieces("value")).alias("raw"))
    else:
        pieces = raw.select(*kept, F.col("value").alias("raw")).where(F.trim(F.col("value")) != "")
    is_object = F.coalesce(F.json_object_keys(F.col("raw")).isNotNull(), F.lit(False))
    records = pieces.where(is_object).select(*kept, F.from_json(F.col("raw"), schema).alias("r")).select(*kept, "r.*")
    return records, pieces.where(~is_object)


def file_date(name_col: str | F.Column) -> F.Column:
    """The ``yyyyMMdd`` date before the first ``-`` of a feed file name."""
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    return F.to_date(F.try_to_timestamp(F.substring_index(c, "-", 1), F.lit("yyyyMMdd")))


def _scrape_day() -> F.Column:
    """A file's day: its ``scrape_date=`` folder, else the date in its name."""
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/scrape_date=(\d{4}-\d{2}-\d{2})/", 1)
    return F.coalesce(folder.try_cast("date"), file_date(F.col("_metadata.file_name")))


def read_json_feed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   multi_line: bool = True, day_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read feed files; return ``(records, quarantine)``.

    ``records`` has ``file_name`` and the declared fields (text read as
    declared, no inference pass; unknown fields ignored, missing ones null).
    ``quarantine`` holds ``(file_name, raw)`` for every record that is not a
    valid JSON object.  One bad record never takes its neighbours with it,
    also in an array that it breaks or that ends too early.
    With ``day_col``, records carry their file's day in that column.
    """
    reader = spark.read.option("pathGlobFilter", "*.json").option("recursiveFileLookup", True)
    src = list(paths) if not isinstance(paths, str) else paths
    origin = [F.col("_metadata.file_name").alias("file_name")] + ([_scrape_day().alias(day_col)] if day_col else [])
    raw = reader.text(src, wholetext=multi_line).select(*origin, "value")
    records, quarantine = parse_records(raw, schema, multi_line)
    return records, quarantine.select("file_name", "raw")


def scan_feed_files(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, quarantine_path: str,
                    multi_line: bool = True, day_col: str | None = None) -> DataFrame:
    """Read feed files, write the malformed records with their file names to
    ``quarantine_path`` (appending), and return the well-formed records."""
    records, quarantine = read_json_feed(spark, paths, schema, multi_line, day_col)
    quarantine.write.mode("append").parquet(quarantine_path)
    return records


def group_by_file_date(feeds: DataFrame, name_col: str = "feed_file") -> DataFrame:
    """Per ``(source, file_date)``: distinct files and records."""
    return feeds.groupBy("source", file_date(name_col).alias("file_date")).agg(
        F.countDistinct(name_col).alias("files"), F.count(F.lit(1)).alias("records"))


def write_json_feed(records: DataFrame, root: str, items_per_file: dict[str, int],
                    ts_cols: Sequence[str] = ("created_at",)) -> None:
    """Write records as JSON Lines, one folder per shop and scrape day, at
    most ``items_per_file[shop]`` records per file.  Timestamps are written
    as ``yyyy-MM-dd HH:mm:ss`` text so the staging job reads them back."""
    out = records.withColumns({
        c: F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss") for c in ts_cols if c in records.columns})
    for shop, cap in items_per_file.items():
        (out.where(F.col("source") == shop).drop("source")
         .write.mode("overwrite").option("maxRecordsPerFile", cap)
         .partitionBy("scrape_date").json(f"{root.rstrip('/')}/source={shop}"))
