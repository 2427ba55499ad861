"""Benchmark passages inside documents, by a prefix-filtered set join.

A benchmark item is cut into windows of ten words, a window into shingles of up
to three words. A document that holds a window holds its rarest shingle, so
that one is joined; its place then fixes where the window must begin, which
must lie inside the document. The window is there if every other shingle of it
stands at its own place as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.hashing import WORD_CODES, mix
from shelfmart.llm.key_filter import split_rows
from shelfmart.workspace import new_workspace

WINDOW, SHINGLE = 10, 3
BITS = 24
_OTHER = bytes(c for c in range(128) if not chr(c).isalnum())
_TABLE = bytes.maketrans(bytes(range(65, 91)) + _OTHER, bytes(range(97, 123)) + b" " * len(_OTHER))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and anything beyond ASCII, with A to Z in lower case."""
    return (text or "").encode().translate(_TABLE).split()


def _shingle_codes(codes: np.ndarray, length: int) -> np.ndarray:
    n = len(codes) - length + 1
    out = np.full(max(0, n), length, np.uint64)
    for i in range(length if n > 0 else 0):
        out = mix(out * _STEP + codes[i:i + n])
    return out


def _word_codes(text: str | None) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(WORD_CODES.__getitem__, found), np.uint64, len(found))


def _windows(batches):
    """``(item_id, window, length, offset, code)``: the shingles of each window."""
    for batch in batches:
        rows = []
        for item, text in zip(batch["item_id"], batch["text"]):
            codes = _word_codes(text)
            length = min(WINDOW, len(codes))
            size = min(SHINGLE, length)
            for start in range(len(codes) - length + 1 if length else 0):
                inside = codes[start:start + length]
                name = int(_shingle_codes(inside, length)[0]) - 2**63
                rows += [(item, name, length, i, int(c)) for i, c in enumerate(_shingle_codes(inside, size).view(np.int64))]
        yield pd.DataFrame(rows, columns=["item_id", "window", "length", "offset", "code"]).astype({"item_id": batch["item_id"].dtype})


def _finder(bitmap: np.ndarray, lengths: list[int]):
    """Reads texts for shingles that the bitmap of benchmark shingles may hold."""

    @F.pandas_udf("n_words long, places array<long>, codes array<long>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            codes, places, found = _word_codes(text), [], []
            for length in lengths:
                all_codes = _shingle_codes(codes, length)
                bit = all_codes >> np.uint64(64 - BITS)
                at = np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                places.append(at)
                found.append(all_codes[at].view(np.int64))
            rows.append((len(codes), np.concatenate(places or [[]]).astype(np.int64), np.concatenate(found or [[]]).astype(np.int64)))
        return pd.DataFrame(rows, columns=["n_words", "places", "codes"])

    return find


def _bitmap(codes: DataFrame) -> np.ndarray:
    """2^24 bits, set where a code begins with their number: 2 MB whatever the benchmark's size."""
    place = codes.select(F.expr(f"shiftrightunsigned(code, {64 - BITS})").alias("bit"))
    parts = place.groupBy(F.expr("bit div 32768").alias("part")).agg(
        F.expr("bitmap_construct_agg(bit % 32768)").alias("bits")).collect()
    out = np.zeros(2**BITS // 8, np.uint8)
    for part in parts:
        out[part["part"] * 4096:(part["part"] + 1) * 4096] = np.frombuffer(part["bits"], np.uint8)
    return out


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, item_ids)`` for every document.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``item_ids`` lists the items with such windows as text in text order. Null
    texts have no words; items without an id hit words but are not listed.
    Every row counts by itself, also where ``doc_id`` is null or occurs again.
    """
    spark = docs.sparkSession
    home = new_workspace(spark, "benchmark-overlap")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").repartition(8)
    items.mapInPandas(_windows, "item_id string, window long, length int, offset int, code long").write.parquet(f"{home}/windows")
    windows = spark.read.parquet(f"{home}/windows")
    shingles = windows.select("window", "length", "offset", "code").distinct()
    lengths = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]
    finder = _finder(_bitmap(windows), sorted(lengths))
    docs.select("doc_id", finder("text").alias("f")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "f.*").write.parquet(f"{home}/found")
    found = spark.read.parquet(f"{home}/found")
    places = (found.filter(F.size("codes") > 0)
              .select("row", "n_words", F.explode(F.arrays_zip("places", "codes")).alias("p"))
              .select("row", "n_words", F.col("p.places").alias("place"), F.col("p.codes").alias("code")))

    # the rarest shingle over all documents; one that never occurs rules its window out
    counts = places.groupBy("code").count()
    ranked = shingles.join(counts, "code", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    rarest = ranked.groupBy("window", "length").agg(F.min(F.struct("count", "code", "offset")).alias("r")).filter("r.count > 0")
    starts = (places.join(rarest.select("window", "length", F.col("r.code").alias("code"), F.col("r.offset").alias("offset")), "code")
              .select("row", "window", "length", "n_words", (F.col("place") - F.col("offset")).alias("start"))
              .filter("start >= 0 AND start + length <= n_words").drop("n_words"))
    wanted = (starts.join(shingles.select("window", "offset", "code"), "window")
              .select("row", "window", "length", "start", "code", (F.col("start") + F.col("offset")).alias("place")))
    hits = (wanted.join(places.select("row", "place", "code"), ["row", "place", "code"])
            .groupBy("row", "window", "length", "start").count()
            .filter(F.col("count") == F.col("length") - F.least("length", F.lit(SHINGLE)) + 1))
    hits.write.parquet(f"{home}/hits")
    hits = spark.read.parquet(f"{home}/hits")

    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (hits.select("row", "start", "length").distinct()
               .withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
               .groupBy("row").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "reached"))).alias("n_hit")))
    names = windows.select("window", "item_id").filter("item_id IS NOT NULL").distinct()
    listed = (hits.select("row", "window").distinct().join(names, "window")
              .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (found.select("row", "doc_id", "n_words").join(covered, "row", "left").join(listed, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("n_items", F.size("item_ids").cast("long")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window.

    Only texts that may be among those with one are shuffled, to be compared with them.
    """
    digest = F.sha2("text", 256)  # a text decides alone, whatever its id
    found = benchmark_overlap(docs.select(digest.alias("doc_id"), "text"), benchmark)
    path = new_workspace(docs.sparkSession, "contaminated")
    found.filter("n_hit > 0").select(F.col("doc_id").alias("_digest")).distinct().write.parquet(path)
    hit = docs.sparkSession.read.parquet(path)
    doubtful, clean = split_rows(docs.withColumn("_digest", digest).withColumn("_key", F.xxhash64("_digest")), "_key",
                                 hit.select(F.xxhash64("_digest").alias("_key")))
    return clean.unionByName(doubtful.join(hit, "_digest", "left_anti")).drop("_digest", "_key")
