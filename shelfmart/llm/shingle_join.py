"""Exact self-join of documents by the Jaccard similarity of their word shingles.

A document is the set of its runs of three words. All shingles have one common
order, rare ones first. Two alike documents miss few of each other's shingles, so
the first few of one must hold some of the other's. A rare shingle among them is
indexed alone. Common ones would bring too many documents together, so these are
indexed in pairs, for which the part that is looked at grows a little: of the
common shingles in one group at least two must be shared, and one of each group
may be missing besides. Documents that share an entry are compared in full.

A large group of near copies shares its entries. Its members first meet one leader,
the member with the fewest shingles of its own, and only documents that are not yet
in one component meet each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.hashing import WORD_CODES, mix
from shelfmart.llm.key_filter import possible_rows
from shelfmart.operators.graph import connected_components
from shelfmart.workspace import new_workspace

WORDS = 3
PERCENT = 90
COUNTERS = 1 << 16  # shingles are counted together by a part of their hash, so that the table of counts has a fixed size
PARITY = [f"parity_{i}" for i in range(4)]
LARGE, LARGE_BITS = 500, 4096  # sets too large for 256 bits to tell apart, and their number of bits
LEAST = 9  # smaller sets have no others within the limit, only equal ones
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_A = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None) -> np.ndarray:
    """Codes of the distinct shingles in ascending order; a text of fewer than three words is one."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(WORD_CODES.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    out = codes[:n]
    for i in range(1, min(WORDS, len(words))):
        out = out * _A + codes[i:i + n]
    return np.unique(out)


def counter_of(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(48)).astype(np.int64)


def common_classes(counts: np.ndarray) -> np.ndarray:
    """0 for counters that chance explains, else 1 and more for every doubling of the count."""
    usual = max(1.0, float(np.median(counts)))
    limit = usual + 10 * np.sqrt(usual) + 20
    return np.where(counts <= limit, 0, 1 + np.log2(np.maximum(counts, 1) / limit)).astype(np.uint8)


def _needed(a: int, b: int) -> int:
    """Least number of shared shingles of two alike sets of these sizes."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def index_entries(codes: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A set's index entries, by the class of each shingle, and how many of its shingles must be missing from another set
    before the entry can be the first that both share.

    Common shingles are paired within groups. There are more groups for larger sets, and a
    set near a limit has the entries of both sides.
    """
    if len(codes) < LEAST:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    size = len(codes)
    missing = size - _needed(size, -(-PERCENT * size // 100))
    rare = codes[kind == 0]
    alone = rare[:missing + 1]
    entries, places = [alone], [np.arange(len(alone))]
    if len(rare) <= missing:
        common = codes[kind > 0]
        common = common[np.argsort(kind[kind > 0], kind="stable")]
        for level in {size.bit_length(), (100 * size // PERCENT).bit_length()}:
            group = (common >> np.uint64(20)) % np.uint64(1 << max(0, level - 6))
            order = np.argsort(group, kind="stable")
            again = np.zeros(len(common), bool)
            again[order[1:]] = group[order[1:]] == group[order[:-1]]
            before = len(rare) + np.cumsum(again) - again
            order = order[before[order] <= missing]
            step = 1
            while True:
                first, last = order[:-step], order[step:]
                same = group[first] == group[last]
                if not same.any():
                    break
                first, last = first[same], last[same]
                entries.append(mix(mix(common[first] ^ np.uint64(level << 56)) + common[last]))
                places.append(before[last])
                step += 1
    return np.concatenate(entries).view(np.int64), np.concatenate(places).astype(np.int32)


def parity_bits(codes: np.ndarray, n_bits: int = 256) -> np.ndarray:
    """Bits, each the parity of a part of the codes: sets that differ in n shingles differ in n bits at most."""
    odd = np.bincount(((codes >> np.uint64(8)) & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 500):
            some = np.concatenate([shingle_set(text) for text in batch["text"].iloc[at:at + 500]])
            counts += np.bincount(counter_of(some), minlength=COUNTERS)
    used = np.nonzero(counts)[0]
    yield pd.DataFrame({"counter": used, "n": counts[used]})


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many documents hold the shingles of each counter, over all documents."""
    counts = np.zeros(COUNTERS, np.int64)
    found = docs.select("text").mapInPandas(_count, "counter long, n long").groupBy("counter").agg(F.sum("n"))
    for counter, n in found.collect():
        counts[counter] = n
    return counts


def _can_link(p: str, q: str) -> Column:
    """Are the bits of two sets alike enough?"""
    unlike = sum((F.bit_count(F.col(f"{p}.{k}").bitwiseXOR(F.col(f"{q}.{k}"))) for k in PARITY), F.lit(0))
    return (100 + PERCENT) * unlike <= (100 - PERCENT) * (F.col(f"{p}.size") + F.col(f"{q}.size"))


def _early_enough(p: str, q: str) -> Column:
    """Is the entry early enough in both sets for it to be the first that they share?"""
    left = F.least(F.col(f"{p}.size") - F.col(f"{p}.place"), F.col(f"{q}.size") - F.col(f"{q}.place"))
    return (100 + PERCENT) * left >= PERCENT * (F.col(f"{p}.size") + F.col(f"{q}.size"))


def _unlike(x: Column, y: Column) -> Column:
    """In how many bits do two arrays of numbers differ?"""
    return F.aggregate(F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, b: n + b)


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / np.log(100 / PERCENT))


def _size_bit(step: int) -> Column:
    """A bit for the size's class, or one so many classes on; alike sets are two classes apart at most."""
    return F.expr(f"shiftleft(1L, cast(pmod(floor(ln(size) / 0.053) + {step}, 64) as int))")


def _has_partner() -> Column:
    """May another set of the entry be of a like size? ``sizes`` and ``odd`` say which classes occur, and which an odd number of times."""
    near = reduce(Column.bitwiseOR, [_size_bit(step) for step in (-2, -1, 1, 2)])
    return ((F.col("sizes").bitwiseAND(near) != 0) | (F.col("odd").bitwiseAND(_size_bit(0)) == 0) | (F.col("n") > F.bit_count("sizes")))


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose sets reach the limit."""
    for batch in batches:
        kept = []
        for x, y in zip(batch["set_a"], batch["set_b"]):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            shared = len(x) + len(y) - len(np.union1d(x, y))
            kept.append(shared >= _needed(len(x), len(y)))
        yield batch.loc[kept, ["a", "b"]]


def shingle_components(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs``.

    Documents are linked where their sets share 90 percent of all their shingles;
    ``component_id`` is the smallest ``doc_id`` that links reach. A text without
    words, or null, has no shingle and is linked with nothing. Rows with equal or
    missing ids are told apart; a missing id is never the smallest one.
    """
    spark = docs.sparkSession
    home = new_workspace(spark, "shingle-join")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    classes = common_classes(shingle_counts(docs))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            kinds = [classes[counter_of(s)] for s in sets]
            entries, places = zip(*map(index_entries, sets, kinds)) if sets else ((), ())
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "size": [len(s) for s in sets],
                "own": [int((k == 0).sum()) for k in kinds],
                **dict(zip(PARITY, np.array([parity_bits(s) for s in sets], np.int64).reshape(-1, len(PARITY)).T)),
                "bits": [parity_bits(s, LARGE_BITS) if len(s) > LARGE else s[:0].view(np.int64) for s in sets],
                "digest": [hashlib.md5(s.tobytes()).digest() for s in sets], "entries": entries, "places": places})

    sketches = stored(docs.mapInPandas(
        sketch, f"doc_id {kind}, text_key long, size long, own long, {', '.join(f'{k} long' for k in PARITY)}, "
                "bits array<long>, digest binary, entries array<long>, places array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "sketches")
    # equal sets are one node
    nodes = stored(sketches.groupBy("digest").agg(F.min("row").alias("node")), "nodes")
    marks = sketches.withColumnRenamed("row", "node").join(nodes.select("node"), "node", "left_semi").select(
        "node", "size", "own", F.explode(F.arrays_zip("entries", "places")).alias("e")).select(
        "node", "size", "own", F.col("e.entries").alias("entry"), F.col("e.places").alias("place"))
    there = _size_bit(0)
    shared = marks.groupBy("entry").agg(F.count("*").alias("n"), F.bit_or(there).alias("sizes"), F.bit_xor(there).alias("odd")).filter("n > 1")
    members = stored(marks.join(shared, "entry").filter(_has_partner()).drop("n", "sizes", "odd"), "members")

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "codes": [shingle_set(t).tobytes() for t in batch["text"]]})

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are alike, by their whole sets."""
        p, q = (sketches.select(F.col("row").alias(k), F.col("size").alias(f"size_{k}"), F.col("bits").alias(f"bits_{k}")) for k in "ab")
        told_apart = ((F.size("bits_a") > 0) & (F.size("bits_b") > 0)
                      & ((100 + PERCENT) * _unlike(F.col("bits_a"), F.col("bits_b")) > (100 - PERCENT) * (F.col("size_a") + F.col("size_b"))))
        pairs = stored(pairs.distinct().join(p, "a").join(q, "b").filter(~told_apart).select("a", "b"), f"{name}-pairs")
        wanted = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
        rows = sketches.join(wanted, "row", "left_semi").select(F.col("row").alias("node"), "doc_id", "text_key")
        same = [docs["doc_id"].eqNullSafe(rows["doc_id"]), docs["text_key"].eqNullSafe(rows["text_key"])]
        sets = stored(possible_rows(docs, "text_key", rows).join(rows, same).select("node", "text").dropDuplicates(["node"]).mapInPandas(
            to_sets, "node long, codes binary"), f"{name}-sets")
        left = sets.select(F.col("node").alias("a"), F.col("codes").alias("set_a"))
        right = sets.select(F.col("node").alias("b"), F.col("codes").alias("set_b"))
        return stored(pairs.join(right, "b").join(left, "a").mapInPandas(_linked, "a long, b long"), name)

    # every document meets one leader
    heads = members.groupBy("entry").agg(F.min(F.struct("own", "node", "size", "place")).alias("leader"))
    led = members.alias("m").join(heads, "entry").filter((F.col("leader.node") != F.col("node")) & _early_enough("m", "leader"))
    bits = sketches.select(F.col("row").alias("node"), "size", *PARITY)
    pairs = led.groupBy("node").agg(F.min("leader")["node"].alias("a")).withColumnRenamed("node", "b")
    first = links(pairs.join(bits.alias("p"), F.col("p.node") == F.col("a")).join(bits.alias("q"), F.col("q.node") == F.col("b"))
                  .filter(_can_link("p", "q")).select("a", "b"), "first-links")
    roots = stored(connected_components(first), "first-roots")

    # then those not linked with an entry's leader meet all others there, the larger set looking for the smaller
    about = (bits.drop("size").join(roots, "node", "left").join(first.select(F.col("a").alias("led_by"), F.col("b").alias("node")), "node", "left")
             .select("node", F.coalesce("root", "node").alias("root"), F.coalesce("led_by", "node").alias("led_by"), *PARITY))
    placed = members.drop("own").join(about, "node").join(heads.select("entry", F.col("leader.node").alias("leader")), "entry").withColumn(
        "stray", (F.col("led_by") != F.col("leader")) & (F.col("node") != F.col("leader"))).drop("led_by", "leader")
    room = F.floor(((100 + PERCENT) * (F.col("size") - F.col("place")) - PERCENT * F.col("size")) / PERCENT)
    least, most = F.ceil(F.col("size") * PERCENT / 100), F.least(F.col("size"), room)
    larger = placed.filter(most >= least).withColumn("side", (~F.col("stray")).cast("int")).withColumn(
        "near_size", F.explode(F.sequence(_size_class(least), _size_class(most))))
    smaller = placed.filter((100 + PERCENT) * (F.col("size") - F.col("place")) >= 2 * PERCENT * F.col("size")).withColumn(
        "side", F.explode(F.when(F.col("stray"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))).withColumn(
        "near_size", _size_class(F.col("size")))
    others = larger.drop("stray").alias("p").join(smaller.drop("stray").alias("q"), [
        *[F.col(f"p.{k}") == F.col(f"q.{k}") for k in ("entry", "near_size", "side")], F.col("p.root") != F.col("q.root"),
        F.col("p.size") >= F.col("q.size"), _early_enough("p", "q"), _can_link("p", "q")]).select(
        F.least("p.node", "q.node").alias("a"), F.greatest("p.node", "q.node").alias("b"))
    roots = stored(connected_components(first.unionByName(links(others, "other-links"))), "roots")

    named = nodes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
    found = sketches.select("doc_id", "size", "digest").join(named, "digest")
    smallest = found.filter("size > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))
