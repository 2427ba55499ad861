"""Near duplicates by weighted Jaccard similarity of word shingles.

A document is the multiset of its runs of five lower-case words. BagMinHash
turns the multiset into a signature: every shingle owns Poisson processes over
weight intervals that double in length, and component i of the signature keeps
the earliest point that fell on i below the shingle's weight. Two documents
agree on a component with the probability of their weighted Jaccard similarity.

Documents that agree on a band of components are candidates; candidates are
compared in full. A bucket is never paired with itself: its members meet its
leader, the member that shares most buckets and so lies near the group's centre.
Members unlike their leader may still be alike among themselves or like other
members. Such pairs must share one of their first shingles when those missing
from the leader come first, so only documents that share one of these meet. Bits
that every shingle flips tell most of them apart before their texts are read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.hashing import WORD_CODES, mix
from shelfmart.llm.key_filter import possible_rows
from shelfmart.llm.shingle_join import parity_bits
from shelfmart.operators.graph import connected_components
from shelfmart.workspace import new_workspace

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
SIGNED_TOGETHER = 30_000  # shingles, few enough for a core's cache
SHARED = SIMILARITY / (1 + SIMILARITY)  # of the weights of two alike documents together
BITS = [f"bits_{i}" for i in range(8)]  # 512 parities of a document's elements
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes in ascending order and how often each occurs.

    A text of fewer than five words is one shingle, one without words has none.
    """
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.fromiter(map(WORD_CODES.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        out = mix(out * _A + codes[i:i + n])
    return np.unique(out, return_counts=True)


def bag_minhash(bags: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Signatures of several multisets: a row each with the earliest point on each of
    ``size`` components, infinite for an empty one."""
    best = np.full((len(bags), size), np.inf)
    going = np.array([i for i, (codes, _) in enumerate(bags) if len(codes)], np.int64)
    horizon = np.array([size * (np.log(size) + 5) / float(bags[i][1].sum()) for i in going])
    while len(going):
        codes, weights = (np.concatenate([bags[i][k] for i in going]) for k in (0, 1))
        lengths = [len(bags[i][0]) for i in going]
        _earliest_points(best, codes, weights, np.repeat(going, lengths), np.repeat(horizon, lengths))
        missing = np.isinf(best[going]).any(1)
        going, horizon = going[missing], 2 * horizon[missing]
    return best


def _earliest_points(best: np.ndarray, codes: np.ndarray, weights: np.ndarray, owner: np.ndarray, horizon: np.ndarray) -> None:
    """Note in ``best`` the points of every shingle's processes up to its owner's horizon."""
    size, flat = np.uint64(best.shape[1]), best.reshape(-1)
    start, length, level = 0, 1, 0
    while len(codes):  # the weights from start to start + length
        seeds = mix(codes + _A * np.arange(level + 1, level + 2, dtype=np.uint64))
        end, weight, row = horizon, weights, owner
        reach, drawn, step = np.zeros(len(seeds)), 0, 1
        while len(seeds):
            draws = mix(seeds[:, None] + _B * np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64))
            gaps = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / length
            gaps[:, 0] += reach
            times = np.cumsum(gaps, 1)
            early, turn = np.nonzero(times < end[:, None])
            place = mix(draws[early, turn] + _C)
            below = start + (place >> np.uint64(32)) % np.uint64(length) < weight[early]
            component = (place & np.uint64(0xFFFFFFFF)) % size
            np.minimum.at(flat, (row[early] * int(size) + component.astype(np.int64))[below], times[early, turn][below])
            on = times[:, -1] < end
            seeds, end, weight, row, reach = seeds[on], end[on], weight[on], row[on], times[on, -1]
            drawn, step = drawn + step, min(max(8, length), 2 * step)
        start, length, level = start + length, max(1, start + length), level + 1
        more = weights > start
        codes, weights, owner, horizon = codes[more], weights[more], owner[more], horizon[more]


def band_codes(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit code per signature and band."""
    parts = signatures.view(np.uint64).reshape(len(signatures), BANDS, ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        out = mix(out * _A + parts[:, :, i])
    return out.view(np.int64)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared weight over joint weight of two multisets; two empty ones are alike."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    joint = int(a[1].sum() + b[1].sum()) - shared
    return shared / joint if joint else 1.0


def _sketch(texts: pd.Series) -> pd.DataFrame:
    rows, bags, waiting = [], [], 0

    def signed() -> list:
        codes = band_codes(bag_minhash([bag for bag, _ in bags], BANDS * ROWS))
        return [(digest, int(bag[1].sum()), bands if len(bag[0]) else bands[:0]) for (bag, digest), bands in zip(bags, codes)]

    for text in texts:
        codes, counts = shingles(text)
        bags.append(((codes, counts), hashlib.md5(codes.tobytes() + counts.astype("<i8").tobytes()).digest()))
        waiting += len(codes)
        if waiting >= SIGNED_TOGETHER:
            rows += signed()
            bags, waiting = [], 0
    return pd.DataFrame(rows + signed(), columns=["digest", "weight", "bands"])


def _sketches(batches):
    for batch in batches:
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), _sketch(batch["text"])], axis=1)


def _elements(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A multiset as a set in ascending order: the n-th occurrence of a shingle has its own code."""
    turn = np.arange(int(weights.sum())) - np.repeat(np.cumsum(weights) - weights, weights)
    return np.sort(mix(np.repeat(codes, weights) + _B * turn.astype(np.uint64)))


def first_elements(member: np.ndarray, leader: np.ndarray) -> np.ndarray:
    """As many elements as two alike documents need to share one, those missing from the leader first."""
    known = np.isin(member, leader, assume_unique=True)
    return np.concatenate([member[~known], member[known]])[:int((1 - SIMILARITY) * len(member) + 1e-6) + 1]


def _with_leader(batches):
    """Whether each member ``b`` is like its leader ``a``, its first elements and the parities of all."""
    last = {}
    for batch in batches:
        rows = []
        for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
            if a not in last:
                leader = shingles(text_a)
                last = {a: (leader, _elements(*leader))}
            leader, known = last[a]
            member = shingles(text_b)
            elements = _elements(*member)
            first = first_elements(elements, known).view(np.int64)
            rows.append((a, b, len(elements), weighted_jaccard(leader, member) >= SIMILARITY, first,
                         *parity_bits(elements, 64 * len(BITS)).tolist()))
        yield pd.DataFrame(rows, columns=["a", "b", "weight", "alike", "first", *BITS])


def _alike(batches):
    """Pairs of texts whose weighted Jaccard similarity reaches the limit."""
    last = {}
    for batch in batches:
        kept = []
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if a not in last:
                last = {a: shingles(text_a)}
            kept.append(weighted_jaccard(last[a], shingles(text_b)) >= SIMILARITY)
        yield batch.loc[kept, ["a", "b"]]


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a")


def _can_be_alike(p: str, q: str) -> Column:
    """Do two documents have enough weight left from a shared element on, if it is their first?"""
    needed = SHARED * (F.col(f"{p}.weight") + F.col(f"{q}.weight")) - 1e-6
    return (F.col(f"{p}.weight") - F.col(f"{p}.at") >= needed) & (F.col(f"{q}.weight") - F.col(f"{q}.at") >= needed)


def _bits_alike(p: str, q: str) -> Column:
    """Do two documents differ in no more parities than alike ones may differ in elements?"""
    unlike = sum((F.bit_count(F.col(f"{p}.{k}").bitwiseXOR(F.col(f"{q}.{k}"))) for k in BITS), F.lit(0))
    return unlike <= (1 - 2 * SHARED) * (F.col(f"{p}.weight") + F.col(f"{q}.weight")) + 1e-6


def _size_class(weight: Column) -> Column:
    return F.floor(F.log(weight) / 0.05)


def _stray_pairs(marks: DataFrame) -> DataFrame:
    """Pairs of different classes, one a stray at least, that share a first element and may be alike.

    The heavier document looks for lighter ones by size class, as far as the
    element's place leaves room for them.
    """
    most = F.least(F.col("weight"), (F.col("weight") - F.col("at")) / SHARED - F.col("weight") + 1e-6)
    heavy = marks.filter(most >= SIMILARITY * F.col("weight") - 1e-6).withColumn(
        "size", F.explode(F.sequence(_size_class(SIMILARITY * F.col("weight")), _size_class(most))))
    light = marks.filter(F.col("weight") - F.col("at") >= 2 * SHARED * F.col("weight") - 1e-6).withColumn(
        "size", _size_class(F.col("weight")))

    def meet(p: DataFrame, q: DataFrame) -> DataFrame:
        same = [F.col(f"p.{k}") == F.col(f"q.{k}") for k in ("leader", "element", "size")]
        return (p.alias("p").join(q.alias("q"), [*same, F.col("p.root") != F.col("q.root"), _can_be_alike("p", "q"),
                                            _bits_alike("p", "q")])
                .select(F.least("p.id", "q.id").alias("a"), F.greatest("p.id", "q.id").alias("b")))

    return meet(heavy.filter("stray"), light).unionByName(meet(heavy.filter("NOT stray"), light.filter("stray")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)``: documents linked by a similarity of 0.8 or more,
    directly or through others, share the smallest ``doc_id`` among them.

    ``docs`` needs a unique ``doc_id`` and ``text``; null counts as empty, and
    texts without words are alike. Equal multisets are compared once.
    """
    spark = docs.sparkSession
    home = new_workspace(spark, "near-duplicates")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    sketches = stored(docs.select("doc_id", "text").mapInPandas(
        _sketches, f"doc_id {kind}, digest binary, weight long, bands array<long>"), "sketches")
    first = sketches.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    rows = first.select("id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(rows.join(shared, "band").withColumn("met", F.sum("n").over(Window.partitionBy("id"))), "members")
    texts = stored(docs.select("doc_id", "text").join(
        members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")

    leaders = members.groupBy("band").agg(F.max(F.struct("met", "id"))["id"].alias("a"))
    pairs = stored(members.join(leaders, "band").select("a", F.col("id").alias("b")).distinct(), "leader-pairs")
    compared = stored(_with_texts(pairs, texts).mapInPandas(
        _with_leader, f"a {kind}, b {kind}, weight long, alike boolean, first array<long>, {', '.join(f'{k} long' for k in BITS)}"), "compared")
    classes = connected_components(compared.filter("alike").select("a", "b")).checkpoint()

    def placed(rows: DataFrame, classes: DataFrame) -> DataFrame:
        """The rows with their documents' classes; strays are those outside their leader's class."""
        return (rows.join(classes.select(F.col("node").alias("id"), "root"), "id", "left")
                .join(classes.select(F.col("node").alias("leader"), F.col("root").alias("main")), "leader")
                .withColumn("root", F.coalesce("root", "id")).withColumn("stray", F.col("root") != F.col("main")).drop("main"))

    def joined(classes: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
        """The classes after a full comparison of more pairs."""
        pairs = stored(pairs.distinct(), f"{name}-pairs")
        wanted = pairs.select(F.xxhash64("a").alias("key")).union(pairs.select(F.xxhash64("b")))
        some = possible_rows(texts.withColumn("key", F.xxhash64("doc_id")), "key", wanted)
        links = stored(_with_texts(pairs, some).mapInPandas(_alike, pairs.schema), f"{name}-links")
        return connected_components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links)).checkpoint()

    # first elements that a stray shares with another class of its group; most elements occur in one document only
    members = stored(placed(compared.select(F.col("a").alias("leader"), F.col("b").alias("id")), classes), "placed")
    mixed = members.join(members.filter("stray").select("leader").distinct(), "leader", "left_semi")
    elements = (compared.withColumnsRenamed({"a": "leader", "b": "id"}).join(mixed, ["leader", "id"])
                .select("leader", "id", "weight", "root", "stray", *BITS, F.posexplode("first").alias("at", "element"))
                .withColumn("key", F.xxhash64("leader", "element")))
    shared = elements.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("stray").alias("stray")).filter(
        "stray AND low != high")
    marks = stored(possible_rows(elements, "key", shared).drop("key"), "marks")

    # strays with a common element meet one of them first, which leaves few classes to pair
    strays = marks.filter("stray")
    heads = strays.groupBy("leader", "element").agg(F.min(F.struct("id", "weight", "at")).alias("h")).select("leader", "element", "h.*")
    near = (strays.alias("p").join(heads.alias("q"), ["leader", "element"])
            .filter((F.col("p.id") != F.col("q.id")) & _can_be_alike("p", "q"))
            .select(F.col("q.id").alias("a"), F.col("p.id").alias("b")))
    classes = joined(classes, near, "head")
    classes = joined(classes, _stray_pairs(placed(marks.drop("root", "stray"), classes)), "stray")

    grouped = first.select("digest", "id").join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("root", "id").alias("class_id"))
    return sketches.select("doc_id", "digest").join(grouped, "digest").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest ``doc_id``.

    Rows are told apart by a stored number of their own, so ids may be null or
    occur again; a row without an id is kept only where its class has no other.
    """
    path = new_workspace(docs.sparkSession, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = (rows.select("_row", "doc_id").join(classes.withColumnRenamed("doc_id", "_row"), "_row")
            .groupBy("class_id").agg(F.min(order)["_row"].alias("_row")).select("_row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")
