"""Connected components of an undirected graph given as an edge table.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into
a star around its smallest node in O(log^2 n) rounds, each a few joins and
aggregations.  Each round's edges are checkpointed to the shared folder so
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.workspace import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.join(low, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    up = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a") != F.col("b"))
    low = up.groupBy("a").agg(F.min("b").alias("m"))
    spokes = up.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    hubs = low.select("a", F.col("m").alias("b"))
    return spokes.unionByName(hubs).where(F.col("a") != F.col("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and combined hash of distinct edges: equal only for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edge table ``(a, b)``, root
    being the smallest node of its component.  Runs until a round changes nothing."""
    shared_dir(edges.sparkSession)
    known = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct()
    nodes = known.select(F.col("a").alias("node")).unionByName(known.select(F.col("b").alias("node"))).distinct()
    cur = known.where(F.col("a") != F.col("b")).checkpoint()
    before, after = None, _fingerprint(cur)
    while before != after:
        cur = _small_star(_large_star(cur)).checkpoint()
        before, after = after, _fingerprint(cur)
    parent = cur.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).groupBy(
        "node").agg(F.min("root").alias("root"))
    return nodes.join(parent, "node", "left").select(
        "node", F.coalesce(F.col("root"), F.col("node")).alias("root"))
