"""k-means with whole numbers, sped up by distances to fixed pivots (LAESA).

Each vector's distances to a few pivots are worked out once and stored beside it. In
a round only the centroids are measured against the pivots. By the triangle
inequality, a vector is at least as far from a centroid as their distances to any
pivot differ, which rules most centroids out; the others get their exact distance.
All sums are of whole numbers, so the result doesn't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.workspace import new_workspace

SCALE = 1024
PIVOTS = 16
PIVOT_SAMPLE = 1000
FARTHEST = 2**27  # so that squared distances of up to 64 components fit into 64 bits


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``(vec_id, vector)``: complete, finite vectors as whole numbers floor(1024 * x).

    Vectors of another length, or with a null or non-finite component, are left out.
    Components beyond 2^27 count as 2^27.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-FARTHEST), F.least(
        F.lit(FARTHEST), F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x.cast("double") * SCALE))))).cast("int"))
    return vectors.filter((F.size("embedding") == dimensions) & sound).select("vec_id", whole.alias("vector"))


def seed_order(seed: int) -> list[Column]:
    """Order of the vectors by a hash of their ids; those without an id come last."""
    return [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), F.col("vector")]


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def far_apart(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` vectors, each the farthest from those before it."""
    chosen, nearest = [0], squared_distances(sample, sample[0])
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(sample, sample[chosen[-1]]))
    return sample[chosen]


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the lowest number of equally near ones, and the squared distance."""
    between = np.sqrt(squared_distances(centroids[:, None], pivots[None]).astype(np.float64))
    bounds = np.abs(to_pivots[:, None] - between[None]).max(2)
    bounds = np.maximum(0, bounds * (1 - 1e-9) - 1e-6) ** 2 * (1 - 1e-9)  # never above the exact distance
    cluster = bounds.argmin(1)
    distance = squared_distances(vectors, centroids[cluster])
    for number, centroid in enumerate(centroids):
        open_ = np.nonzero((bounds[:, number] <= distance) & (cluster != number))[0]
        exact = squared_distances(vectors[open_], centroid)
        better = (exact < distance[open_]) | ((exact == distance[open_]) & (number < cluster[open_]))
        cluster[open_[better]], distance[open_[better]] = number, exact[better]
    return cluster, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def pivot_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` of every sound vector.

    The first centroids are the vectors whose ids have the smallest hashes, fewer than
    ``k`` if there are fewer vectors. A round assigns every vector to its nearest
    centroid and moves each centroid to the floor of its vectors' mean; one without
    vectors stays. Rows with equal ids count each.
    """
    spark, home = vectors.sparkSession, new_workspace(vectors.sparkSession, "clusters")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    whole = whole_vectors(vectors, dimensions)
    sample = np.array([r.vector for r in whole.orderBy(*seed_order(seed)).limit(max(k, PIVOT_SAMPLE)).collect()], np.int64).reshape(-1, dimensions)
    if not len(sample):
        return whole.select("vec_id", *[F.lit(0).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"))], F.col("vector").cast("array<long>").alias("centroid"))
    centroids, pivots = sample[:k], far_apart(sample, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), dimensions).astype(np.int64)
            far = np.sqrt(np.stack([squared_distances(rows, p) for p in pivots], 1).astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(pivots), far.ravel())],
                ["vec_id", "vector", "to_pivots"])

    whole.mapInArrow(measure, f"vec_id {kind}, vector array<int>, to_pivots array<double>").write.parquet(f"{home}/table")
    table = spark.read.parquet(f"{home}/table")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _matrix(batch.column("vector"), dimensions).astype(np.int64)
        return rows, *nearest_centroids(rows, _matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)

    def sums(centroids: np.ndarray) -> Callable:
        """Component sums and sizes of the clusters within a task, the size as the component after the last."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimensions + 1), np.int64)
            for batch in batches:
                rows, cluster, _ = assigned(batch, centroids)
                for number in np.unique(cluster):
                    mine = rows[cluster == number]
                    total[number] += [*mine.sum(0), len(mine)]
            place = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (*place, total)], ["cluster", "component", "total"])
        return add

    for _ in range(rounds):
        total = np.zeros((len(centroids), dimensions + 1), np.int64)
        found = table.mapInArrow(sums(centroids), "cluster int, component int, total long")
        for cluster, component, value in found.groupBy("cluster", "component").agg(F.sum("total")).collect():
            total[cluster, component] = value
        full = total[:, -1] > 0
        moved = centroids.copy()
        moved[full] = total[full, :-1] // total[full, -1:]
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    table.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long").write.parquet(f"{home}/assigned")
    result = spark.read.parquet(f"{home}/assigned")
    inertia = {r["cluster"]: r["inertia"] for r in result.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = spark.createDataFrame([(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return result.join(F.broadcast(summary), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
