"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """At most ``per_class`` documents of either class, chosen by a hash of
    their id, and how many labelled rows each sampled row of a class stands for.

    Only ids and labels are sorted to choose; the texts are then read for the
    chosen ids alone. Rows without a label of 0 or 1 are left out.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .filter("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"]))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    weights = {k: max(1.0, n / per_class) for k, n in counts.items()}
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), weights
