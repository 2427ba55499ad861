"""Document quality, scored by gradient-boosted trees over text statistics.

Trees are grown on histograms of binned statistics and stored as flat arrays,
all of the same depth, so that a batch of documents walks all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.llm.labelled import labelled_sample
from shelfmart.llm.statistics import shape_features


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf.

    Node i has the children 2i+1 and 2i+2; a value above the threshold goes right.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        if len(self.feature):
            trees = np.arange(len(self.feature))
            node = np.zeros((len(x), len(trees)), np.int64)
            inner = self.feature.shape[1]
            while node[0, 0] < inner if len(x) else False:
                above = np.take_along_axis(x, self.feature[trees, node], 1) > self.threshold[trees, node]
                node = 2 * node + 1 + above
            total += self.value[trees, node - inner].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _best_splits(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, node: np.ndarray, n_nodes: int, n_bins: int,
                 ridge: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Feature and highest left bin of the best split of each node of a level."""
    gain = np.zeros((n_nodes, bins.shape[1], n_bins))
    for f in range(bins.shape[1]):
        cell = node * n_bins + bins[:, f]
        g, h = (np.bincount(cell, w, n_nodes * n_bins).reshape(n_nodes, n_bins).cumsum(1) for w in (slope, curve))
        all_g, all_h = g[:, -1:], h[:, -1:]
        gain[:, f] = g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
        gain[:, f][(h < least) | (all_h - h < least)] = 0
    best = gain.reshape(n_nodes, -1).argmax(1)
    useless = gain.reshape(n_nodes, -1).max(1) <= 1e-9
    feature, split = best // n_bins, best % n_bins
    split[useless] = n_bins - 1
    return feature, split


def grow(x: np.ndarray, y: np.ndarray, weights: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1,
         n_bins: int = 64, ridge: float = 1.0, least: float = 2.0) -> BoostedTrees:
    """Boost trees on the logistic loss; with one class only, the start value alone answers."""
    y = np.asarray(y, float)
    share = weights / max(1e-9, weights.mean()) if len(y) else weights
    prior = (float((share * y).sum()) + 0.5) / (float(share.sum()) + 1) if len(y) else 0.5
    start = float(np.log(prior / (1 - prior)))
    inner = 2**depth - 1
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, n_bins)[1:-1])) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], 1)
    # the threshold of bin b: values up to edge b are in bins 0 to b
    limit = np.full((x.shape[1], n_bins), np.inf)
    for f, e in enumerate(edges):
        limit[f, :len(e)] = e
    total, out = np.full(len(y), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = share * (p - y), share * p * (1 - p)
        node = np.zeros(len(y), np.int64)
        features, thresholds = [], []
        for level in range(depth):
            feature, split = _best_splits(bins, slope, curve, node, 2**level, n_bins, ridge, least)
            features.append(feature)
            thresholds.append(limit[feature, split])
            node = 2 * node + (bins[np.arange(len(y)), feature[node]] > split[node])
        g, h = (np.bincount(node, w, inner + 1) for w in (slope, curve))
        value = -rate * g / (h + ridge)
        total += value[node]
        out.append((np.concatenate(features), np.concatenate(thresholds), value))
    return BoostedTrees(*(np.stack(part) for part in zip(*out)), start)


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([shape_features(t) for t in texts]) if len(texts) else np.zeros((0, 1))


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 10_000) -> BoostedTrees:
    """Fit on the statistics of at most ``per_class`` documents of either class
    of ``labels.quality``; the statistics are computed where the texts are.
    Without labelled documents, every text gets the probability 0.5."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_features(texts)))

    sample, weights = labelled_sample(docs, labels, "quality", per_class)
    rows = sample.select("doc_id", "label", features("text").alias("x")).toPandas().sort_values("doc_id")
    x = np.array(rows["x"].tolist()).reshape(len(rows), -1 if len(rows) else 1)
    return grow(x, rows["label"].to_numpy(), rows["label"].map(weights).to_numpy(float))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Probability between 0 and 1 that a text is of good quality; null scores as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.probability(_features(texts)), dtype="float64")

    return F.pandas_udf(score, T.DoubleType())(text)
