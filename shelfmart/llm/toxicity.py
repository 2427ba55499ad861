"""Toxic text, told apart by how well two dictionaries compress it.

One zstandard dictionary holds the frequent words of ordinary text, the other
also the stems of toxic text that ordinary text lacks. Each window of a
document (a word, or a piece of a very long one) is compressed with both; the
bytes that the toxic dictionary saves over the ordinary one are counted per
document, and a logistic curve fitted on the labels turns the counts into a
probability.

Windows are as short as a word so that equal windows are compressed once per
worker. Every byte is first replaced by a three-byte code of itself and the
three bytes before it. A few letters then outweigh the few bytes that a match
itself costs, and ordinary syllables do not add up to a toxic stem.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
import zstandard as zs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.llm.labelled import labelled_sample

WINDOW = 32
GRAM = 6
SAVED = np.array([2, 4, 6, 8, 12, 16])
BEFORE = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WINDOWS = 400_000
_TOGETHER = 10_000  # windows that are coded at once, which bounds the memory for it


def windows(text: str | None) -> list[str]:
    """The words of a text in lower case, cut after ``WINDOW`` characters."""
    words = (text or "").lower().split()
    if max(map(len, words), default=0) <= WINDOW:
        return words
    return [w[i:i + WINDOW] for w in words for i in range(0, len(w), WINDOW)]


def _spread(texts: list[str]) -> list[bytes]:
    """Every text with its bytes coded to three each, all texts in one go."""
    plain = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(bytes(BEFORE) + x for x in plain), np.uint8).astype(np.uint64)
    n = len(data) - BEFORE
    codes = np.zeros(n, np.uint64)
    for i in range(BEFORE + 1):
        codes = (codes + data[i:i + n] + np.uint64(1)) * _STEP
        codes ^= codes >> np.uint64(29)
    coded = codes.astype("<u8").view(np.uint8).reshape(n, 8)[:, 3:6].tobytes()
    starts = accumulate((len(x) + BEFORE for x in plain), initial=0)
    return [coded[3 * at:3 * (at + len(x))] for at, x in zip(starts, plain)]


def _grams(window: str) -> set[str]:
    padded = " " + window
    return {padded[i:i + GRAM] for i in range(max(1, len(padded) - GRAM + 1))}


def _stem(window: str, marked: set[str]) -> str:
    """The part of a window from its first to its last marked run of letters."""
    padded = " " + window
    at = [i for i in range(max(1, len(padded) - GRAM + 1)) if padded[i:i + GRAM] in marked]
    return padded[at[0]:at[-1] + GRAM].strip()


def _content(words: Counter, size: int) -> bytes:
    """The most frequent words up to ``size`` coded bytes, the most frequent last."""
    kept, used = [], 0
    for w, _ in words.most_common():
        coded = _spread([" " + w])[0]
        if used + len(coded) > size:
            break
        kept.append(coded)
        used += len(coded)
    return b"".join(reversed(kept)) + _spread([" " * 8])[0]  # the last bytes of a dictionary are not searched


def _compressor(content: bytes) -> zs.ZstdCompressor:
    def parameters(table_log: int, window_log: int) -> zs.ZstdCompressionParameters:
        return zs.ZstdCompressionParameters(
            window_log=window_log, chain_log=table_log, hash_log=table_log, search_log=5, min_match=6, target_length=32,
            strategy=zs.STRATEGY_BTOPT, write_content_size=False, write_dict_id=False, write_checksum=False,
            format=zs.FORMAT_ZSTD1_MAGICLESS)

    dictionary = zs.ZstdCompressionDict(content, dict_type=zs.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters(16, 18))
    return zs.ZstdCompressor(dict_data=dictionary, compression_params=parameters(8, 10))


@dataclass
class CompressionClassifier:
    """Two dictionaries and the curve that turns saved bytes into a probability."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray = field(default_factory=lambda: np.zeros(1))
    scale: np.ndarray = field(default_factory=lambda: np.ones(1))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    prior: float = 0.0

    def key(self) -> str:
        return hashlib.sha1(self.ordinary + self.toxic + self.weights.tobytes()).hexdigest()


class _Scorer:
    """A classifier with its compressors and the windows it has seen."""

    def __init__(self, model: CompressionClassifier):
        self.model, self.seen = model, {}
        self.by_ordinary, self.by_toxic = _compressor(model.ordinary), _compressor(model.toxic)

    def _compare(self, parts: set[str]) -> None:
        """Note for new windows how many bytes the toxic dictionary saves."""
        if len(self.seen) >= _CACHED_WINDOWS:
            self.seen.clear()
        new = list(parts.difference(self.seen))
        for i in range(0, len(new), _TOGETHER):
            some = new[i:i + _TOGETHER]
            for window, coded in zip(some, _spread([f" {w} " for w in some])):
                self.seen[window] = max(0, len(self.by_ordinary.compress(coded)) - len(self.by_toxic.compress(coded)))

    def _counts(self, parts: list[str]) -> np.ndarray:
        saved = np.fromiter(map(self.seen.__getitem__, parts), np.int64, len(parts))
        saved = saved[saved > 0]
        above = (saved[:, None] >= SAVED).sum(0)
        n = max(1, len(parts))
        return np.concatenate([np.log1p(above), np.minimum(1, 50 * above / n), [min(20, saved.max(initial=0)), math.log1p(n)]])

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """A row of counts per text; the windows of several texts are compressed together."""
        rows, waiting, size = [], [], 0

        def counted() -> list[np.ndarray]:
            self._compare(set().union(*waiting))
            return [self._counts(parts) for parts in waiting]

        for text in texts:
            waiting.append(windows(text))
            size += len(waiting[-1])
            if size >= 5 * _TOGETHER:
                rows += counted()
                waiting, size = [], 0
        return np.array(rows + counted())

    def scores(self, texts: pd.Series) -> np.ndarray:
        model = self.model
        if not len(model.toxic) or len(model.weights) == 1:
            return np.full(len(texts), model.prior)
        x = self.features(texts).reshape(len(texts), len(model.centre))
        z = (x - model.centre) / model.scale @ model.weights[:-1] + model.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


_LOADED: dict[str, _Scorer] = {}


def _scorer(model: CompressionClassifier) -> _Scorer:
    key = model.key()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = _Scorer(model)
    return _LOADED[key]


def fit(texts: list[str | None], toxic: np.ndarray, weights: np.ndarray,
        ordinary_size: int = 65_536, toxic_size: int = 16_384) -> CompressionClassifier:
    """Fit the dictionaries and the curve on labelled texts.

    Runs of letters significantly more frequent among toxic documents are
    marked. The ordinary dictionary takes the words without them, the toxic one
    adds what is marked in the words of toxic texts. Without texts
    of both classes, or without such runs, every text scores the share of
    toxic rows.
    """
    toxic = np.asarray(toxic, float)
    prior = float((weights * toxic).sum() / max(1e-9, weights.sum())) if len(toxic) else 0.0
    nothing = CompressionClassifier(b"", b"", prior=prior)
    n_toxic, n = int(toxic.sum()), len(toxic)
    if n_toxic in (0, n):
        return nothing
    per_class = (Counter(), Counter())
    words = (Counter(), Counter())
    for text, label in zip(texts, toxic.astype(int)):
        parts = windows(text)
        words[label].update(parts)
        per_class[label].update(set().union(*map(_grams, set(parts))))

    def significant(gram: str, seen: int) -> bool:
        share = (seen + per_class[0][gram]) / n
        expected = share * n_toxic
        return seen >= 5 and (seen - expected) > 6 * math.sqrt(expected * (1 - share) * (1 - n_toxic / n) + 1e-9)

    marked = {g for g, seen in per_class[1].items() if significant(g, seen)}
    stems = Counter()
    for w, c in words[1].items():
        if not marked.isdisjoint(_grams(w)):
            stems[_stem(w, marked)] += c
    if not stems:
        return nothing
    ordinary = _content(Counter({w: c for w, c in words[0].items() if marked.isdisjoint(_grams(w))}), ordinary_size)
    model = CompressionClassifier(ordinary, ordinary + _content(stems, toxic_size), prior=prior)
    scorer = _Scorer(model)
    x = scorer.features(texts)
    model.centre, model.scale = x.mean(0), x.std(0) + 1e-9
    z = np.c_[(x - model.centre) / model.scale, np.ones(n)]
    w = np.zeros(z.shape[1])
    share = weights / weights.mean()
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -50, 50)))
        slope = z.T @ (share * (p - toxic)) + 0.01 * w
        step = np.linalg.solve((z * (share * p * (1 - p))[:, None]).T @ z + 0.01 * np.eye(len(w)), slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    model.weights = w
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4_000) -> CompressionClassifier:
    """Fit on at most ``per_class`` documents of either class of ``labels.toxic``."""
    sample, weights = labelled_sample(docs, labels, "toxic", per_class)
    rows = sample.toPandas().sort_values("doc_id")
    return fit(list(rows["text"]), rows["label"].to_numpy(), rows["label"].map(weights).to_numpy(float))


def toxicity_score(text: Column, model: CompressionClassifier) -> Column:
    """Probability between 0 and 1 that a text is toxic; null texts score as empty ones."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _scorer(model)
        for texts in batches:
            yield pd.Series(scorer.scores(texts), dtype="float64")

    return F.pandas_udf(score, T.DoubleType())(text)
