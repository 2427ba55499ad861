"""Spelling variants: which words are a slip of the pen away from a much commoner word?

Letters are reduced to six symbols. Two words that differ by one letter have
reduced words that are equal or differ by one symbol, so a word finds all words
near it by looking up the one-edit neighbourhood of its reduced word, which is far
smaller than that of the word itself. Every pair found is checked on the words
themselves. Of two neighbours, the longer one looks for the shorter by leaving out
symbols, and of two equally long ones that with the lower symbol puts in the higher
ones, so that each pair is found from one side.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.hashing import mix
from shelfmart.workspace import new_workspace

SYMBOLS = 6
LEAST_LETTERS = 7
COMMONER = 10
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_RUN = re.compile(rb"[a-z\xc0-\xff]{%d,}" % LEAST_LETTERS)
_WORDS_AT_ONCE = 300_000
_CELLS_AT_ONCE = 4_000_000


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()

    def counted() -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})

    for batch in batches:
        for text in batch["text"].dropna():
            counts.update(_RUN.findall(text.encode("latin-1", "replace").translate(_LOWER)))
            if len(counts) > _WORDS_AT_ONCE:
                yield counted()
                counts.clear()
    if counts:
        yield counted()


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: runs of at least seven Western letters, A to Z lower-cased, with two occurrences or more."""
    found = docs.select("text").mapInPandas(_count_words, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter("n >= 2")


def _keys(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For equally long reduced words, a row each: the key of the word, and those of its
    neighbourhood with a mask of the ones that count."""
    n, length = symbols.shape
    factor = mix(np.arange(1, 2 * length + 3, 2, dtype=np.uint64))  # of odd numbers: mixing 2 * x can give twice what x gives
    value = (symbols + 1).astype(np.uint64)
    here = value * factor[:length]
    own = here.sum(1, dtype=np.uint64)
    earlier = np.zeros((n, length), np.uint64)  # the symbols after each place, moved up by one
    earlier[:, 1:] = value[:, 1:] * factor[:length - 1]
    after = earlier.sum(1, dtype=np.uint64)[:, None] - np.cumsum(earlier, 1, dtype=np.uint64)
    without = np.cumsum(here, 1, dtype=np.uint64) - here + after
    distinct = np.ones((n, length), bool)
    distinct[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    higher = [own[:, None] + factor[:length] * np.uint64(step) for step in range(1, SYMBOLS)]
    exists = [symbols + step < SYMBOLS for step in range(1, SYMBOLS)]
    return own, np.concatenate([own[:, None], without, *higher], 1), np.concatenate([np.ones((n, 1), bool), distinct, *exists], 1)


def reduced_keys(words: pd.Series) -> pd.DataFrame:
    """The key of each word's reduced word, and the keys of its neighbourhood, itself included."""
    own, near = np.zeros(len(words), np.int64), np.empty(len(words), object)
    lengths = words.str.len().to_numpy(np.int64)
    for length in np.unique(lengths):
        places = np.nonzero(lengths == length)[0]
        step = max(1, _CELLS_AT_ONCE // int(length * SYMBOLS))
        for at in range(0, len(places), step):
            some = places[at:at + step]
            letters = np.frombuffer("".join(words.iloc[some]).encode("latin-1"), np.uint8).reshape(len(some), length)
            mine, keys, counts = _keys(letters.astype(np.int64) % SYMBOLS)
            own[some] = mine.view(np.int64)
            parts = np.split(keys[counts].view(np.int64), np.cumsum(counts.sum(1))[:-1])
            for place, part in zip(some, parts):
                near[place] = part
    return pd.DataFrame({"own": own, "near": near})


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``(word, n, other, other_n)`` that differ by exactly one letter."""
    keyed = words.select("word", "n", F.pandas_udf(reduced_keys, "own long, near array<long>")("word").alias("k"))
    looking = keyed.select("word", "n", F.explode("k.near").alias("key"), F.col("k.own").alias("own"))
    there = keyed.select(F.col("k.own").alias("key"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    longer = F.length("word") - F.length("other")
    once = (longer > 0) | ((longer == 0) & ((F.col("key") != F.col("own")) | (F.col("word") < F.col("other"))))
    pairs = looking.join(there, "key").filter(once & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")
    return pairs.select("word", "n", F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )).alias("p")).select("p.*")


def spelling_forms(docs: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts that occurs twice or more.

    ``form`` is the commonest word one letter away (the first in code-point order of
    equally common ones) if it occurs ten times as often, else null. ``root`` is where
    following the forms ends. ``n_near`` counts the words one letter away. Null texts
    have no words; a row that occurs again counts again.
    """
    spark, home = docs.sparkSession, new_workspace(docs.sparkSession, "spelling")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    words = stored(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best["other"].alias("form"), (-best["less"]).alias("form_n"))
    common = F.col("form_n") >= COMMONER * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n")), "forms")

    # every form is ten times as common, so the longest way is known, and each join doubles the steps taken
    most = words.agg(F.max("n")).first()[0] or 1
    to = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, COMMONER)))) + 1):
        on = to.select(F.col("word").alias("root"), F.col("root").alias("further"))
        to = to.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return formed.join(to, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
