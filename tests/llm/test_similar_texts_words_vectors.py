"""Shingle join, spelling variants and pivot clusters against brute force, on rows made up for the tests."""

import itertools
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmart.llm import pivot_clusters as clusters
from shelfmart.llm import shingle_join as join
from shelfmart.llm import spelling_variants as spelling
from shelfmart.llm.hashing import WordCodes
from shelfmart.llm.key_filter import possible_rows

CLASHES = "lang string, node string, entry string, root string, size string"


def text_of(seed: int, n: int) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 3000, n)]


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b))
    return 100 * shared >= 90 * (len(a) + len(b) - shared) and len(a) > 0


def smallest_reachable(ids: list, linked) -> dict:
    """Each id's smallest reachable one, by comparing all pairs."""
    root = {i: i for i in ids}
    links = [pair for pair in itertools.combinations(ids, 2) if linked(*pair)]
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_remembered_words_need_little_memory():
    codes = WordCodes()
    first = [codes[f"word{i}"] for i in range(300_000)]
    long = codes["x" * 1_000_000]
    assert sys.getsizeof(codes) + sum(sys.getsizeof(w) + sys.getsizeof(c) for w, c in codes.items()) < 25_000_000
    assert first[:5] == [codes[f"word{i}"] for i in range(5)] and long == codes["x" * 1_000_000]


@settings(max_examples=100, deadline=None)
@given(st.integers(9, 700), st.integers(0, 40), st.integers(0, 40), st.floats(0, 1), st.integers(0, 10**6))
def test_alike_sets_share_an_entry_early_enough_in_both(size, gone, more, common, seed):
    rng = np.random.default_rng(seed)
    codes = np.unique(rng.integers(0, 2**63, size + more).astype(np.uint64))
    a, b = np.sort(rng.permutation(codes)[:size]), np.sort(rng.permutation(codes)[gone:])
    classes = np.where(rng.random(join.COUNTERS) < common, rng.integers(1, 4, join.COUNTERS), 0).astype(np.uint8)
    if alike(a, b) and not np.array_equal(a, b):
        x, y = (dict(zip(*map(np.ndarray.tolist, join.index_entries(s, classes[join.counter_of(s)])))) for s in (a, b))
        needed = join._needed(len(a), len(b))
        assert any(x[e] <= len(a) - needed and y[e] <= len(b) - needed for e in x.keys() & y.keys())


def test_parity_bits_differ_in_no_more_than_the_shingles():
    codes = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    unlike = np.bitwise_xor(join.parity_bits(codes[20:]), join.parity_bits(codes[:490]))
    assert 0 < sum(int(x).bit_count() for x in unlike.view(np.uint64)) <= 30


def test_possible_rows_lose_no_wanted_key(spark):
    rows = spark.range(200_000).selectExpr("id", "xxhash64(id) AS key")
    kept = {r.id for r in possible_rows(rows, "key", rows.filter("id % 100 = 7")).collect()}
    assert kept >= set(range(7, 200_000, 100)) and len(kept) < 2200


@pytest.fixture(scope="module")
def docs(spark):
    """A large group of near copies, chains, exact copies, tiny, empty and very long texts, repeated rows."""
    base, rows = text_of(0, 120), []
    for i in range(60):
        words, rng = list(base), np.random.default_rng(i)
        for place in rng.integers(0, 120, i % 6):
            words[place] = f"changed{i}"
        rows.append(" ".join(words))
    chain = text_of(7, 200)
    rows += [" ".join(chain[i:i + 150]) for i in range(0, 50, 5)]
    long = " ".join(text_of(8, 30_000))
    rows += [None, "", " \n", "one two", "ONE two", "one", "one two three", long, long + " more", "Émile a b c", "émile a b c"]
    rows = [(i, t, *["x"] * 5) for i, t in enumerate(rows)]
    return spark.createDataFrame([*rows, rows[0], rows[3]], f"doc_id long, text string, {CLASHES}")


def test_shingle_components_equal_brute_force(docs):
    found = [tuple(r) for r in join.shingle_components(docs).collect()]
    sets = {r.doc_id: join.shingle_set(r.text) for r in docs.collect()}
    root = smallest_reachable(list(sets), lambda a, b: alike(sets[a], sets[b]))
    assert len(found) == docs.count()
    assert set(found) == {(i, len(s), root[i]) for i, s in sets.items()}
    assert len(set(root.values())) < len(root) - 30


def test_shingle_components_without_rows_or_ids(spark, docs):
    assert join.shingle_components(docs.limit(0)).count() == 0
    text = " ".join(text_of(3, 50))
    rows = spark.createDataFrame([(None, text), (5, text), (None, "a b"), (4, None)], "doc_id long, text string")
    assert sorted(map(tuple, join.shingle_components(rows).collect()), key=str) == sorted(
        [(None, 48, 5), (5, 48, 5), (None, 1, None), (4, 0, 4)], key=str)


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_words_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    words = {"aaaaaaa", "aaaaaaaa", "x" * 3000, "x" * 3001, "naïvetés", "naivetés"}
    for _ in range(120):
        word = "".join(rng.choice(list("abché÷"), rng.integers(7, 10)))
        i = int(rng.integers(0, 7))
        words |= {word, word[:i] + word[i + 1:] + "a", word[:i] + "é" + word[i:], word[:i] + "b" + word[i + 1:]}
    rows = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    found = [(r.word, r.other) for r in spelling.near_words(rows).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {p for p in itertools.permutations(words, 2) if differ_by_one(*p)}


def test_long_words_are_near_each_other_once(spark):
    words = ["a" * n for n in range(7, 80)] + ["a" * i + "c" + "a" * (69 - i) for i in range(70)]  # made up for the test
    rows = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    found = [(r.word, r.other) for r in spelling.near_words(rows).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {p for p in itertools.permutations(words, 2) if differ_by_one(*p)}


def test_forms_lead_to_the_commonest_word(spark):
    texts = ["Received " * 300, "recieved received", "RECEIVD, " * 20 + "recevd-recevd", "receivd's", None, "", "short words only",
             "Équipes équipes", "received", "received"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, word string, n string")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_forms(docs).collect()}
    assert found == {"received": (None, "received", 303, 1, None), "receivd": ("received", "received", 21, 1, 303)}
    more = spark.createDataFrame([("misspelling " * 400 + "mispelling " * 30 + "mispeling " * 3,)], "text string").selectExpr("1 AS doc_id", "text")
    assert {r.word: (r.form, r.root) for r in spelling.spelling_forms(more).collect()} == {
        "misspelling": (None, "misspelling"), "mispelling": ("misspelling", "misspelling"), "mispeling": ("mispelling", "misspelling")}
    assert spelling.spelling_forms(docs.limit(0)).count() == 0


def test_pivots_never_change_the_nearest_centroid():
    rng = np.random.default_rng(4)
    rows = np.concatenate([rng.integers(-500, 500, (400, 64)), rng.integers(-2**27, 2**27, (50, 64)), np.zeros((5, 64), np.int64)])
    centroids, pivots = rows[[3, 3, 9, 420, 452]], clusters.far_apart(rows, 6)
    far = np.sqrt(((rows[:, None] - pivots[None]) ** 2).sum(2).astype(np.float64))
    cluster, distance = clusters.nearest_centroids(rows, far, centroids, pivots)
    exact = ((rows[:, None] - centroids[None]) ** 2).sum(2)
    assert (cluster == exact.argmin(1)).all() and (distance == exact.min(1)).all()


def test_clusters_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0]), (2, [0.001, 0.0]), (3, [9.0, 9.0]), (3, [9.0, 9.0]), (None, [9.0, 8.999]), (5, None), (6, [1.0]),
            (7, [None, 1.0]), (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [])]
    vectors = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], "vec_id long, embedding array<float>, cluster string, vector string")
    found = clusters.pivot_clusters(vectors, k=2, dimensions=2).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1", "2", "3", "3", "None"]
    groups = {r.vec_id: r.cluster for r in found}
    assert groups[1] == groups[2] != groups[3] == groups[None]
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert clusters.pivot_clusters(vectors.limit(0), dimensions=2).count() == 0
