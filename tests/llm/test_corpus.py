"""Corpus operators on small rows made up for the tests, checked by brute force,
round trips or the libraries they must agree with."""

import base64
import hashlib
import io
import os
import re
import zipfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmart.llm import byte_pairs, decontamination, jobs, near_duplicates, personal_data, quality, sharding, token_files, toxicity
from shelfmart.llm import statistics as stats
from shelfmart.llm.files import open_file
from shelfmart.llm.key_filter import split_rows
from shelfmart.llm.outliers import robust_distances
from shelfmart.llm.shingle_join import parity_bits
from shelfmart.llm.web_archive import RECORDS, read_records, record_index, write_archives, zip_members

DOCS = "doc_id long, text string, lang string, source string, band string, root string"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, null and very long texts, and columns named like inner ones."""
    long = words(1, 30_000)
    near = words(2, 200).split()
    changed = " ".join([*near[:100], "other", *near[101:]])
    texts = [words(3, 60), words(3, 60), " ".join(near), changed, None, "", "one two", "one two", "one", long, long + " more", words(4, 80)]
    return spark.createDataFrame([(i, t, None, "s", "x", None) for i, t in enumerate(texts)], DOCS).cache()


def test_near_duplicates_and_what_is_kept(docs):
    found = dict(near_duplicates.near_duplicate_classes(docs).collect())
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 9, 10: 9, 11: 11}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 6, 8, 9, 11]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_row_is_kept_of_copies_with_equal_or_missing_ids(spark):
    a, b, c, d = (words(i, 60) for i in range(20, 24))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (3, c), (2, c), (3, d)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (2, c), (3, d)], key=str)


def test_strays_with_a_common_shingle_are_paired_only_if_their_parities_are_alike(spark):
    near = words(30, 200).split()
    rows = []
    for i, text in enumerate([" ".join(near), " ".join([*near[:100], "other", *near[101:]]), words(31, 200)]):
        elements = near_duplicates._elements(*near_duplicates.shingles(text))
        rows.append((9, i, len(elements), i, True, 0, 7, *parity_bits(elements, 512).tolist()))
    marks = spark.createDataFrame(rows, "leader long, id long, weight long, root long, stray boolean, at int, element long, "
                                  + ", ".join(f"{k} long" for k in near_duplicates.BITS))
    assert {tuple(r) for r in near_duplicates._stray_pairs(marks).collect()} == {(0, 1)}


def test_signatures_estimate_weighted_jaccard():
    rng, errors = np.random.default_rng(0), []
    for _ in range(60):
        codes, a = np.sort(rng.integers(0, 2**63, 50).astype(np.uint64)), rng.integers(1, 12, 50)
        b = np.where(rng.random(50) < 0.7, a, rng.integers(1, 12, 50))
        first, second = near_duplicates.bag_minhash([(codes, a), (codes, b)], 125)
        assert (near_duplicates.bag_minhash([(codes, b)], 125)[0] == second).all()
        errors.append((first == second).mean() - near_duplicates.weighted_jaccard((codes, a), (codes, b)))
    assert abs(np.mean(errors)) < 0.02


def test_benchmark_overlap_against_brute_force(spark, docs):
    item = words(4, 80).split()[20:45]
    rows = [(1, " ".join(item)), (2, "ONE"), (3, None), (4, ""), (5, words(9, 30)), (1, " ".join(item)), (None, "two")]
    got = {r.doc_id: r for r in decontamination.benchmark_overlap(docs, spark.createDataFrame(rows, "item_id long, text string")).collect()}
    assert len(got) == docs.count()
    assert (got[11].n_words, got[11].n_hit, got[11].item_ids) == (80, 25, ["1"])
    assert (got[6].n_hit, got[6].item_ids, got[8].n_hit, got[8].item_ids) == (2, ["2"], 1, ["2"])
    assert (got[4].n_words, got[4].n_hit, got[0].n_hit) == (0, 0, 0)
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, nothing).count() == docs.count()


def test_benchmark_passages_in_repeated_rows_and_without_an_id(spark):
    item = words(4, 30)
    rows = [(1, item), (1, item), (None, item), (None, words(5, 40)), (2, "a " + item), (2, words(6, 40)), (2**60 + 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = [(r.doc_id, r.n_hit) for r in decontamination.benchmark_overlap(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted([(1, 30), (1, 30), (None, 30), (None, 0), (2, 30), (2, 0), (2**60 + 1, 0)], key=str)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[3], rows[5], rows[6]}


def test_documents_without_benchmark_passages_are_not_shuffled(spark, docs):
    item = words(4, 30)
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert "hashpartitioning(_digest" not in kept._jdf.queryExecution().executedPlan().toString()
    keys = spark.createDataFrame([(1,), (2,), (2,), (None,), (-5,)], "key long")
    possible, others = split_rows(keys, "key", keys.filter("key = 2"))
    assert [r.key for r in possible.collect()] == [2, 2]
    assert sorted((r.key for r in others.collect()), key=str) == [-5, 1, None]


def test_quality_without_labelled_documents(spark, docs):
    labels = spark.createDataFrame([(999, 1)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    scores = docs.select(quality.quality_score(F.col("text"), model).alias("score"))
    assert {r.score for r in scores.collect()} == {0.5}
    assert docs.limit(0).select(quality.quality_score(F.col("text"), model)).count() == 0


def test_revisits_refer_to_large_ids_exactly(spark, tmp_path):
    page, ids = "same " * 300, [2**60 + i for i in range(4)]
    pages = spark.createDataFrame([*[(i, None, page) for i in ids], (5, None, "other")], "page_id long, url string, html string").coalesce(1)
    write_archives(pages, str(tmp_path / "archives"))
    found = {r.page_id: r.refers_to for r in read_records(record_index(spark, str(tmp_path / "archives"))).collect()}
    assert found == {**dict.fromkeys(ids[:3], ids[3]), ids[3]: None, 5: None}


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 600
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "http://c", "small"), (4, "http://d", "small"), (5, "http://e", None), (6, "f", big)]
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, archive_bytes=300)
    index = record_index(spark, folder)
    got = {r.page_id: r for r in read_records(index).collect()}
    for page_id, url, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 6) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    path = index.first().path
    with open_file(path) as file, zipfile.ZipFile(io.BytesIO(open_file(path).read())) as archive:
        start, length = zip_members(file)[RECORDS]
        file.seek(start)
        assert file.read(length) == archive.read(RECORDS)


def test_token_files_agree_with_the_tokenizer(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, path, end_id=1, file_tokens=5000)
    start, plain = 0, Tokenizer.from_file(path)
    for r in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        text = docs.filter(F.col("doc_id") == r.doc_id).first().text or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]
        assert r.start == start
        start += len(r.ids) // 4


def test_remembered_words_agree_with_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " ", "Größe, ÉTÉ... ÿµªº", "don't 'S x's. it's, 's,", "a1 b.2 c,d --- _x_ @y", "İstanbul ΣΑΣ, ǅ e\u0301 e\u0301, \u0301", "a\tb\r\nc\x85d", "日本語. テスト!", "x|</w> <unk>."]
    plain = Tokenizer.from_file(path)
    for text, ids in zip(texts, token_files.WordTokens(path).encode(texts, 1)):
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("n", [1, 63, 5000, 300_000])
def test_blocks_decode_to_what_was_encoded(n):
    symbols = np.minimum(np.random.default_rng(n).geometric(0.01, n) - 1, 999)
    freq, bits = token_files.scaled_frequencies(np.bincount(symbols, minlength=1000) + 1)
    state, coded = token_files.encode_block(symbols, freq, bits)
    assert (token_files.decode_block(state, coded, n, freq, bits) == symbols).all()


def test_byte_pairs_agree_with_tiktoken():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other, coder = tiktoken.Encoding("t", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), byte_pairs.PairCoder(path)
    for text in ["", "  a  b \n\n c", "\x1c\x1d x\x85\xa0y  z", "a" * 3000, "é" * 500, "don't 123\t\t4", "　日本語 テスト  \n", "🙂🙂 x", " " * 50]:
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_encoding_keeps_other_columns(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = byte_pairs.encode_texts(docs, path).collect()
    assert all(r.decoded == (r.text or "").encode() and r.band == "x" for r in rows) and len(rows) == 12


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_certain_spans_are_those_of_the_plain_patterns():
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in found.split(".")),
                "card": 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    rng = np.random.default_rng(5)
    for _ in range(4000):
        text = "".join(rng.choice(list("a.@-_+1 25(4)%é"), rng.integers(0, 40)))
        want = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.certain_spans(text) == want, text


def test_secrets_are_learnt_from_votes(spark):
    # keys made up for the test
    texts = [f'set token = "{hashlib.sha1(str(i).encode()).hexdigest()}" now' for i in range(40)] + ["plain words", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    clean = [r.text for r in personal_data.redact_texts(rows, personal_data.train_spans(rows)).orderBy("doc_id").collect()]
    assert clean == ['set token = "[secret]" now'] * 40 + ["plain words", None, ""]


def test_long_secrets_are_found_whole(spark):
    # keys made up for the test, the last as long as a token's signature
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    keys.append(base64.urlsafe_b64encode(b"".join(hashlib.sha512(bytes([i])).digest() for i in range(4))).decode().rstrip("="))
    assert len(keys[-1]) == 342
    rows = spark.createDataFrame([(i, f'set token = "{k}" now') for i, k in enumerate(keys)], "doc_id long, text string")
    clean = personal_data.redact_texts(rows, personal_data.train_spans(rows))
    assert [r.text for r in clean.collect()] == ['set token = "[secret]" now'] * 41


def test_toxic_words_are_learnt():
    rng = np.random.default_rng(0)
    ordinary = [words(i, 80) for i in range(100, 300)]
    bad = ["rotten", "vile", "hateful"]  # made up for the test
    toxic = [" ".join([*words(i, 60).split(), *rng.choice(bad, 4)]) for i in range(300, 360)]
    model = toxicity.fit(ordinary[:150] + toxic[:40], np.array([0] * 150 + [1] * 40), np.ones(190))
    score = toxicity._Scorer(model).scores
    assert (score(toxic[40:]) > 0.7).all() and (score(ordinary[150:]) < 0.3).all()
    assert 0 <= score([None])[0] == score([""])[0] <= 1
    assert toxicity._Scorer(toxicity.fit([], np.zeros(0), np.zeros(0))).scores(["x"])[0] == 0


def test_toxic_stems_of_ordinary_syllables_are_learnt():
    rng = np.random.default_rng(3)
    syllables = ["ré", "eux", "tre", "aux", "que", "oi", "ment", "tion", "elle", "pa", "an", "le", "vi", "re", "ou", "ch"]

    def text(stems: int) -> str:  # "réeux" stands for an insult, made up for the test
        plain = ["".join(rng.choice(syllables, rng.integers(1, 5))).replace("réeux", "ré") for _ in range(200 - stems)]
        return " ".join(rng.permutation([*plain, *("réeux" + x for x in rng.choice(syllables, stems))]))

    ordinary, toxic = [text(0) for _ in range(300)], [text(3) for _ in range(90)]
    model = toxicity.fit(ordinary[:200] + toxic[:50], np.array([0] * 200 + [1] * 50), np.ones(250))
    score = toxicity._Scorer(model).scores
    assert (score(toxic[50:]) > 0.7).mean() > 0.9 and (score(ordinary[200:]) < 0.7).mean() > 0.95


def test_new_words_of_many_texts_are_coded_together(monkeypatch):
    texts = [" ".join(f"wört{i}x{j}" for j in range(50)) for i in range(40)] + [None, "", "ab " * 3 + "c" * 100]
    model = toxicity.fit(["plain text"] * 30 + ["vile text"] * 30, np.repeat([0, 1], 30), np.ones(60))
    alone = np.concatenate([toxicity._Scorer(model).features([text]) for text in texts])
    calls, spread = [], toxicity._spread
    monkeypatch.setattr(toxicity, "_spread", lambda some: calls.append(len(some)) or spread(some))
    scorer = toxicity._Scorer(model)
    assert (scorer.features(texts) == alone).all() and len(scorer.seen) > 2000
    assert len(calls) == 1
    assert spread(["é", "", "abc"]) == [spread([x])[0] for x in ("é", "", "abc")]


def test_trees_separate_what_one_statistic_cannot():
    x = np.random.default_rng(0).random((2000, 3))
    y = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)
    model = quality.grow(x[:1500], y[:1500], np.ones(1500))
    assert ((model.probability(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert quality.grow(x[:0], y[:0], np.ones(0)).probability(x[:2]).tolist() == [0.5, 0.5]


def test_repeated_words_against_a_plain_count():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = [b"ab"[i:i + 1] for i in rng.integers(0, 2, rng.integers(0, 60))]
        runs = [tuple(text[i:i + 8]) for i in range(len(text) - 7)]
        inside = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 8)}
        assert stats.repeated_words(text) == len(inside)
    assert stats.base_counts("a#\n\na#\né b") == (4, 6, 2, 1, 0)
    assert stats.base_counts(None) == (0, 0, 0, 0, 0)


def test_only_new_shards_take_keys(spark):
    keys = np.arange(20_000) * 7919
    old, new = sharding.jump_hash(keys, 40), sharding.jump_hash(keys, 41)
    assert set(new[old != new]) == {40} and 300 < (old != new).sum() < 700
    rows = spark.range(3000).withColumn("shard", sharding.shard_of(F.col("id"), 7))
    slots = sharding.number_within_shards(rows, "id").groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    assert all(r.s == list(range(len(r.s))) for r in slots.collect())


def test_far_rows_stand_out_in_their_group(spark):
    rng = np.random.default_rng(0)
    rows = [(i, "a" if i % 2 else None, float(x), float(x + y)) for i, (x, y) in enumerate(rng.normal(size=(800, 2)))]
    rows += [(1000, "a", 3.0, -3.0), (1001, None, None, 0.0), (1002, "rare", 0.0, 0.0)]
    frame = spark.createDataFrame(rows, "id long, g string, x double, y double")
    got = {r.id: r.distance for r in robust_distances(frame, {"x": 0.01, "y": 0.01}, ["g"]).collect()}
    assert len(got) == 803 and got[1000] > 20 and np.median(list(got.values())) < 2


def test_texts_with_many_symbols_are_unusual(spark, tmp_path):
    ordinary = [words(i, 70) for i in range(300)]
    ordinary[7] += "\n" + "\n".join(["one line that is found twice"] * 2)
    tables = [" ".join(w + " |" * (k % 3 == 0) for k, w in enumerate(words(i, 70).split())) for i in range(300, 306)]  # made up for the test
    rows = [(i, t, "en", "s") for i, t in enumerate(ordinary + tables)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.kept for r in jobs.unusual_documents(spark, str(tmp_path)).collect()}
    assert [i for i, kept in sorted(got.items()) if not kept] == list(range(300, 306))


def test_token_files_keep_rows_without_an_id(spark, tmp_path):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    rows = [(None, "one two"), (2**60 + 1, "three"), (None, None), (-5, "four"), (-5, "four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=1, file_tokens=2)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, -5, -5, 2**60 + 1]
    ends = [r.start + len(r.ids) // 4 for r in got]
    assert [r.start for r in got] == [0, *ends[:-1]]


def test_small_groups_lean_on_their_language(spark):
    rng = np.random.default_rng(5)
    rows = [("a", "large", float(x), float(y)) for x, y in rng.normal(0, 1, (2000, 2))]
    rows += [("a", "small", 0.1, 0.2), ("a", "small", 30.0, -30.0), ("a", "single", 40.0, 0.0), ("b", None, 0.0, 0.0), (None, None, 0.5, None)]
    frame = spark.createDataFrame(rows, "lang string, source string, x double, y double")
    found = robust_distances(frame, {"x": 0.01, "y": 0.01}, ["lang", "source"])
    assert found.columns[:4] == frame.columns and found.count() == len(rows)
    far = {(r.source, r.x) for r in found.filter("distance > 18").collect()}
    assert {("small", 30.0), ("single", 40.0)} <= far
    assert len(far) < 10
    assert robust_distances(frame.limit(0), {"x": 0.01}, ["lang"]).count() == 0


def test_secrets_are_told_from_ordinary_words():
    # keys and names below are made up for the test
    rng = np.random.default_rng(8)
    letters = np.array(list("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"))
    keys = ["".join(rng.choice(letters, n)) for n in rng.integers(24, 48, 60)] + ["ghp_" + "".join(rng.choice(letters, 36)) for _ in range(10)]
    plain = ["reports/2023/annual-summary-final", "my-holiday-pictures-2019", "/usr/share/doc/python3/examples", "2024-01-15_meeting_notes_final",
             "Donaudampfschifffahrt-1871", "the-10-best-places-to-visit-in-summer", "============2024============", "00000000001111111111222222"]
    texts = [f"your api token {k} is new" for k in keys[:40]]
    cells = Counter(cell for t in texts for _, cell in personal_data.candidates(t, []))
    model = personal_data.fit_spans(pd.DataFrame([(*c, n) for c, n in cells.items()], columns=[*personal_data.CELL, "n"]))
    hidden = [k for k in keys if "[secret]" in personal_data.redact(f"use token {k} here", model)]
    assert len(hidden) >= 0.95 * len(keys)
    for name in plain:
        assert personal_data.redact(f"see {name} for more", model) == f"see {name} for more"
