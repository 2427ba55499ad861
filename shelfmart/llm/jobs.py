"""Corpus jobs over a folder of tables.

Each takes ``(spark, tables_dir)`` and covers its whole table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.byte_pairs import encode_texts
from shelfmart.llm.decontamination import benchmark_overlap
from shelfmart.llm.near_duplicates import near_duplicate_classes
from shelfmart.llm.outliers import chi_square_quantile, robust_distances
from shelfmart.llm.personal_data import find_spans, train_spans
from shelfmart.llm.pivot_clusters import pivot_clusters
from shelfmart.llm.quality import quality_score, train_quality
from shelfmart.llm.sharding import number_within_shards, shard_of
from shelfmart.llm.shingle_join import shingle_components
from shelfmart.llm.statistics import base_counts
from shelfmart.llm.token_files import read_token_files, write_token_files
from shelfmart.llm.toxicity import toxicity_score, train_toxicity
from shelfmart.llm.web_archive import read_records, record_index, write_archives
from shelfmart.workspace import new_workspace, read_table

CERTAIN = ["email", "ip", "card", "phone"]


def held_out() -> Column:
    """A third of all ids, kept from every classifier so that its answers can be judged."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document of good quality, judged by its text's statistics?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic, judged by what compresses it best?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 40) -> DataFrame:
    """Which shard and place does each document get, and which shard once one is appended?"""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), n_shards).alias("shard"),
        shard_of(F.col("doc_id"), n_shards + 1).alias("grown_shard"))
    return number_within_shards(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


#: the statistics that are compared within a language and source, with their least standard deviation: the spread
#: of ordinary texts, or what chance makes of a root share in 100 words (0.05), and more where words repeat in runs
SHAPES = {"word_length": 0.03, "symbol_share": 0.05, "repeated_lines": 0.05, "repeated_words": 0.1}
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
UNUSUAL = chi_square_quantile(0.9999, len(SHAPES))


def unusual_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are too short or repetitive, or unlike the rest of their language and source?"""
    @F.pandas_udf(COUNTS)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([base_counts(t) for t in texts], columns=[c.split()[0] for c in COUNTS.split(", ")])

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", counts("text").alias("c"))
    n = F.col("n_words") + 50  # short texts lean towards the usual
    shapes = docs.select("doc_id", "lang", "source", "c.*").withColumns({
        "word_length": F.log((F.col("word_chars") + 250) / n),
        "symbol_share": F.sqrt(F.col("n_symbols") / n),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / n),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / n),
    })
    scored = robust_distances(shapes, SHAPES, ["lang", "source"])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("distance") <= UNUSUAL)).alias("kept"), "distance")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of each other, or nearly so?"""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def alike_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share nearly all runs of three words, directly or through others?"""
    return shingle_components(read_table(spark, tables_dir, "documents"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all embeddings around eight centroids, in whole numbers."""
    found = pivot_clusters(read_table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all web pages as WARC records, equal ones once, and read every record back."""
    folder = new_workspace(spark, "web-archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_records(record_index(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items?"""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token files and list what they hold."""
    folder = new_workspace(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    ids = read_token_files(spark, folder)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_pair_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to byte-pair ids and decode them again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document hold emails, addresses, card or phone numbers, or secrets?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_spans(docs)

    def joined(spans: list[tuple[str, int, int]]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                certain, spans = find_spans(text, model)
                kinds = [s[0] for s in certain]
                rows.append((doc_id, *map(kinds.count, CERTAIN), joined(certain), joined(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", *CERTAIN, "base", "spans"])

    found = docs.mapInPandas(find, f"doc_id long, {', '.join(f'{k} long' for k in CERTAIN)}, base string, spans string")
    return found.select("doc_id", *[F.col(k).alias(f"n_{k}") for k in CERTAIN], F.sha2("base", 256).alias("base_sha256"), "spans")
