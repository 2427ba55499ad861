"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept. ``run`` writes every stage's result to the shared
folder and goes on from there, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.byte_pairs import encode_texts
from shelfmart.llm.decontamination import drop_contaminated
from shelfmart.llm.jobs import held_out, tokenizer_file
from shelfmart.llm.near_duplicates import drop_near_duplicates
from shelfmart.llm.personal_data import redact_texts, train_spans
from shelfmart.llm.toxicity import toxicity_score, train_toxicity
from shelfmart.workspace import new_workspace, read_table

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below 0.7."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return docs.filter(toxicity_score(F.col("text"), model) < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind and ``n_chars`` counted anew."""
    clean = redact_texts(docs, train_spans(docs))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, checked against the text by decoding them."""
    coded = encode_texts(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "token_ids", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
