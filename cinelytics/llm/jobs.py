"""The text jobs over the tables stored under a root folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import (
    contamination,
    exact_duplicates,
    filter_audit,
    line_templates,
    packing,
    passages,
    quality_model,
    quality_rules,
    simhash,
)
from cinelytics.llm import languages as language_id
from cinelytics.llm import repeated_bytes as rb
from cinelytics.llm import token_counts as tokens
from cinelytics.sources.tables import read_table, table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 4096 tokens."""
    return tokens.count_tokens(read_table(spark, root, "documents"), _tokenizer(PIECE_MODEL))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def pack(documents: DataFrame) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(documents, _tokenizer(BYTE_MODEL))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The layout of the whole table of documents in training sequences."""
    return pack(read_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat ten-word windows of the benchmark, and from which items."""
    found = contamination.find_passages(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        contamination.covered_words("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts they go by."""
    return quality_rules.judge_quality(read_table(spark, root, "documents"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without byte strings of 400 that occur elsewhere too."""
    cleaned = rb.remove_repeats(read_table(spark, root, "documents"))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its text and origin, and which ones to keep."""
    return quality_model.classify_quality(
        read_table(spark, root, "documents"), read_table(spark, root, "labels")
    ).drop("digest")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that come from another document's templates."""
    return line_templates.drop_repeated_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document and web page of the corpus.

    Documents bring their text and source, pages also their markup and address.
    """
    documents = read_table(spark, root, "documents")
    texts = documents.select("doc_id", "text", F.col("source").alias("host"))
    pages = language_id.page_signs(read_table(spark, root, "pages"))
    rows = texts.unionByName(pages, allowMissingColumns=True)
    return language_id.identify(rows, language_id.train(documents))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that nearly repeat one elsewhere in the documents."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents that are equal but for the case of A-Z stays."""
    found = exact_duplicates.find_duplicates(spark, table_path(root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
