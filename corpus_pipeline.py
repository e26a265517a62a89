"""Turns raw documents into packed training sequences, in stages that are each stored.

A stage takes the documents that the one before it left, and the folder with the other tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import contamination, line_templates, quality_model, simhash
from cinelytics.llm.jobs import pack
from cinelytics.llm.rows import without
from cinelytics.session import materialize
from cinelytics.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop what the quality classifier rejects.  A null text counts as an empty one."""
    judged = quality_model.classify_quality(docs, read_table(spark, root, "labels"))
    rejected = judged.where("not kept").select("doc_id", "digest").distinct()
    return without(docs, materialize(rejected, "rejected"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines from templates that several documents use; ``n_chars`` follows the text.

    No row goes, repeated ones and null texts included.
    """
    cleaned = line_templates.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Repeated rows are copies as well; texts that merely share an id are not.
    """
    return simhash.keep_one_of_each(docs, words_each=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the rest out in training sequences."""
    return pack(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each of them leaves."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
