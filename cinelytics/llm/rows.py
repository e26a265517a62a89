"""Telling document rows apart, and matching findings to them without moving their texts.

A row is known by its id and a digest of its text.  Findings are small; while they are few they go to
every task, and only beyond that are rows and findings joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables up to so many rows go to every task.
BROADCAST_ROWS = 500_000


def small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def match(documents: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Joins ``found`` (``doc_id``, ``digest`` and findings) to the documents, whole in ``row``.

    The documents' columns may have any names.  A null id equals another one.
    """
    packed = documents.select(
        F.struct(*[documents[c] for c in documents.columns]).alias("row"),
        F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_digest"),
    )
    findings = small(found)
    same = packed.row_id.eqNullSafe(findings.doc_id) & (packed.row_digest == findings.digest)
    return packed.join(findings, same, how)


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id and text aren't among ``rejected`` (``doc_id``, ``digest``)."""
    return match(documents, rejected, "left_anti").select("row.*")


def once(documents: DataFrame) -> DataFrame:
    """One row of each set of rows that are equal in id and text; the others move nowhere."""
    keys = documents.select("doc_id", F.xxhash64("text").alias("digest"))
    repeated = keys.groupBy("doc_id", "digest").count().where("count > 1").drop("count")
    first = match(documents, repeated, "left_semi").dropDuplicates(["row_id", "row_digest"])
    return without(documents, repeated).unionByName(first.select("row.*"))
