"""Exact duplicates among documents that keep arriving.

A stream keeps one entry per digest of a text, on disk and for good: how many rows have it, the row
to keep, and where that row is stored.  Texts whose digest has several rows are then compared in
full with the kept one, read from where it lies.  Running it again takes up new files alone.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.session import materialize, scratch_path
from cinelytics.streaming.sinks import changelog_writer, latest_by_key, run_to_end

# Tables up to so many rows go to every task; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Many small partitions would otherwise reserve megabytes of disk each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str = "text") -> Column:
    """The text in lower case for A-Z alone; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _place() -> Column:
    """Where a row is stored, which also tells repeated rows apart."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _stateful_session(spark: SparkSession) -> SparkSession:
    """A session of its own, so that the caller's settings stay as they are."""
    session = spark.newSession()
    # A stream keeps the number of partitions that it starts with.
    partitions = str(2 * spark.sparkContext.defaultParallelism)
    for name, value in {**_STATE_ON_DISK, "spark.sql.shuffle.partitions": partitions}.items():
        session.conf.set(name, value)
    return session


def take_in(
    spark: SparkSession, source: str, state: str, digest: Callable[[Column], Column] = sha256
) -> tuple[DataFrame, DataFrame]:
    """Digests of all rows that have landed in ``source``, and what is known of each digest.

    The first table has ``doc_id``, ``place`` and ``digest``; the second ``digest``, its
    ``group_size`` and the id and place of the row to ``keep``.  The folder ``state`` holds both and
    the streams' progress; with one from an earlier run, only files landed since are read.
    """
    session = _stateful_session(spark)
    # A stream takes a folder or a pattern; as a pattern, the source may also be a single file.
    pattern = f"{source.rstrip('/')[:-1]}[{source.rstrip('/')[-1]}]"
    landed = session.readStream.schema(spark.read.parquet(source).schema).parquet(pattern)
    digested = landed.select("doc_id", _place().alias("place"), digest(normalised()).alias("digest"))
    start = lambda writer, name: run_to_end(
        writer.option("checkpointLocation", f"{state}/progress/{name}").trigger(availableNow=True).start()
    )
    start(digested.writeStream.format("parquet").option("path", f"{state}/digests"), "digests")
    rows = spark.read.schema(digested.schema).parquet(f"{state}/digests")

    known = session.readStream.schema(digested.schema).parquet(f"{state}/digests").groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max(F.struct("doc_id", "place")).alias("keep")
    )
    start(known.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{state}/index")), "index")
    return rows, latest_by_key(spark, f"{state}/index", ["digest"])


def _told_apart(texts: DataFrame) -> DataFrame:
    """Groups by the text itself, for the rare texts that share a digest but differ."""
    groups = texts.groupBy("digest", "text").agg(
        F.count("*").alias("group_size"), F.max(F.struct("doc_id", "place")).alias("keep")
    )
    return texts.join(groups, ["digest", "text"])


def _verdict(grouped: DataFrame) -> DataFrame:
    """Rows with a null ``keep`` have no equals."""
    return grouped.select(
        "doc_id", "digest",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("keep").isNull() | (F.col("keep.place") == F.col("place"))).alias("kept"),
    )


def find_duplicates(
    spark: SparkSession, source: str, state: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per document stored in ``source``: which row of its equals stays.

    ``keep_id`` has the largest id among the equal texts, ``group_size`` counts them, and ``kept``
    marks the row that stays: exactly one of each group, even where rows repeat.  A row without an
    id stays only if none of its equals has one.
    """
    state = state or scratch_path(spark, "exact-duplicates")
    rows, index = take_in(spark, source, state, digest)
    shared = _small(materialize(index.where("group_size > 1").select("digest", "group_size", "keep"), "shared-digests"))

    # Equal digests are a hint; the bytes decide.
    members = materialize(rows.join(shared.select("digest", "keep"), "digest"), "members")
    stored = spark.read.parquet(source).select(_place().alias("place"), "text")
    texts = stored.join(_small(members), "place").select("doc_id", "place", "digest", "keep", F.coalesce("text", F.lit("")).alias("text"))
    held = texts.where("place = keep.place").select("digest", F.col("text").alias("kept"))
    differ = (F.col("text") != F.col("kept")) & (normalised("text") != normalised("kept"))
    # Stored before they are made distinct, so that the join can split a text with very many copies.
    clashing_rows = texts.where("place != keep.place").join(held, "digest").where(differ).select("digest")
    clashes = materialize(clashing_rows, "clashes").distinct()
    grouped = _verdict(rows.join(shared, "digest", "left"))
    if clashes.isEmpty():
        return grouped
    clashing = texts.join(_small(clashes), "digest", "left_semi").select("doc_id", "place", "digest", normalised().alias("text"))
    return grouped.join(_small(clashes), "digest", "left_anti").unionByName(_verdict(_told_apart(clashing)))
