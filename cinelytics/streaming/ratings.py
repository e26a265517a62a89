"""Streaming ratings: cleansed ingest, running movie statistics, per-day and per-hour counts.

The source is a folder where rating files (Parquet, the ratings table's schema) land; files
are taken oldest first, ``files_per_trigger`` at a time.  Every job is started with an
available-now trigger, processes what has landed and stops; running it again picks up only
new files, continuing from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators.cleansing import cleanse_ratings
from cinelytics.functions.time import utc_day
from cinelytics.schemas import CLEAN_COLUMNS, RATINGS
from cinelytics.streaming.sinks import changelog_writer, latest_by_key, run_to_end, snapshot, start_with_state

# For how long after a row was first read its copies are recognised.
REDELIVERY_MEMORY = "90 days"


def rating_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(RATINGS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(source)
    )


def without_redeliveries(stream: DataFrame) -> DataFrame:
    """Each seq once.

    The watermark follows the time of reading, not the rows' own times: a row is never late, so a
    file that lands out of order loses nothing, and keys still expire.
    """
    return (
        stream.withColumn("_read_at", F.current_timestamp())
        .withWatermark("_read_at", REDELIVERY_MEMORY)
        .dropDuplicatesWithinWatermark(["seq"])
        .drop("_read_at")
    )


def ingest_ratings(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Cleanse arriving ratings, drop re-deliveries and append them to ``table``."""
    clean = cleanse_ratings(without_redeliveries(rating_stream(spark, source, files_per_trigger)))
    writer = (
        clean.select(*CLEAN_COLUMNS)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    run_to_end(start_with_state(spark, writer))
    return spark.read.parquet(table).select(*CLEAN_COLUMNS)


def movie_running_stats(
    spark: SparkSession, source: str, changelog: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Per-movie count and mean of the cleansed, de-duplicated ratings, kept up to date."""
    clean = cleanse_ratings(without_redeliveries(rating_stream(spark, source, files_per_trigger)))
    stats = clean.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("avg_rating")
    )
    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(changelog))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    run_to_end(start_with_state(spark, writer))
    snapshot(spark, changelog, ["movie_id"])
    return latest_by_key(spark, changelog, ["movie_id"]).select(
        "movie_id", "rating_count", "avg_rating"
    )


def daily_genre_counts(
    spark: SparkSession, source: str, changelog: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Ratings and mean per (UTC day of rated_at, genre); late rows update their day.

    The grouping keeps no watermark, so a row updates its day however late it arrives; the
    state holds one entry per day and genre.
    """
    clean = cleanse_ratings(without_redeliveries(rating_stream(spark, source, files_per_trigger)))
    counts = (
        clean.where(F.col("rated_at").isNotNull())
        .groupBy(utc_day("rated_at").alias("day"), "genre")
        .agg(F.count("*").alias("rating_count"), F.avg("rating").alias("avg_rating"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(changelog))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    run_to_end(start_with_state(spark, writer))
    snapshot(spark, changelog, ["day", "genre"])
    return latest_by_key(spark, changelog, ["day", "genre"]).select(
        "day", "genre", "rating_count", "avg_rating"
    )


def hourly_genre_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    lateness: str = "2 hours",
    files_per_trigger: int = 1,
) -> DataFrame:
    """Ratings per genre and hour of rated_at, each hour emitted once it closes.

    An hour closes when the watermark (latest rated_at seen minus ``lateness``) passes its
    end; rows arriving for a closed hour are dropped.  Closed hours are appended to ``table``.
    """
    stream = rating_stream(spark, source, files_per_trigger).where(F.col("rated_at").isNotNull())
    deduped = stream.withWatermark("rated_at", lateness).dropDuplicates(["seq", "rated_at"])
    counts = (
        cleanse_ratings(deduped)
        .groupBy(F.window("rated_at", "1 hour").alias("hour"), "genre")
        .agg(F.count("*").alias("rating_count"))
        .select(
            F.col("hour.start").alias("hour_start"),
            F.col("hour.end").alias("hour_end"),
            "genre",
            "rating_count",
        )
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    run_to_end(start_with_state(spark, writer))
    return spark.read.parquet(table)
