"""Nested documents: per-user rating lists and histories, per-movie summaries.

Order-dependent fields use an explicit order column (``seq`` for the ratings table, or the
file name and line number for landed files), never the physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.numbering import ordered_index


def _ordered_list(order: Sequence[str], fields: dict[str, Column]) -> Column:
    """collect_list of the fields, sorted by the order columns, with the order dropped.

    Sorting a list of (order..., fields...) structs orders by the order columns first; equal
    order values belong to identical re-deliveries, which then sit next to each other.
    """
    keyed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[v.alias(k) for k, v in fields.items()],
    )
    collected = F.array_sort(F.collect_list(keyed))
    return F.transform(collected, lambda e: F.struct(*[e[k].alias(k) for k in fields]))


def user_rating_lists(clean: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per user, ascending: the user's rows in input order with a double rating."""
    fields = {
        "movie_id": F.col("movie_id"),
        "title": F.col("title"),
        "genre": F.col("genre"),
        "rating": F.col("rating").cast("double"),
    }
    return (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(_ordered_list(order, fields).alias("ratings"))
        .orderBy("user_id")
    )


def user_documents(clean: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """The users collection: rating count, mean and full history in input order."""
    fields = {
        "movie_id": F.col("movie_id"),
        "title": F.col("title"),
        "genre": F.col("genre"),
        "rating": F.col("rating").cast("int"),
    }
    return (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_ratings"),
            F.avg("rating").alias("average_rating"),
            _ordered_list(order, fields).alias("rating_history"),
        )
    )


def first_rows(
    df: DataFrame, key: str, order: str, firsts: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Per key, the ``values`` of its row with the lowest ``order``.

    ``firsts`` holds (key, _first) with each key's lowest order value, computed by a hash
    aggregate.  The rows are matched back with a semi join on (key, order), which spreads a
    hot key over many tasks because its order values differ; rows tied on order are identical
    copies, so removing exact duplicates from the small matched set leaves one row per key.
    """
    hits = df.join(
        firsts.select(F.col(key).alias("_k"), "_first"),
        (df[key] == F.col("_k")) & (df[order] == F.col("_first")),
        "left_semi",
    )
    return hits.select(key, *values).distinct()


def movie_documents(clean: DataFrame, order: str = "seq") -> DataFrame:
    """The movies collection: first title and genre, count, mean and a 1..5 histogram.

    Ratings of 0 count in total_ratings and the mean but have no histogram bin.  Rows are summed
    up per movie, title and genre first, so only sums are shuffled and joined.
    """
    bins = [str(k) for k in range(1, 6)]
    variants = (
        clean.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", "title", "genre")
        .agg(
            F.min(order).alias("_first"),
            F.count("*").alias("_rows"),
            F.sum("rating").alias("_sum"),
            *[F.count_if(F.col("rating") == int(k)).alias(k) for k in bins],
        )
    )
    totals = variants.groupBy("movie_id").agg(
        F.min("_first").alias("_first"),
        F.sum("_rows").alias("total_ratings"),
        (F.sum("_sum") / F.sum("_rows")).alias("average_rating"),
        *[F.sum(k).alias(k) for k in bins],
    )
    named = variants.select("movie_id", "_first", "title", "genre")
    return totals.join(named, ["movie_id", "_first"]).select(
        "movie_id", "title", "genre", "total_ratings", "average_rating", F.struct(*bins).alias("rating_distribution")
    )


def rating_documents(clean: DataFrame) -> DataFrame:
    """The ratings collection: one flat typed row per cleansed row, snake_case names."""
    return clean.select(
        F.col("seq").cast("bigint"),
        F.col("user_id").cast("bigint"),
        F.col("movie_id").cast("bigint"),
        F.col("title").cast("string"),
        F.col("genre").cast("string"),
        F.col("rating").cast("int"),
    )


def summarise_rating_lists(lists: DataFrame) -> DataFrame:
    """Per rating list: its length and the fields of its first entry."""
    first = F.get(F.col("ratings"), 0)
    return lists.select(
        "user_id",
        F.size("ratings").cast("bigint").alias("rating_count"),
        first["movie_id"].alias("first_movie_id"),
        first["title"].alias("first_title"),
        first["rating"].alias("first_rating"),
    )


def rating_list_summary(clean: DataFrame, order: str = "seq") -> DataFrame:
    """The same summary straight from the flat rows, without building the lists.

    The count and the first seq per user are one hash aggregate and the first entry is
    fetched with ``first_rows``, so a user with millions of ratings costs partial aggregates
    rather than one huge array.
    """
    rows = clean.where(F.col("user_id").isNotNull())
    stats = rows.groupBy("user_id").agg(
        F.count("*").alias("rating_count"), F.min(order).alias("_first")
    )
    first = first_rows(rows, "user_id", order, stats, ["movie_id", "title", "rating"])
    return stats.join(first, "user_id").select(
        "user_id",
        "rating_count",
        F.col("movie_id").alias("first_movie_id"),
        F.col("title").alias("first_title"),
        F.col("rating").cast("double").alias("first_rating"),
    )


def to_export_documents(lists: DataFrame) -> DataFrame:
    """Rename rating lists to the exported field names userID / movieID."""
    return lists.select(
        F.col("user_id").alias("userID"),
        F.transform(
            "ratings",
            lambda e: F.struct(
                e["movie_id"].alias("movieID"),
                e["title"].alias("title"),
                e["genre"].alias("genre"),
                e["rating"].alias("rating"),
            ),
        ).alias("ratings"),
    )


def from_export_documents(docs: DataFrame) -> DataFrame:
    """Inverse of ``to_export_documents``."""
    return docs.select(
        F.col("userID").alias("user_id"),
        F.transform(
            "ratings",
            lambda e: F.struct(
                e["movieID"].alias("movie_id"),
                e["title"].alias("title"),
                e["genre"].alias("genre"),
                e["rating"].alias("rating"),
            ),
        ).alias("ratings"),
    )


def user_history_chunks(
    clean: DataFrame, chunk_size: int = 1000, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Each user's history in input order, split into documents of at most ``chunk_size``.

    The bounded form of ``user_documents`` for users with enormous histories: rows are
    numbered globally by (user_id, order) with range partitions, so even a user holding a
    third of all rows is spread over many tasks; each row's chunk is its position within the
    user divided by ``chunk_size``, and every (user, chunk) group holds at most
    ``chunk_size`` entries.  Output: user_id, chunk (from 0), first_position, entries.
    """
    rows = clean.where(F.col("user_id").isNotNull())
    numbered = ordered_index(rows, ["user_id", *order], "_pos")
    starts = numbered.groupBy("user_id").agg(F.min("_pos").alias("_start"))
    local = F.col("_pos") - F.col("_start")
    placed = numbered.join(starts, "user_id").withColumn(
        "chunk", F.floor(local / F.lit(chunk_size)).cast("bigint")
    ).withColumn("_local", local)
    fields = {
        "movie_id": F.col("movie_id"),
        "title": F.col("title"),
        "genre": F.col("genre"),
        "rating": F.col("rating").cast("int"),
    }
    # Dealt by chunk as well, so that the join above can split a hot user and no task gets all of them.
    return placed.repartition("user_id", "chunk").groupBy("user_id", "chunk").agg(
        F.min("_local").alias("first_position"),
        _ordered_list(["_local"], fields).alias("entries"),
    )
