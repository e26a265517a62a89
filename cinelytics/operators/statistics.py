"""Grouped statistics and rankings over cleansed rating rows.

Every statistic is one grouped aggregate; Spark combines partial counts and sums on the map
side, so a movie holding a tenth of all rows ships one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.ratings import rating_category


def _count_and_mean(rating: str = "rating") -> list[Column]:
    return [F.count("*").alias("rating_count"), F.avg(rating).alias("avg_rating")]


def user_stats(clean: DataFrame) -> DataFrame:
    """Per user: number of ratings (repeats count) and mean rating."""
    return clean.groupBy("user_id").agg(*_count_and_mean())


def movie_stats(clean: DataFrame) -> DataFrame:
    """Per (movie_id, title, genre): a movie rated under two titles gives two rows."""
    return clean.groupBy("movie_id", "title", "genre").agg(*_count_and_mean())


def genre_stats(clean: DataFrame) -> DataFrame:
    """Per genre text (case-sensitive, '' included): number of ratings and mean rating."""
    return clean.groupBy("genre").agg(*_count_and_mean())


def stats_by_level(clean: DataFrame) -> DataFrame:
    """User, movie and genre statistics in one pass, told apart by ``level``.

    One grouping-sets aggregate over (user_id), (movie_id, title, genre) and (genre): each
    row is expanded once per set and partially aggregated before the shuffle, so the ratings
    are read once instead of three times.  Columns a level does not group by are null.
    """
    gid = F.grouping_id("user_id", "movie_id", "title", "genre")
    # grouping_id sets a bit for every column the set leaves out (user_id is the highest bit)
    g = F.col("_gid")
    level = F.when(g == 0b0111, "user").when(g == 0b1000, "movie").when(g == 0b1110, "genre")
    return (
        clean.groupingSets(
            [["user_id"], ["movie_id", "title", "genre"], ["genre"]],
            "user_id",
            "movie_id",
            "title",
            "genre",
        )
        .agg(*_count_and_mean(), gid.alias("_gid"))
        .select(
            level.alias("level"),
            "user_id",
            "movie_id",
            "title",
            "genre",
            "rating_count",
            "avg_rating",
        )
    )


def user_genre_affinity(clean: DataFrame) -> DataFrame:
    """Per (user, genre): ratings, their share of the user's ratings, and the mean rating.

    Two hash aggregates joined on user_id rather than a window per user, so a user with a
    huge history is still combined map-side instead of landing whole in one task.
    """
    per_genre = clean.groupBy("user_id", "genre").agg(*_count_and_mean())
    per_user = clean.groupBy("user_id").agg(F.count("*").alias("_total"))
    return per_genre.join(per_user, "user_id").select(
        "user_id",
        "genre",
        "rating_count",
        (F.col("rating_count") / F.col("_total")).alias("share"),
        "avg_rating",
    )


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Rows per rating value that occurs, ascending."""
    return (
        clean.groupBy("rating")
        .agg(F.count("*").alias("rating_count"))
        .orderBy("rating")
    )


def with_rating_category(df: DataFrame) -> DataFrame:
    return df.withColumn("rating_category", rating_category("rating"))


def high_ratings(clean: DataFrame, threshold: int = 4) -> DataFrame:
    """Rows rated ``threshold`` or more, labelled with their category."""
    return with_rating_category(clean).where(F.col("rating") >= threshold)


def genre_category_stats(clean: DataFrame) -> DataFrame:
    """Count and mean per genre and category, ordered by both as text (High, Low, Medium)."""
    return (
        with_rating_category(clean)
        .groupBy("genre", "rating_category")
        .agg(*_count_and_mean())
        .orderBy("genre", "rating_category")
    )


def dataset_profile(clean: DataFrame) -> DataFrame:
    """Rows, exact distinct users, movies and genres, and the mean rating, in one pass."""
    return clean.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("movie_id").alias("unique_movies"),
        F.count_distinct("genre").alias("unique_genres"),
        F.avg("rating").alias("avg_rating"),
    )


def next_ids(df: DataFrame, first_id: int = 1000) -> DataFrame:
    """Next free user and movie id: the largest present id plus one, or ``first_id``."""
    return df.agg(
        F.coalesce(F.max("user_id") + 1, F.lit(first_id).cast("bigint")).alias("next_user_id"),
        F.coalesce(F.max("movie_id") + 1, F.lit(first_id).cast("bigint")).alias("next_movie_id"),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` with a ``rank`` from 1.

    The ordering runs as a per-task top-k followed by a merge of k rows per task; the rank
    window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[c for c in df.columns])


def top_genres_by_ratings(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genres with the most ratings; ties to the smaller genre text."""
    return top_k(genre_stats(clean), [F.desc("rating_count"), F.asc("genre")], k)


def top_users_by_count(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most active users; ties to the smaller user_id."""
    return top_k(user_stats(clean), [F.desc("rating_count"), F.asc("user_id")], k)


def top_movies_by_average(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (movie, title, genre) groups with the highest mean, however few ratings."""
    order = [F.desc("avg_rating"), F.asc("movie_id"), F.asc("title"), F.asc("genre")]
    return top_k(movie_stats(clean), order, k)


def one_row(*parts: DataFrame) -> DataFrame:
    """Place several one-row aggregates side by side without a join.

    Each part contributes its own columns; the parts are stacked with missing columns as null
    and folded with ``max`` (each column is non-null in exactly one part).
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = []
    for p in parts:
        cols.extend(p.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
