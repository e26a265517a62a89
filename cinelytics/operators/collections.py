"""Queries, checks and merges over stored document collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.statistics import top_k

# Relative tolerance when a stored mean is compared with the mean recomputed from its parts.
MEAN_TOLERANCE = 1e-9


def users_with_mean_at_least(users: DataFrame, x: float = 4.0) -> DataFrame:
    return users.where(F.col("average_rating") >= x)


def movies_of_genre(movies: DataFrame, genre: str = "Drama") -> DataFrame:
    """Exact, case- and space-sensitive genre match; a null genre never matches."""
    return movies.where(F.col("genre") == F.lit(genre))


def movies_with_mean_at_least(movies: DataFrame, x: float = 4.5, k: int = 5) -> DataFrame:
    """``k`` qualifying movies, unranked: the ones with the lowest ids."""
    return movies.where(F.col("average_rating") >= x).orderBy("movie_id").limit(k)


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Movie documents per stored genre value (null is one group)."""
    return movies.groupBy("genre").agg(F.count("*").alias("movie_count"))


def top_genres_by_movies(movies: DataFrame, k: int = 5) -> DataFrame:
    order = [F.desc("movie_count"), F.asc_nulls_last("genre")]
    return top_k(movies_per_genre(movies), order, k)


def _differs(a: Column, b: Column) -> Column:
    return F.abs(a - b) > F.lit(MEAN_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))


def _reasons(key: str, checks: dict[str, Column], df: DataFrame) -> DataFrame:
    flagged = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda r: r.isNotNull(),
    )
    return df.select(key, F.explode(flagged).alias("reason"))


def user_document_problems(users: DataFrame) -> DataFrame:
    """(user_id, reason) for stored users whose figures disagree with their history.

    count_mismatch: total_ratings differs from the history length.  average_mismatch: the
    mean differs from the history's mean (beyond a relative 1e-9) or the history is empty.
    missing_title: an entry's title is null or the text ``nan``.  All checks are expressions
    over the array, so no history is exploded or shuffled.
    """
    hist = F.col("rating_history")
    rated = F.filter(hist, lambda e: e["rating"].isNotNull())
    n_rated = F.size(rated)
    total = F.aggregate(rated, F.lit(0).cast("bigint"), lambda acc, e: acc + e["rating"])
    mean = F.try_divide(total.cast("double"), n_rated)
    checks = {
        "count_mismatch": F.col("total_ratings") != F.size(hist),
        "average_mismatch": (F.coalesce(F.size(hist), F.lit(0)) == 0)
        | (n_rated == 0)
        | _differs(F.col("average_rating"), mean),
        "missing_title": F.exists(
            hist, lambda e: e["title"].isNull() | (e["title"] == F.lit("nan"))
        ),
    }
    return _reasons("user_id", checks, users)


def movie_document_problems(movies: DataFrame) -> DataFrame:
    """(movie_id, reason) for stored movies whose histogram, count and mean disagree.

    bins_exceed_total: the five bins sum to more than total_ratings, or a bin is null or
    negative.  average_mismatch: mean x total differs from the sum of k x bin k (beyond a
    relative 1e-9), or the mean lies outside 0..5.  missing_title: null or the text ``nan``.
    """
    bins = [F.col("rating_distribution")[str(k)] for k in range(1, 6)]
    bin_sum = bins[0] + bins[1] + bins[2] + bins[3] + bins[4]
    weighted = bins[0] + 2 * bins[1] + 3 * bins[2] + 4 * bins[3] + 5 * bins[4]
    bad_bin = F.lit(False)
    for b in bins:
        bad_bin = bad_bin | b.isNull() | (b < 0)
    avg = F.col("average_rating")
    checks = {
        "bins_exceed_total": bad_bin | (bin_sum > F.col("total_ratings")),
        "average_mismatch": _differs(avg * F.col("total_ratings"), weighted.cast("double"))
        | (avg < 0)
        | (avg > 5),
        "missing_title": F.col("title").isNull() | (F.col("title") == F.lit("nan")),
    }
    return _reasons("movie_id", checks, movies)


def repeated_keys(key: str, *frames: DataFrame) -> DataFrame:
    """Keys occurring more than once across the frames, with their number of occurrences."""
    stacked = frames[0].select(key)
    for f in frames[1:]:
        stacked = stacked.unionByName(f.select(key))
    return (
        stacked.groupBy(key)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def upsert(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Incoming documents whole, plus existing documents whose key is not incoming.

    One anti join on the key; nothing is combined across the two sides.
    """
    kept = existing.join(incoming.select(key), on=key, how="left_anti")
    return incoming.unionByName(kept.select(*incoming.columns))
