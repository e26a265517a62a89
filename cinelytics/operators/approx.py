"""Approximate summaries for very large rating tables.

Distinct counts use HyperLogLog++ sketches and frequent movies a frequent-items sketch, both merged
map-side.  Both keep memory per task bounded no matter how
large the table or how hot one key is.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches (about 1 % error).
SKETCH_RSD = 0.01


def approx_profile(clean: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Exact row count and sketched distinct users, movies and genres."""
    return clean.agg(
        F.count("*").alias("total_rows"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("unique_users"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("unique_movies"),
        F.approx_count_distinct("genre", rsd).cast("double").alias("unique_genres"),
    )


def approx_genre_reach(clean: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per genre: sketched distinct users and the exact number of rows."""
    return clean.groupBy("genre").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.count("*").alias("rating_count"),
    )


def frequent_movies(
    clean: DataFrame,
    share: float = 0.01,
    max_error: float = 0.001,
    key: str = "movie_id",
) -> DataFrame:
    """Movies holding at least ``share`` of all rows, with estimated counts, in one pass.

    Every key with a share of at least ``share`` is reported, no key below ``share / 2`` is,
    and each estimate is within ``max_error`` x rows of the true count.  Repeated rows count
    each time.
    """
    tracked = ceil(5 / max_error)  # the sketch errs by less than 4 / tracked of the rows
    # At 3/4 of the share: a true share keeps its estimate above it, half a share below.
    most = ceil(1 / (0.75 * share)) + 1
    found = clean.agg(
        F.count("*").alias("rows"), F.expr(f"approx_top_k({key}, {most}, {tracked}) FILTER (WHERE {key} IS NOT NULL)").alias("top")
    )
    return found.select("rows", F.inline("top")).where(F.col("count") >= F.col("rows") * (0.75 * share)).select(
        F.col("item").alias(key), F.col("count").alias("rating_count")
    )
