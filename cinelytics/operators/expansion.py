"""Stand-in ratings for catalog films, generated as a distributed table expansion.

Every draw is a hash of a seed, a salt naming the kind of draw, and the row's own values, so
the expansion is repeatable and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.ratings import seeded_hash
from cinelytics.operators.numbering import ordered_index, ordered_offsets

# Generated rows per film, inclusive bounds.
MIN_ROWS = 100
MAX_ROWS = 300
# Cumulative weights of ratings 1..5 when rating k is drawn with probability k/15:
# a draw d in 0..14 gives the first k with d < bound.
RATING_BOUNDS = (1, 3, 6, 10, 15)


def rows_per_film(seed: int, key: Column) -> Column:
    span = MAX_ROWS - MIN_ROWS + 1
    return F.lit(MIN_ROWS) + F.pmod(seeded_hash(seed, F.lit("rows"), key), F.lit(span))


def weighted_rating(seed: int, *keys: Column) -> Column:
    """A rating 1..5 drawn with probability k/15 for rating k."""
    d = F.pmod(seeded_hash(seed, F.lit("rating"), *keys), F.lit(RATING_BOUNDS[-1]))
    out = F.lit(len(RATING_BOUNDS))
    for k in range(len(RATING_BOUNDS) - 1, 0, -1):
        out = F.when(d < RATING_BOUNDS[k - 1], F.lit(k)).otherwise(out)
    return out


def generate_ratings(
    films: DataFrame, order: list[str], next_movie_id: int, next_user_id: int, seed: int
) -> DataFrame:
    """Expand films (tconst, title, genre) into generated rating rows.

    Films get consecutive movie ids from ``next_movie_id`` in ``order``; each film gets
    between 100 and 300 rows, and every generated row its own user id, consecutive from
    ``next_user_id`` across films in the same order.
    """
    numbered = ordered_index(films, order, "_film_pos")
    sized = numbered.withColumn("_n", rows_per_film(seed, F.col("tconst")))
    placed = ordered_offsets(sized, ["_film_pos"], "_n", "_first_user")
    exploded = placed.select(
        (F.lit(next_movie_id) + F.col("_film_pos")).cast("bigint").alias("movie_id"),
        "title",
        "genre",
        "_first_user",
        F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_k"),
    )
    return exploded.select(
        (F.lit(next_user_id) + F.col("_first_user") + F.col("_k")).cast("bigint").alias("user_id"),
        "movie_id",
        "title",
        "genre",
        weighted_rating(seed, F.col("movie_id"), F.col("_k")).cast("double").alias("rating"),
    )
