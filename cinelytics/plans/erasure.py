"""Erasing users from every stored collection."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import documents
from cinelytics.operators.cleansing import cleanse_ratings
from cinelytics.plans.ratings import ratings_table
from cinelytics.plans.sql import strip_sql
from cinelytics.session import scratch_path
from cinelytics.sources.store import CollectionStore
from cinelytics.sources.tables import RATINGS, STORED_MOVIES, STORED_USERS, read_table

log = logging.getLogger(__name__)
_OPEN = "movies_to_correct"


def erase(store: CollectionStore, user_ids: Iterable[int]) -> list[str]:
    """Remove users from the collections of ratings and users, and correct the movies they rated.

    First the movies to correct are written down, then each collection is replaced in one commit; a
    run that was stopped anywhere is finished by starting it again with the same users.  A corrected
    movie is computed from the remaining ratings, or goes if none are left.  Other movies stay as they
    are.  Returns folders with superseded data that earlier runs wrote and their owner has to delete;
    those of this run are deleted.
    """
    erased = F.col("user_id").isin(list(user_ids))
    rated = store.read(RATINGS).where(erased).select("movie_id")
    stored = store.read(STORED_USERS).where(erased).select(F.explode("rating_history.movie_id").alias("movie_id"))
    affected = rated.unionByName(stored)
    if _OPEN in store.collections():  # what a stopped run had still to do
        affected = affected.unionByName(store.read(_OPEN))
    store.replace(_OPEN, affected.dropna().distinct())

    store.delete_rows(RATINGS, erased)
    store.delete_rows(STORED_USERS, erased)
    affected = store.read(_OPEN)
    if not affected.isEmpty():
        movies = store.read(STORED_MOVIES)
        ratings = store.read(RATINGS).join(affected, "movie_id", "left_semi")
        corrected = documents.movie_documents(cleanse_ratings(ratings)).join(movies, "movie_id", "left_semi")
        unchanged = movies.join(affected, "movie_id", "left_anti")
        store.replace(STORED_MOVIES, unchanged.unionByName(corrected.select(*movies.columns)))
    left = [folder for name in (RATINGS, STORED_USERS, STORED_MOVIES) for folder in store.discard_unused(name)]
    store.replace(_OPEN, affected.limit(0))
    return left


def most_active_user(ratings: DataFrame) -> list[int]:
    """The user with the most rows, ties to the smaller id; none if no row has a user."""
    counts = ratings.where("user_id IS NOT NULL").groupBy("user_id").count()
    return [r["user_id"] for r in counts.orderBy(F.desc("count"), "user_id").limit(1).collect()]


def erase_users(
    spark: SparkSession, root: str, user_ids: list[int] | None = None, store_root: str | None = None
) -> DataFrame:
    """The stored movies after ``user_ids`` (by default the most active user) have been erased.

    A new store first takes in the ratings, users and movies.
    """
    store = CollectionStore(spark, store_root or scratch_path(spark, "erasure"))
    held = store.collections()
    if RATINGS not in held:
        store.write_in_parts(RATINGS, ratings_table(spark, root), "user_id")
    if STORED_USERS not in held:
        store.write_in_parts(STORED_USERS, read_table(spark, root, STORED_USERS), "user_id")
    if STORED_MOVIES not in held:
        store.replace(STORED_MOVIES, read_table(spark, root, STORED_MOVIES))
    left = erase(store, most_active_user(store.read(RATINGS)) if user_ids is None else user_ids)
    if left:
        log.warning("Superseded copies from earlier runs still hold erased data; delete them: %s", ", ".join(left))
    return store.read(STORED_MOVIES)


# Reference SQL (DuckDB) for the default user.
ERASE_USERS_SQL = f"""
WITH erased AS (
  SELECT user_id FROM movie_ratings WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
affected AS (
  SELECT movie_id FROM movie_ratings WHERE user_id IN (FROM erased)
  UNION SELECT unnest(rating_history).movie_id FROM stored_users WHERE user_id IN (FROM erased)),
remaining AS (
  SELECT seq, movie_id, title, {strip_sql('genre')} AS genre, CAST(trunc(rating) AS INTEGER) AS rating
  FROM movie_ratings
  WHERE user_id IS NOT NULL AND user_id NOT IN (FROM erased) AND movie_id IS NOT NULL AND title IS NOT NULL
    AND genre IS NOT NULL AND rating BETWEEN 0 AND 5 AND NOT isnan(rating))
SELECT movie_id, title, genre, total_ratings, average_rating, rating_distribution FROM stored_movies
WHERE movie_id NOT IN (SELECT movie_id FROM affected WHERE movie_id IS NOT NULL)
UNION ALL
SELECT movie_id, arg_min(title, seq), arg_min(genre, seq), count(*), avg(rating),
       {{'1': CAST(count_if(rating = 1) AS BIGINT), '2': CAST(count_if(rating = 2) AS BIGINT),
        '3': CAST(count_if(rating = 3) AS BIGINT), '4': CAST(count_if(rating = 4) AS BIGINT),
        '5': CAST(count_if(rating = 5) AS BIGINT)}}
FROM remaining WHERE movie_id IN (FROM affected) AND movie_id IN (SELECT movie_id FROM stored_movies)
GROUP BY movie_id"""
