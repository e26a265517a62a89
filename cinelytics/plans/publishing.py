"""Recommendation lists that are fit to be shown to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import documents
from cinelytics.operators import recommend as rec
from cinelytics.operators.cleansing import trainable_ratings
from cinelytics.operators.numbering import ordered_index
from cinelytics.plans.ratings import cleansed, ratings_table
from cinelytics.session import materialize, scratch_path
from cinelytics.sources.store import CollectionStore
from cinelytics.sources.tables import STORED_USERS, read_table

_COLUMNS = ("user_id", "position", "movie_id", "title", "score", "source")


def seen_movies(ratings: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id) of all rating rows, whatever their rating, and stored histories."""
    stored = stored_users.select("user_id", F.explode("rating_history.movie_id").alias("movie_id"))
    pairs = ratings.select("user_id", "movie_id").unionByName(stored)
    return pairs.dropna().distinct()


def popular_unseen(users: DataFrame, seen: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """For each user the ``n`` most rated movies that they haven't seen, by position from 1.

    Movies are numbered by popularity.  A user who has seen s of them finds ``n`` unseen ones, if
    there are so many, among the first n + s numbers.
    """
    ranked = ordered_index(movies.select("movie_id", "total_ratings"), [F.desc("total_ratings"), F.asc("movie_id")], "rank")
    ranked = materialize(ranked.select("movie_id", (F.col("rank") + 1).cast("int").alias("rank")), "popular-movies")
    known = seen.join(users, "user_id", "left_semi").join(ranked, "movie_id")
    taken = known.groupBy("user_id").agg(F.collect_set("rank").alias("taken"))
    last = F.least(F.lit(ranked.count()), F.size("taken") + n)
    open_ = F.array_except(F.when(last > 0, F.sequence(F.lit(1), last.cast("int"))), "taken")
    return (
        users.join(taken, "user_id", "left")
        .withColumn("taken", F.coalesce("taken", F.array().cast("array<int>")))
        .select("user_id", F.posexplode(F.slice(open_, 1, n)).alias("position", "rank"))
        .join(ranked, "rank")
        .select("user_id", (F.col("position") + 1).alias("position"), "movie_id")
    )


def publish_recommendations(
    spark: SparkSession, root: str, n: int = 10, store_root: str | None = None
) -> DataFrame:
    """``n`` movies for every user that they haven't seen yet, published in one commit.

    Users with a trainable rating get the movies with the highest predicted scores (``source`` is
    model), all others the most rated ones (popular, without a score).  Equal movies go by id.
    """
    ratings = ratings_table(spark, root)
    stored_users = read_table(spark, root, STORED_USERS)
    seen = materialize(seen_movies(ratings, stored_users), "seen-movies")
    movies = materialize(documents.movie_documents(cleansed(spark, root)), "movie-documents")

    trainable = trainable_ratings(ratings).select("seq", "user_id", "movie_id", "rating")
    users, films = (materialize(index, "ids") for index in rec.dense_id_index(trainable))
    model = rec.fit(materialize(rec.encode(trainable, users, films), "encoded-ratings"))
    scored = rec.flatten_lists(rec.recommend_movies(model, users, films, n, seen=seen), "user_id", "movie_id", n)
    by_model = scored.select(
        F.col("owner_id").alias("user_id"), "position", F.col("item_id").alias("movie_id"), "score", F.lit("model").alias("source")
    )

    everybody = ratings.select("user_id").unionByName(stored_users.select("user_id")).dropna().distinct()
    others = everybody.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    popular = popular_unseen(others, seen, movies, n).withColumns(
        {"score": F.lit(None).cast("float"), "source": F.lit("popular")}
    )
    store = CollectionStore(spark, store_root or scratch_path(spark, "published"))
    lists = by_model.unionByName(popular).join(movies.select("movie_id", "title"), "movie_id", "left")
    store.replace("recommendations", lists.select(*_COLUMNS))
    return store.read("recommendations")


# Reference SQL (DuckDB) for the lists of users whom the model doesn't know.
POPULAR_UNSEEN_SQL = """
WITH trainable AS (
  SELECT DISTINCT user_id FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND NOT isnan(rating)),
others AS (
  SELECT user_id FROM (SELECT user_id FROM movie_ratings UNION SELECT user_id FROM stored_users)
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM trainable)),
seen AS (
  SELECT user_id, movie_id FROM movie_ratings
  UNION SELECT user_id, unnest(rating_history).movie_id FROM stored_users),
counted AS (
  SELECT movie_id, count(*) AS total FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND title IS NOT NULL AND genre IS NOT NULL
    AND rating BETWEEN 0 AND 5 AND NOT isnan(rating) GROUP BY movie_id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY total DESC, movie_id) AS INTEGER) AS position, movie_id
FROM others CROSS JOIN counted ANTI JOIN seen USING (user_id, movie_id) QUALIFY position <= 10"""
