"""Recommendation jobs: dense ids, the train/test split, ALS training, scoring and lists."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import recommend as rec
from cinelytics.operators import reduction
from cinelytics.operators.cleansing import trainable_ratings
from cinelytics.operators.sampling import split_by_pair
from cinelytics.plans.ratings import ratings_table
from cinelytics.session import materialize, scratch_path

SPLIT_SEED = 42
VALIDATION_SEED = 43


@dataclass
class Prepared:
    """Encoded ratings with their split, and the indexes that they are encoded by."""

    users: DataFrame  # id, idx
    movies: DataFrame  # id, idx
    encoded: DataFrame  # seq, user_idx, movie_idx, rating, split

    def side(self, split: str) -> DataFrame:
        return self.encoded.where(F.col("split") == split).drop("split")


def prepare(
    spark: SparkSession,
    root: str,
    max_users: int | None = None,
    max_movies: int | None = None,
    seed: int = SPLIT_SEED,
    output: str | None = None,
) -> Prepared:
    """Filter trainable rows, optionally cap them, number ids densely, encode and split.

    Encoded rows and indexes are stored once, under ``output``, so training, scoring and
    reporting read the same rows.
    """
    output = output or scratch_path(spark, "encoded-ratings")
    trainable = trainable_ratings(ratings_table(spark, root))
    trainable = reduction.reduce_ratings(trainable, max_users, max_movies)
    trainable = split_by_pair(trainable, seed).select(
        "seq", "user_id", "movie_id", "title", "genre", "rating", "split"
    )
    users, movies = rec.dense_id_index(trainable)
    users.write.parquet(f"{output}/users")
    movies.write.parquet(f"{output}/movies")
    stored = [spark.read.parquet(f"{output}/{side}") for side in ("users", "movies")]
    rec.encode(trainable, *stored, keep=("split",)).write.parquet(f"{output}/encoded")
    return stored_rows(spark, output)


def stored_rows(spark: SparkSession, path: str) -> Prepared:
    """What ``prepare`` stored under ``path``."""
    return Prepared(*[spark.read.parquet(f"{path}/{part}") for part in ("users", "movies", "encoded")])


@dataclass
class Trained:
    prepared: Prepared
    model: rec.Model
    folder: str  # where both are saved


def _save(model: rec.Model, folder: str) -> None:
    if isinstance(model, rec.ALSModel):
        model.write().save(f"{folder}/als")


def train(spark: SparkSession, root: str, output: str | None = None, **caps) -> Trained:
    """Prepare the rows, fit ALS on the training side and save both under ``output``."""
    output = output or scratch_path(spark, "als-model")
    prepared = prepare(spark, root, output=output, **caps)
    model = rec.fit(prepared.side("train"))
    _save(model, output)
    return Trained(prepared, model, output)


def trained(spark: SparkSession, root: str, saved: str | None = None) -> Trained:
    """The model that ``als_train`` saved in the folder ``saved``; without one, a new model."""
    if saved is None:
        return train(spark, root)
    prepared = stored_rows(spark, saved)
    if prepared.side("train").isEmpty():
        return Trained(prepared, rec.UntrainedModel(spark), saved)
    return Trained(prepared, rec.load(f"{saved}/als"), saved)


# --- jobs --------------------------------------------------------------------------------


def dense_id_index(spark: SparkSession, root: str) -> DataFrame:
    """(kind, id, idx): users and movies of the trainable rows numbered densely from 0."""
    trainable = trainable_ratings(ratings_table(spark, root))
    users, movies = rec.dense_id_index(trainable)
    return users.select(F.lit("user").alias("kind"), "id", "idx").unionByName(
        movies.select(F.lit("movie").alias("kind"), "id", "idx")
    )


DENSE_ID_INDEX_SQL = """
WITH trainable AS (
  SELECT * FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND rating >= 1 AND rating <= 5)
SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id AS id FROM trainable)
UNION ALL
SELECT 'movie', id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER)
FROM (SELECT DISTINCT movie_id AS id FROM trainable)"""


def encode_ids(spark: SparkSession, root: str) -> DataFrame:
    """(seq, user_idx, movie_idx, rating float) for every trainable row."""
    trainable = trainable_ratings(ratings_table(spark, root))
    users, movies = rec.dense_id_index(trainable)
    return rec.encode(trainable, users, movies)


ENCODE_IDS_SQL = """
WITH trainable AS (
  SELECT * FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND rating >= 1 AND rating <= 5),
u AS (SELECT id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS idx
      FROM (SELECT DISTINCT user_id AS id FROM trainable)),
m AS (SELECT id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS idx
      FROM (SELECT DISTINCT movie_id AS id FROM trainable))
SELECT seq, u.idx AS user_idx, m.idx AS movie_idx, CAST(rating AS FLOAT) AS rating
FROM trainable JOIN u ON user_id = u.id JOIN m ON movie_id = m.id"""


def decode_ids(spark: SparkSession, root: str) -> DataFrame:
    """(seq, user_id, movie_id, rating float): encoded rows mapped back to original ids."""
    trainable = trainable_ratings(ratings_table(spark, root))
    users, movies = rec.dense_id_index(trainable)
    encoded = rec.encode(trainable, users, movies)
    return rec.decode(encoded, users, movies)


DECODE_IDS_SQL = """
SELECT seq, user_id, movie_id, CAST(rating AS FLOAT) AS rating FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND rating >= 1 AND rating <= 5"""


def train_test_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Trainable rows labelled train or test (about 80/20), one label per user-movie pair."""
    trainable = trainable_ratings(ratings_table(spark, root))
    return split_by_pair(trainable, seed).select("seq", "user_id", "movie_id", "rating", "split")


def als_train(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """(kind, idx, features) of an ALS model fitted on the training rows.

    The model is saved in the new folder ``output``; the jobs below take that folder as ``saved``
    and then score with it instead of training again.
    """
    return rec.indexed_factors(train(spark, root, output).model)


def als_predict(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """Predictions for the test rows whose user and movie both have factors."""
    t = trained(spark, root, saved)
    return rec.predict(t.model, t.prepared.side("test")).select(
        "seq", "user_idx", "movie_idx", "rating", "prediction"
    )


def rmse(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """(rmse, scored_rows) of the model on the test rows."""
    t = trained(spark, root, saved)
    return rec.rmse(rec.predict(t.model, t.prepared.side("test")))


def als_vs_mean_baseline(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """The model's test RMSE against predicting the training mean, and the gain in percent."""
    t = trained(spark, root, saved)
    scored = materialize(rec.predict(t.model, t.prepared.side("test")), "als-scored")
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    mean = t.prepared.side("train").agg(F.avg(F.col("rating").cast("double"))).scalar()
    base = F.col("rating").cast("double") - mean
    out = scored.agg(
        F.sqrt(F.avg(err * err)).alias("als_rmse"),
        F.sqrt(F.avg(base * base)).alias("mean_rmse"),
        F.count("*").alias("scored_rows"),
    )
    return out.withColumn(
        "gain_pct",
        F.try_divide(F.col("mean_rmse") - F.col("als_rmse"), F.col("mean_rmse")) * F.lit(100.0),
    )


def als_factors(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """(kind, id, features): the model's factors under the original user and movie ids."""
    t = trained(spark, root, saved)
    return rec.factors(t.model, t.prepared.users, t.prepared.movies)


def _lowest_users(t: Trained, k: int) -> DataFrame:
    known = t.model.userFactors.select(F.col("id").alias("idx")).join(t.prepared.users, "idx")
    return known.orderBy("id").limit(k).select(F.col("id").alias("user_id"))


def recommend_for_users(
    spark: SparkSession, root: str, n: int = 10, users: int = 5, saved: str | None = None
) -> DataFrame:
    """Top ``n`` movies for the ``users`` lowest user ids the model knows."""
    t = trained(spark, root, saved)
    return rec.recommend_movies(
        t.model, t.prepared.users, t.prepared.movies, n, subset=_lowest_users(t, users)
    )


def recommend_for_all_users(spark: SparkSession, root: str, n: int = 10, saved: str | None = None) -> DataFrame:
    """Top ``n`` movies for every user the model knows."""
    t = trained(spark, root, saved)
    return rec.recommend_movies(t.model, t.prepared.users, t.prepared.movies, n)


def recommend_for_movies(spark: SparkSession, root: str, n: int = 10, saved: str | None = None) -> DataFrame:
    """For every movie, the ``n`` users with the highest predicted rating."""
    t = trained(spark, root, saved)
    return rec.recommend_users(t.model, t.prepared.users, t.prepared.movies, n)


def recommendation_coverage(spark: SparkSession, root: str, n: int = 10, saved: str | None = None) -> DataFrame:
    """Share of the movies the model knows that appear in at least one user's top ``n``."""
    return rec.coverage(trained(spark, root, saved).model, n)


def flatten_recommendations(spark: SparkSession, root: str, k: int = 5, saved: str | None = None) -> DataFrame:
    """The first ``k`` entries of each user's list, one row per entry."""
    lists = recommend_for_users(spark, root, saved=saved)
    return rec.flatten_lists(lists, "user_id", "movie_id", k)


def tune_recommender(
    spark: SparkSession,
    root: str,
    ranks: tuple[int, ...] = (5, 10, 20),
    reg_params: tuple[float, ...] = (0.01, 0.1, 1.0),
    output: str | None = None,
) -> DataFrame:
    """Validation error of each rank and regularisation, and the best one's error on the test rows.

    A fifth of the training pairs validates the models fitted on the others.  The best
    combination, with ties to the smaller rank and then the stronger regularisation, is fitted
    again on all training rows and saved in the new folder ``output``, which the jobs above take
    as ``saved``.
    """
    output = output or scratch_path(spark, "tuned-model")
    prepared = prepare(spark, root, output=output)
    divided = materialize(
        split_by_pair(prepared.side("train"), VALIDATION_SEED, keys=("user_idx", "movie_idx")), "tuning-rows"
    )
    fitting, validation = (divided.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    tried = {}
    for rank, reg_param in product(ranks, reg_params):
        model = rec.fit(fitting, rank=rank, reg_param=reg_param)
        tried[rank, reg_param] = rec.rmse(rec.predict(model, validation)).first()
    scored = [(found["rmse"], rank, -reg) for (rank, reg), found in tried.items() if found["rmse"] is not None]
    _, rank, reg = min(scored, default=(None, rec.RANK, -rec.REG_PARAM))
    best = rec.fit(prepared.side("train"), rank=rank, reg_param=-reg)
    _save(best, output)
    error = rec.rmse(rec.predict(best, prepared.side("test"))).first()["rmse"]
    rows = []
    for (r, p), found in tried.items():
        chosen = bool(scored) and (r, p) == (rank, -reg)
        rows.append((r, p, found["scored_rows"], found["rmse"], chosen, error if chosen else None))
    return spark.createDataFrame(
        rows, "rank int, reg_param double, scored_rows long, rmse double, chosen boolean, test_rmse double"
    )


def als_recommendation_run(
    spark: SparkSession,
    root: str,
    max_users: int = 500,
    max_movies: int = 1000,
    output: str | None = None,
) -> DataFrame:
    """The full run: filter, cap (500 users, 1000 movies), index, split, train, evaluate.

    Writes, under ``output``: the metrics, top-10 movies for the five lowest user ids, top-10
    users for every movie, and both lists' heads (5 and 3 entries) as flat rows with original
    ids.  Returns one row: train_rows, test_rows, scored_rows and rmse.
    """
    output = output or scratch_path(spark, "als-run")
    t = train(spark, root, max_users=max_users, max_movies=max_movies)
    enc = t.prepared.encoded
    counts = enc.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    scored = rec.rmse(rec.predict(t.model, t.prepared.side("test")))
    metrics = counts.unionByName(scored, allowMissingColumns=True).agg(
        F.max("train_rows").alias("train_rows"),
        F.max("test_rows").alias("test_rows"),
        F.max("scored_rows").alias("scored_rows"),
        F.max("rmse").alias("rmse"),
    )
    metrics.write.mode("overwrite").parquet(f"{output}/metrics")
    for_users = rec.recommend_movies(
        t.model, t.prepared.users, t.prepared.movies, 10, subset=_lowest_users(t, 5)
    )
    for_movies = rec.recommend_users(t.model, t.prepared.users, t.prepared.movies, 10)
    # each list set is scored once: written, then read back for its flat head
    for_users.write.mode("overwrite").parquet(f"{output}/movies_for_users")
    for_movies.write.mode("overwrite").parquet(f"{output}/users_for_movies")
    stored_users = spark.read.parquet(f"{output}/movies_for_users")
    stored_movies = spark.read.parquet(f"{output}/users_for_movies")
    rec.flatten_lists(stored_users, "user_id", "movie_id", 5).write.mode("overwrite").parquet(
        f"{output}/movies_for_users_head"
    )
    rec.flatten_lists(stored_movies, "movie_id", "user_id", 3).write.mode("overwrite").parquet(
        f"{output}/users_for_movies_head"
    )
    return spark.read.parquet(f"{output}/metrics")
