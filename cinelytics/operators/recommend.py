"""Collaborative filtering with alternating least squares (``pyspark.ml``).

ALS needs 32-bit ids, while user and movie ids are sparse 64-bit values, so ids are numbered
densely (``dense_index``), ratings are encoded to index triples with joins (``encode``), and
results are mapped back to the original ids with joins (``decode``), never through driver-side
dictionaries.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators.numbering import ordered_index
from cinelytics.operators.toplists import top_lists

# Model settings of the standard run.
RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1
SEED = 42


def dense_index(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``key`` numbered 0, 1, ... in ascending order: (id, idx)."""
    ids = df.where(F.col(key).isNotNull()).select(F.col(key).alias("id")).distinct()
    return ordered_index(ids, ["id"], "idx").select("id", F.col("idx").cast("int"))


def dense_id_index(trainable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(user index, movie index), each (id, idx)."""
    return dense_index(trainable, "user_id"), dense_index(trainable, "movie_id")


def encode(
    trainable: DataFrame, users: DataFrame, movies: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """(seq, user_idx, movie_idx, rating float, *keep) for every row; ids map through
    equi-joins (adaptive execution broadcasts the index tables when they are small)."""
    u = users.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    m = movies.select(F.col("id").alias("movie_id"), F.col("idx").alias("movie_idx"))
    return (
        trainable.join(u, "user_id")
        .join(m, "movie_id")
        .select(
            "seq", "user_idx", "movie_idx", F.col("rating").cast("float").alias("rating"), *keep
        )
    )


def decode(encoded: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """(seq, user_id, movie_id, rating) for every encoded row."""
    u = users.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    m = movies.select(F.col("id").alias("movie_id"), F.col("idx").alias("movie_idx"))
    return (
        encoded.join(u, "user_idx")
        .join(m, "movie_idx")
        .select("seq", "user_id", "movie_id", "rating")
    )


class UntrainedModel:
    """Stands in for a model when there are no training rows: it knows no user and no movie."""

    def __init__(self, spark: SparkSession):
        self.userFactors, self.itemFactors = (
            spark.createDataFrame([], "id int, features array<float>") for _ in range(2)
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.lit(False)).withColumn("prediction", F.lit(None).cast("float"))


Model = ALSModel | UntrainedModel


def fit(
    train: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    seed: int = SEED,
    blocks: int | None = None,
) -> Model:
    """Explicit-feedback ALS on (user_idx, movie_idx, rating) rows.

    Ratings and factors are split into ``blocks`` user and item blocks (default: the
    session's default parallelism), so the work of each half-iteration spreads over the
    whole cluster rather than a fixed handful of tasks.
    """
    if train.isEmpty():
        return UntrainedModel(train.sparkSession)
    blocks = blocks or max(1, train.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        userCol="user_idx",
        itemCol="movie_idx",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
    )
    return als.fit(train)


def load(path: str) -> ALSModel:
    """A model saved with ``model.write().save(path)``, for scoring in a later job."""
    return ALSModel.load(path)


def predict(model: Model, rows: DataFrame) -> DataFrame:
    """Score rows whose user and movie both have factors; other rows are dropped."""
    return model.transform(rows).withColumn("prediction", F.col("prediction").cast("float"))


def rmse(predictions: DataFrame) -> DataFrame:
    """(rmse, scored_rows); rmse is null when nothing was scored."""
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count("*").alias("scored_rows")
    )


def mean_baseline_rmse(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """RMSE on the scored rows of always predicting the training mean."""
    mean = train.agg(F.avg(F.col("rating").cast("double"))).scalar()
    err = F.col("rating").cast("double") - mean
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("mean_rmse"))


def factors(model: Model, users: DataFrame, movies: DataFrame) -> DataFrame:
    """(kind, id, features) for every user and movie the model has factors for."""
    u = model.userFactors.select(F.col("id").alias("idx"), "features").join(users, "idx")
    m = model.itemFactors.select(F.col("id").alias("idx"), "features").join(movies, "idx")
    return u.select(F.lit("user").alias("kind"), "id", "features").unionByName(
        m.select(F.lit("movie").alias("kind"), "id", "features")
    )


def indexed_factors(model: Model) -> DataFrame:
    """(kind, idx, features) as the model holds them."""
    u = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("idx"), "features")
    m = model.itemFactors.select(F.lit("movie").alias("kind"), F.col("id").alias("idx"), "features")
    return u.unionByName(m)


def _with_ids(factors: DataFrame, index: DataFrame) -> DataFrame:
    """(id, features) under original ids."""
    return factors.select(F.col("id").alias("idx"), "features").join(index, "idx").select("id", "features")


def _as_lists(lists: DataFrame, owner: str, item: str) -> DataFrame:
    named = F.transform("entries", lambda e: F.struct(e["item"].alias(item), e["score"].alias("rating")))
    return lists.select(F.col("owner").alias(owner), named.alias("recommendations"))


def recommend_movies(
    model: Model,
    users: DataFrame,
    movies: DataFrame,
    n: int = 10,
    subset: DataFrame | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Top ``n`` movies per user with original ids, equal scores going to the smaller id.

    ``subset`` is a frame of user_id values; without it every user with factors gets a list.
    ``seen`` has (user_id, movie_id) pairs to leave out; without it rated movies are included.
    """
    owners = _with_ids(model.userFactors, users)
    if subset is not None:
        owners = owners.join(subset.select(F.col("user_id").alias("id")), "id", "left_semi")
    if seen is not None:
        seen = seen.select(F.col("user_id").alias("owner"), F.col("movie_id").alias("item"))
    return _as_lists(top_lists(owners, _with_ids(model.itemFactors, movies), n, seen), "user_id", "movie_id")


def recommend_users(model: Model, users: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` users per movie, with original ids."""
    lists = top_lists(_with_ids(model.itemFactors, movies), _with_ids(model.userFactors, users), n)
    return _as_lists(lists, "movie_id", "user_id")


def flatten_lists(lists: DataFrame, owner: str, item: str, k: int) -> DataFrame:
    """(owner_id, position, item_id, score) for the first ``k`` entries of each list."""
    head = F.slice("recommendations", 1, k)
    return lists.select(
        F.col(owner).alias("owner_id"), F.posexplode(head).alias("_pos", "_e")
    ).select(
        "owner_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col(f"_e.{item}").alias("item_id"),
        F.col("_e.rating").alias("score"),
    )


def coverage(model: Model, n: int = 10) -> DataFrame:
    """How many of the movies with factors appear in at least one user's top-``n`` list.

    One row: movies, recommended_movies and coverage (their ratio).  The lists come from the
    blocked all-user scoring; only the distinct recommended movie indexes are kept.
    """
    listed = (
        top_lists(model.userFactors, model.itemFactors, n)
        .select(F.explode("entries.item").alias("movie_idx"))
        .distinct()
        .agg(F.count("*").alias("recommended_movies"))
    )
    total = model.itemFactors.agg(F.count("*").alias("movies"))
    both = total.unionByName(listed, allowMissingColumns=True).agg(
        F.max("movies").alias("movies"), F.max("recommended_movies").alias("recommended_movies")
    )
    return both.withColumn(
        "coverage", F.try_divide(F.col("recommended_movies"), F.col("movies"))
    )
