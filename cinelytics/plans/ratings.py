"""Jobs over the ratings table: cleansing, capping, statistics, rankings and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import cleansing, documents, opinions, reduction, statistics
from cinelytics.operators.approx import approx_genre_reach, approx_profile, frequent_movies
from cinelytics.operators.sampling import seeded_shuffle
from cinelytics.operators.similarity import similar_audiences
from cinelytics.plans.sql import CLEAN_CTE, TRAINABLE_CTE
from cinelytics.schemas import CLEAN_COLUMNS, RATINGS_COLUMNS
from cinelytics.sources.tables import (
    RATINGS,
    STORED_MOVIES,
    STORED_USERS,
    read_table,
)


def ratings_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RATINGS)


def cleansed(spark: SparkSession, root: str) -> DataFrame:
    """The ratings table cleansed, with the cleansed columns only."""
    return cleansing.cleanse_ratings(ratings_table(spark, root)).select(*CLEAN_COLUMNS)


# --- cleansing and capping -------------------------------------------------------------


def cleanse_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Drop incomplete or out-of-range ratings, strip genre white space, truncate ratings."""
    return cleansed(spark, root)


CLEANSE_RATINGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def filter_trainable(spark: SparkSession, root: str) -> DataFrame:
    """Rows with both ids and a rating from 1 to 5, values unchanged."""
    return cleansing.trainable_ratings(ratings_table(spark, root)).select(
        "seq", "user_id", "movie_id", "title", "genre", "rating"
    )


FILTER_TRAINABLE_SQL = (
    f"WITH {TRAINABLE_CTE} SELECT seq, user_id, movie_id, title, genre, rating FROM trainable"
)


def limit_users(spark: SparkSession, root: str, max_users: int | None = 100) -> DataFrame:
    """All rows of the first ``max_users`` users to appear in seq order (null is a user)."""
    return reduction.limit_users(ratings_table(spark, root), max_users).select(*RATINGS_COLUMNS)


def _first_keys_sql(key: str, n: int, source: str = "movie_ratings") -> str:
    return f"""
SELECT * FROM {source} r
WHERE EXISTS (
  SELECT 1 FROM (
    SELECT {key} FROM {source} GROUP BY {key} ORDER BY min(seq) LIMIT {n}
  ) k WHERE k.{key} IS NOT DISTINCT FROM r.{key})"""


LIMIT_USERS_SQL = _first_keys_sql("user_id", 100)


def limit_movies(spark: SparkSession, root: str, max_movies: int | None = 500) -> DataFrame:
    """All rows of the first ``max_movies`` movies to appear in seq order (null is a movie)."""
    return reduction.limit_movies(ratings_table(spark, root), max_movies).select(
        *RATINGS_COLUMNS
    )


LIMIT_MOVIES_SQL = _first_keys_sql("movie_id", 500)


def reduce_ratings(
    spark: SparkSession, root: str, max_users: int | None = 100, max_movies: int | None = 500
) -> DataFrame:
    """First ``max_users`` users, then the first ``max_movies`` movies among their rows."""
    df = ratings_table(spark, root)
    return reduction.reduce_ratings(df, max_users, max_movies).select(*RATINGS_COLUMNS)


REDUCE_RATINGS_SQL = f"""
WITH users_kept AS ({_first_keys_sql('user_id', 100)})
{_first_keys_sql('movie_id', 500, 'users_kept')}"""


def dedupe_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct seq, all columns unchanged."""
    return cleansing.drop_redeliveries(ratings_table(spark, root)).select(*RATINGS_COLUMNS)


DEDUPE_REDELIVERIES_SQL = "SELECT DISTINCT ON (seq) * FROM movie_ratings"


def current_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each user's current rating of each movie, the one before it and the number of ratings."""
    once = cleansing.drop_redeliveries(ratings_table(spark, root))
    return opinions.current_ratings(cleansing.cleanse_ratings(once))


CURRENT_RATINGS_SQL = f"""WITH {CLEAN_CTE},
dated AS (SELECT DISTINCT c.*, r.rated_at FROM clean c JOIN movie_ratings r USING (seq)),
ranked AS (
  SELECT *, row_number() OVER latest AS age, lead(rating) OVER latest AS previous_rating,
         count(*) OVER (PARTITION BY user_id, movie_id) AS times_rated
  FROM dated
  WINDOW latest AS (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, seq DESC))
SELECT user_id, movie_id, title, genre, rating, rated_at, previous_rating, times_rated
FROM ranked WHERE age = 1"""


# --- keys and previews -----------------------------------------------------------------


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null user ids (kind user) and movie ids (kind movie)."""
    df = ratings_table(spark, root)
    users = df.where(F.col("user_id").isNotNull()).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id")
    )
    movies = df.where(F.col("movie_id").isNotNull()).select(
        F.lit("movie").alias("kind"), F.col("movie_id").alias("id")
    )
    return users.unionByName(movies).distinct()


DISTINCT_KEYS_SQL = """
SELECT DISTINCT 'user' AS kind, user_id AS id FROM movie_ratings WHERE user_id IS NOT NULL
UNION
SELECT DISTINCT 'movie' AS kind, movie_id AS id FROM movie_ratings WHERE movie_id IS NOT NULL"""


def next_ids(spark: SparkSession, root: str) -> DataFrame:
    """The next free user id and movie id (largest + 1, or 1000 when there is none)."""
    return statistics.next_ids(ratings_table(spark, root))


NEXT_IDS_SQL = """
SELECT coalesce(max(user_id) + 1, 1000) AS next_user_id,
       coalesce(max(movie_id) + 1, 1000) AS next_movie_id
FROM movie_ratings"""


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the lowest seq (head) and the ``n`` with the highest (tail)."""
    df = ratings_table(spark, root).select(*RATINGS_COLUMNS)
    head = df.orderBy(F.asc("seq")).limit(n).select(F.lit("head").alias("side"), "*")
    tail = df.orderBy(F.desc("seq")).limit(n).select(F.lit("tail").alias("side"), "*")
    return head.unionByName(tail)


PREVIEW_ROWS_SQL = """
(SELECT 'head' AS side, * FROM movie_ratings ORDER BY seq LIMIT 10)
UNION ALL
(SELECT 'tail' AS side, * FROM movie_ratings ORDER BY seq DESC LIMIT 10)"""


# --- filters over cleansed rows --------------------------------------------------------


def ratings_by_value(spark: SparkSession, root: str, v: int = 5) -> DataFrame:
    """Every cleansed row whose truncated rating equals ``v``."""
    return cleansed(spark, root).where(F.col("rating") == v)


RATINGS_BY_VALUE_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean WHERE rating = 5"


def high_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed rows rated 4 or more, with their rating category."""
    return statistics.high_ratings(cleansed(spark, root))


HIGH_RATINGS_SQL = f"WITH {CLEAN_CTE} SELECT *, 'High' AS rating_category FROM clean WHERE rating >= 4"


def rating_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ratings collection: one typed snake_case document per cleansed row."""
    return documents.rating_documents(cleansed(spark, root))


RATING_DOCUMENTS_SQL = CLEANSE_RATINGS_SQL


# --- statistics ------------------------------------------------------------------------


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, exact distinct users, movies and genres, and mean rating of cleansed rows."""
    return statistics.dataset_profile(cleansed(spark, root))


DATASET_PROFILE_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) AS total_rows, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT movie_id) AS unique_movies, count(DISTINCT genre) AS unique_genres,
       avg(rating) AS avg_rating
FROM clean"""


def user_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user: number of ratings and mean rating."""
    return statistics.user_stats(cleansed(spark, root))


USER_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM clean GROUP BY user_id"""


def movie_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per (movie_id, title, genre): number of ratings and mean rating."""
    return statistics.movie_stats(cleansed(spark, root))


MOVIE_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT movie_id, title, genre, count(*) AS rating_count, avg(rating) AS avg_rating
FROM clean GROUP BY movie_id, title, genre"""


def genre_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: number of ratings and mean rating."""
    return statistics.genre_stats(cleansed(spark, root))


GENRE_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT genre, count(*) AS rating_count, avg(rating) AS avg_rating FROM clean GROUP BY genre"""


def user_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Per user and genre: ratings, share of the user's ratings and mean rating."""
    return statistics.user_genre_affinity(cleansed(spark, root))


USER_GENRE_AFFINITY_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id, genre, count(*) AS rating_count,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share,
       avg(rating) AS avg_rating
FROM clean GROUP BY user_id, genre"""


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per rating value, ascending."""
    return statistics.rating_distribution(cleansed(spark, root))


RATING_DISTRIBUTION_SQL = f"""WITH {CLEAN_CTE}
SELECT rating, count(*) AS rating_count FROM clean GROUP BY rating ORDER BY rating"""


def genre_category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean per genre and rating category."""
    return statistics.genre_category_stats(cleansed(spark, root))


GENRE_CATEGORY_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT genre,
       CASE WHEN rating >= 4 THEN 'High' WHEN rating >= 3 THEN 'Medium' ELSE 'Low' END
         AS rating_category,
       count(*) AS rating_count, avg(rating) AS avg_rating
FROM clean GROUP BY 1, 2 ORDER BY 1, 2"""


def top_genres_by_ratings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` genres with the most ratings, with their mean."""
    return statistics.top_genres_by_ratings(cleansed(spark, root), k)


TOP_GENRES_BY_RATINGS_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, genre) AS INTEGER) AS rank, *
FROM (SELECT genre, count(*) AS rating_count, avg(rating) AS avg_rating
      FROM clean GROUP BY genre) g
ORDER BY rating_count DESC, genre LIMIT 5"""


def top_users_by_count(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most active users."""
    return statistics.top_users_by_count(cleansed(spark, root), k)


TOP_USERS_BY_COUNT_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, user_id) AS INTEGER) AS rank, *
FROM (SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating
      FROM clean GROUP BY user_id) u
ORDER BY rating_count DESC, user_id LIMIT 5"""


def top_movies_by_average(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` movie groups with the highest mean rating, no minimum count."""
    return statistics.top_movies_by_average(cleansed(spark, root), k)


TOP_MOVIES_BY_AVERAGE_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id, title, genre) AS INTEGER)
         AS rank, *
FROM (SELECT movie_id, title, genre, count(*) AS rating_count, avg(rating) AS avg_rating
      FROM clean GROUP BY movie_id, title, genre) m
ORDER BY avg_rating DESC, movie_id, title, genre LIMIT 5"""


def count_where(spark: SparkSession, root: str, threshold: float = 4.0) -> DataFrame:
    """Stored users with mean >= 4.0, and cleansed ratings of 4 or more, in one row."""
    users = read_table(spark, root, STORED_USERS)
    high_users = users.where(F.col("average_rating") >= threshold).agg(
        F.count("*").alias("high_rated_users")
    )
    high = cleansed(spark, root).where(F.col("rating") >= 4).agg(
        F.count("*").alias("high_ratings")
    )
    return statistics.one_row(high_users, high)


COUNT_WHERE_SQL = f"""WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM stored_users WHERE average_rating >= 4.0) AS high_rated_users,
       (SELECT count(*) FROM clean WHERE rating >= 4) AS high_ratings"""


def collection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents in the users, movies and ratings collections, every row counted."""
    parts = [
        ("users", read_table(spark, root, STORED_USERS)),
        ("movies", read_table(spark, root, STORED_MOVIES)),
        ("ratings", ratings_table(spark, root)),
    ]
    counted = [
        df.agg(F.count("*").alias("documents")).select(
            F.lit(name).alias("collection"), "documents"
        )
        for name, df in parts
    ]
    return counted[0].unionByName(counted[1]).unionByName(counted[2])


COLLECTION_COUNTS_SQL = """
SELECT 'users' AS collection, count(*) AS documents FROM stored_users
UNION ALL SELECT 'movies', count(*) FROM stored_movies
UNION ALL SELECT 'ratings', count(*) FROM movie_ratings"""


# --- documents -------------------------------------------------------------------------


def user_rating_lists(spark: SparkSession, root: str) -> DataFrame:
    """One list per user of the cleansed rows in seq order."""
    return documents.user_rating_lists(cleansed(spark, root))


USER_RATING_LISTS_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id,
       list({{'movie_id': movie_id, 'title': title, 'genre': genre,
              'rating': CAST(rating AS DOUBLE)}} ORDER BY seq) AS ratings
FROM clean GROUP BY user_id ORDER BY user_id"""


def user_documents(spark: SparkSession, root: str) -> DataFrame:
    """The users collection built from the cleansed rows."""
    return documents.user_documents(cleansed(spark, root))


def user_history_chunks(spark: SparkSession, root: str, chunk_size: int = 1000) -> DataFrame:
    """Users' histories in input order as documents of at most ``chunk_size`` entries."""
    return documents.user_history_chunks(cleansed(spark, root), chunk_size)


USER_HISTORY_CHUNKS_SQL = f"""WITH {CLEAN_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) - 1 AS pos FROM clean)
SELECT user_id, pos // 1000 AS chunk, min(pos) AS first_position,
       list({{'movie_id': movie_id, 'title': title, 'genre': genre, 'rating': rating}}
            ORDER BY pos) AS entries
FROM numbered GROUP BY user_id, pos // 1000"""


USER_DOCUMENTS_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id, count(*) AS total_ratings, avg(rating) AS average_rating,
       list({{'movie_id': movie_id, 'title': title, 'genre': genre, 'rating': rating}}
            ORDER BY seq) AS rating_history
FROM clean GROUP BY user_id"""


def movie_documents(spark: SparkSession, root: str) -> DataFrame:
    """The movies collection built from the cleansed rows."""
    return documents.movie_documents(cleansed(spark, root))


MOVIE_DOCUMENTS_SQL = f"""WITH {CLEAN_CTE}
SELECT movie_id,
       arg_min(title, seq) AS title, arg_min(genre, seq) AS genre,
       count(*) AS total_ratings, avg(rating) AS average_rating,
       {{'1': CAST(count_if(rating = 1) AS BIGINT), '2': CAST(count_if(rating = 2) AS BIGINT),
        '3': CAST(count_if(rating = 3) AS BIGINT), '4': CAST(count_if(rating = 4) AS BIGINT),
        '5': CAST(count_if(rating = 5) AS BIGINT)}} AS rating_distribution
FROM clean GROUP BY movie_id"""


def document_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user rating list: its length and its first entry."""
    return documents.rating_list_summary(cleansed(spark, root))


DOCUMENT_SUMMARY_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id, count(*) AS rating_count,
       arg_min(movie_id, seq) AS first_movie_id, arg_min(title, seq) AS first_title,
       CAST(arg_min(rating, seq) AS DOUBLE) AS first_rating
FROM clean GROUP BY user_id"""


def movies_liked_together(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For each movie the ``n`` movies whose admirers overlap most with its own.

    A user likes a movie that they have given at least 4 in some cleansed row.
    """
    liked = cleansed(spark, root).where(F.col("rating") >= 4)
    return similar_audiences(liked.select("user_id", "movie_id"), n)


MOVIES_LIKED_TOGETHER_SQL = f"""WITH {CLEAN_CTE},
likes AS (SELECT DISTINCT user_id, movie_id FROM clean WHERE rating >= 4),
sizes AS (SELECT movie_id, count(*) AS size FROM likes GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_users
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id != b.movie_id GROUP BY ALL),
scored AS (
  SELECT p.*, shared_users / (s.size + t.size - shared_users) AS similarity
  FROM pairs p JOIN sizes s USING (movie_id) JOIN sizes t ON t.movie_id = similar_movie_id)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INTEGER) AS rank,
       similar_movie_id, shared_users, similarity
FROM scored QUALIFY rank <= 10"""


# --- approximate summaries -------------------------------------------------------------


def approx_dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count with sketched distinct users, movies and genres (within ~1 %)."""
    return approx_profile(cleansed(spark, root))


def approx_genre_user_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: sketched distinct users and exact rating count."""
    return approx_genre_reach(cleansed(spark, root))


def approx_most_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies drawing at least 1 % of all ratings, counted in one bounded-memory pass."""
    return frequent_movies(cleansed(spark, root), share=0.01, max_error=0.001)


# --- ordering ------------------------------------------------------------------------------


def shuffle_ratings(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Every row in a seeded random order, with a new position from 0 to rows - 1."""
    df = ratings_table(spark, root).select(*RATINGS_COLUMNS)
    return seeded_shuffle(df, seed, ["seq"], "position").select("position", *RATINGS_COLUMNS)
