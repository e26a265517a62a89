"""Jobs over the stored users and movies collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import collections as C
from cinelytics.operators import documents
from cinelytics.plans.ratings import cleansed, ratings_table
from cinelytics.plans.ratings import MOVIE_DOCUMENTS_SQL, USER_DOCUMENTS_SQL
from cinelytics.plans.sql import CLEAN_CTE
from cinelytics.session import scratch_path
from cinelytics.sources.store import CollectionStore
from cinelytics.sources.tables import STORED_MOVIES, STORED_USERS, read_table, table_path


def stored_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STORED_USERS)


def stored_movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STORED_MOVIES)


def high_rated_users(spark: SparkSession, root: str, x: float = 4.0) -> DataFrame:
    """User documents with a mean rating of at least ``x``, history included."""
    return C.users_with_mean_at_least(stored_users(spark, root), x)


HIGH_RATED_USERS_SQL = "SELECT * FROM stored_users WHERE average_rating >= 4.0"


def movies_by_genre(spark: SparkSession, root: str, g: str = "Drama") -> DataFrame:
    """Movie documents whose genre equals ``g`` exactly."""
    return C.movies_of_genre(stored_movies(spark, root), g)


MOVIES_BY_GENRE_SQL = "SELECT * FROM stored_movies WHERE genre = 'Drama'"


def movies_above_threshold(
    spark: SparkSession, root: str, x: float = 4.5, k: int = 5
) -> DataFrame:
    """``k`` movie documents with a mean of at least ``x`` (the lowest ids), unranked."""
    return C.movies_with_mean_at_least(stored_movies(spark, root), x, k)


MOVIES_ABOVE_THRESHOLD_SQL = (
    "SELECT * FROM stored_movies WHERE average_rating >= 4.5 ORDER BY movie_id LIMIT 5"
)


def genre_movie_counts(spark: SparkSession, root: str) -> DataFrame:
    """Movie documents per stored genre value."""
    return C.movies_per_genre(stored_movies(spark, root))


GENRE_MOVIE_COUNTS_SQL = "SELECT genre, count(*) AS movie_count FROM stored_movies GROUP BY genre"


def top_genres_by_movies(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` genres with the most movie documents."""
    return C.top_genres_by_movies(stored_movies(spark, root), k)


TOP_GENRES_BY_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY movie_count DESC, genre NULLS LAST) AS INTEGER) AS rank, *
FROM (SELECT genre, count(*) AS movie_count FROM stored_movies GROUP BY genre) g
ORDER BY movie_count DESC, genre NULLS LAST LIMIT 5"""


def stored_user_checks(spark: SparkSession, root: str) -> DataFrame:
    """(user_id, reason) for stored users whose figures disagree with their history."""
    return C.user_document_problems(stored_users(spark, root))


def _differs_sql(a: str, b: str) -> str:
    return f"abs(({a}) - ({b})) > 1e-9 * greatest(abs({a}), abs({b}))"


STORED_USER_CHECKS_SQL = f"""
WITH u AS (
  SELECT user_id, total_ratings, average_rating, len(rating_history) AS n,
         len(list_filter(rating_history, lambda e: e.rating IS NOT NULL)) AS n_rated,
         list_sum(list_transform(list_filter(rating_history, lambda e: e.rating IS NOT NULL),
                                 lambda e: e.rating)) AS total,
         len(list_filter(rating_history, lambda e: e.title IS NULL OR e.title = 'nan')) AS bad
  FROM stored_users)
SELECT user_id, 'count_mismatch' AS reason FROM u WHERE total_ratings <> n
UNION ALL
SELECT user_id, 'average_mismatch' FROM u
WHERE coalesce(n, 0) = 0 OR n_rated = 0
   OR {_differs_sql('average_rating', 'CAST(total AS DOUBLE) / n_rated')}
UNION ALL
SELECT user_id, 'missing_title' FROM u WHERE bad > 0"""


def stored_movie_checks(spark: SparkSession, root: str) -> DataFrame:
    """(movie_id, reason) for stored movies whose histogram, count and mean disagree."""
    return C.movie_document_problems(stored_movies(spark, root))


_BINS = [f"rating_distribution['{k}']" for k in range(1, 6)]

STORED_MOVIE_CHECKS_SQL = f"""
SELECT movie_id, 'bins_exceed_total' AS reason FROM stored_movies
WHERE {' OR '.join(f'{b} IS NULL OR {b} < 0' for b in _BINS)}
   OR ({' + '.join(_BINS)}) > total_ratings
UNION ALL
SELECT movie_id, 'average_mismatch' FROM stored_movies
WHERE {_differs_sql('average_rating * total_ratings',
                    'CAST(' + ' + '.join(f'{k} * {b}' for k, b in enumerate(_BINS, 1)) + ' AS DOUBLE)')}
   OR average_rating < 0 OR average_rating > 5
UNION ALL
SELECT movie_id, 'missing_title' FROM stored_movies WHERE title IS NULL OR title = 'nan'"""


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Movie ids that would repeat if fresh movie documents were appended to the store."""
    incoming = documents.movie_documents(cleansed(spark, root))
    return C.repeated_keys("movie_id", stored_movies(spark, root), incoming)


UNIQUE_KEY_VIOLATIONS_SQL = f"""WITH {CLEAN_CTE}
SELECT movie_id, count(*) AS occurrences
FROM (SELECT movie_id FROM stored_movies
      UNION ALL SELECT DISTINCT movie_id FROM clean)
GROUP BY movie_id HAVING count(*) > 1"""


def _upsert_into_store(
    spark: SparkSession, root: str, table: str, name: str, incoming: DataFrame, key: str
) -> DataFrame:
    store = CollectionStore(spark, scratch_path(spark, "store"))
    store.adopt(name, table_path(root, table))
    merged = C.upsert(store.read(name), incoming, key)
    store.replace(name, merged)
    return store.read(name)


def upsert_movie_documents(spark: SparkSession, root: str) -> DataFrame:
    """Merge fresh movie documents into the stored movies collection in one commit.

    Incoming documents replace stored ones with the same movie_id whole; other stored
    documents stay as they are.
    """
    incoming = documents.movie_documents(cleansed(spark, root))
    return _upsert_into_store(spark, root, STORED_MOVIES, "movies", incoming, "movie_id")


UPSERT_MOVIE_DOCUMENTS_SQL = f"""
WITH docs AS ({MOVIE_DOCUMENTS_SQL})
SELECT * FROM docs
UNION ALL
SELECT * FROM stored_movies WHERE movie_id NOT IN (SELECT movie_id FROM docs)"""


def upsert_user_documents(spark: SparkSession, root: str) -> DataFrame:
    """Merge fresh user documents into the stored users collection in one commit."""
    incoming = documents.user_documents(cleansed(spark, root))
    return _upsert_into_store(spark, root, STORED_USERS, "users", incoming, "user_id")


UPSERT_USER_DOCUMENTS_SQL = f"""
WITH docs AS ({USER_DOCUMENTS_SQL})
SELECT * FROM docs
UNION ALL
SELECT * FROM stored_users WHERE user_id NOT IN (SELECT user_id FROM docs)"""


def collection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Documents, data files and bytes per stored collection, plus a whole-store row."""
    parts = {
        "users": stored_users(spark, root),
        "movies": stored_movies(spark, root),
        "ratings": ratings_table(spark, root),
    }
    per_file = None
    for name, df in parts.items():
        files = (
            df.select(
                F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_size").alias("file_size"),
            )
            .groupBy("file_path", "file_size")
            .agg(F.count("*").alias("documents"))
            .withColumn("collection", F.lit(name))
        )
        per_file = files if per_file is None else per_file.unionByName(files)
    # A row without a file for each collection, so that an empty one is listed too.
    names = spark.createDataFrame([(name, 0, 0) for name in parts], "collection string, documents long, file_size long")
    per_file = per_file.unionByName(names, allowMissingColumns=True)
    return (
        per_file.rollup("collection")
        .agg(
            F.sum("documents").cast("bigint").alias("documents"),
            F.count("file_path").alias("files"),
            F.sum("file_size").cast("bigint").alias("bytes"),
        )
    )
