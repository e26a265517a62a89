"""Jobs that store cleansed ratings and documents and read them back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import collections as C
from cinelytics.operators import documents, statistics
from cinelytics.plans.ratings import MOVIE_DOCUMENTS_SQL, cleansed
from cinelytics.plans.sql import CLEAN_CTE
from cinelytics.schemas import CLEAN_COLUMNS, CLEAN_RATINGS, EXPORT_DOCUMENTS
from cinelytics.session import materialize, scratch_path
from cinelytics.sources.files import (
    read_csv,
    read_json_lines,
    write_csv,
    write_json_lines,
    write_parquet,
    write_partitioned,
)
from cinelytics.sources.store import CollectionStore
from cinelytics.sources.tables import STORED_MOVIES, STORED_USERS, read_table


def ratings_csv_roundtrip(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Cleansed ratings written as CSV with a header (replacing ``output``) and read back."""
    output = output or scratch_path(spark, "ratings-csv")
    write_csv(cleansed(spark, root), output)
    return read_csv(spark, output, CLEAN_RATINGS)


def json_documents_roundtrip(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """User rating lists written as JSON lines (userID, ratings[movieID ...]) and read back."""
    output = output or scratch_path(spark, "rating-lists-json")
    lists = documents.user_rating_lists(cleansed(spark, root))
    write_json_lines(documents.to_export_documents(lists), output)
    return documents.from_export_documents(read_json_lines(spark, output, EXPORT_DOCUMENTS))


def partitioned_ratings_layout(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Cleansed ratings stored one folder per rating value, sorted by user_id then movie_id.

    A read with a filter on rating opens only that value's folder.
    """
    output = output or scratch_path(spark, "ratings-by-value")
    write_partitioned(cleansed(spark, root), output, ["rating"], ["user_id", "movie_id"])
    return spark.read.schema(CLEAN_RATINGS).parquet(output).select(*CLEAN_COLUMNS)


# The fields that stored collections are looked up by.
INDEXED = {
    "users": ["user_id", "average_rating"],
    "movies": ["movie_id", "genre", "average_rating"],
    "ratings": ["user_id", "movie_id", "rating"],
}


def index_effectiveness(
    spark: SparkSession,
    root: str,
    user_id: int | None = None,
    movie_id: int | None = None,
    store_root: str | None = None,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """One lookup by each indexed field of each stored collection: its matches and the files it reads.

    The user and the movie to look up are by default those with the largest ids in the stored
    collections; an id that no document has matches nothing.
    """
    users, movies = read_table(spark, root, STORED_USERS), read_table(spark, root, STORED_MOVIES)
    largest = lambda rows, key: rows.agg(F.max(key)).first()[0]
    user_id = largest(users, "user_id") if user_id is None else user_id
    movie_id = largest(movies, "movie_id") if movie_id is None else movie_id
    store = CollectionStore(spark, store_root or scratch_path(spark, "lookups"))
    for name, rows in {"users": users, "movies": movies, "ratings": cleansed(spark, root)}.items():
        store.write_for_lookups(name, rows, INDEXED[name], rows_per_file)
    best = float("inf")
    lookups = [
        ("users", "user_id", user_id), ("users", "average_rating", 4.0, best),
        ("movies", "movie_id", movie_id), ("movies", "genre", "Drama"), ("movies", "average_rating", 4.5, best),
        ("ratings", "user_id", user_id), ("ratings", "movie_id", movie_id), ("ratings", "rating", 5),
    ]
    report = []
    for name, field, *wanted in lookups:
        found, files, read = store.find(name, field, *wanted)
        count = lambda n: F.lit(n).cast("long")
        report.append(found.agg(F.count("*").alias("matches")).select(
            F.lit(name).alias("collection"), F.lit(field).alias("field"), "matches",
            count(files).alias("files"), count(read).alias("files_read"),
        ))
    return reduce(DataFrame.unionByName, report)


# Reference SQL (DuckDB) for the matches of the default lookups.
INDEX_MATCHES_SQL = f"""WITH {CLEAN_CTE},
u AS (SELECT max(user_id) FROM stored_users), m AS (SELECT max(movie_id) FROM stored_movies)
SELECT 'users' AS collection, 'user_id' AS field, count(*) AS matches FROM stored_users WHERE user_id = (FROM u)
UNION ALL SELECT 'users', 'average_rating', count(*) FROM stored_users WHERE average_rating >= 4 AND NOT isnan(average_rating)
UNION ALL SELECT 'movies', 'movie_id', count(*) FROM stored_movies WHERE movie_id = (FROM m)
UNION ALL SELECT 'movies', 'genre', count(*) FROM stored_movies WHERE genre = 'Drama'
UNION ALL SELECT 'movies', 'average_rating', count(*) FROM stored_movies WHERE average_rating >= 4.5 AND NOT isnan(average_rating)
UNION ALL SELECT 'ratings', 'user_id', count(*) FROM clean WHERE user_id = (FROM u)
UNION ALL SELECT 'ratings', 'movie_id', count(*) FROM clean WHERE movie_id = (FROM m)
UNION ALL SELECT 'ratings', 'rating', count(*) FROM clean WHERE rating = 5"""


class DuplicateKeyError(ValueError):
    pass


def build_collections(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Build the users, movies and ratings collections into a new store, then query them.

    Nothing is written when a movie_id would occur twice.  Each collection is laid out for lookups by
    every field of ``INDEXED``.  The demonstration queries (collection counts, users with
    a mean of at least 4.0, top genres by movie count, five movies with a mean of at least
    4.5) are written to the store's ``_reports`` folder.  Returns the stored movies.
    """
    store = CollectionStore(spark, store_root or scratch_path(spark, "collections"))
    if store.collections():
        raise ValueError(f"store {store.root} is not empty: {store.collections()}")
    # cleansed rows and movie documents are stored once in scratch space (not in the store):
    # every collection reads them, and the key check runs on the very documents written
    clean = materialize(cleansed(spark, root), "build-cleansed")
    movies = materialize(documents.movie_documents(clean), "build-movies")
    users = materialize(documents.user_documents(clean), "build-users")
    ratings = documents.rating_documents(clean)
    repeated = C.repeated_keys("movie_id", movies).limit(1).collect()
    if repeated:
        raise DuplicateKeyError(f"movie_id {repeated[0]['movie_id']} occurs more than once")
    for name, rows in {"users": users, "movies": movies, "ratings": ratings}.items():
        store.write_for_lookups(name, rows, INDEXED[name])
    s_users, s_movies = store.read("users"), store.read("movies")
    s_ratings = store.read("ratings")
    reports = f"{store.root}/_reports"
    counts = (
        s_users.agg(F.count("*").alias("documents")).select(F.lit("users").alias("collection"), "documents")
        .unionByName(s_movies.agg(F.count("*").alias("documents")).select(F.lit("movies").alias("collection"), "documents"))
        .unionByName(s_ratings.agg(F.count("*").alias("documents")).select(F.lit("ratings").alias("collection"), "documents"))
    )
    write_parquet(counts, f"{reports}/collection_counts")
    write_parquet(C.users_with_mean_at_least(s_users, 4.0), f"{reports}/high_rated_users")
    write_parquet(C.top_genres_by_movies(s_movies, 5), f"{reports}/top_genres_by_movies")
    write_parquet(C.movies_with_mean_at_least(s_movies, 4.5, 5), f"{reports}/movies_above_threshold")
    return s_movies.select(
        "movie_id", "title", "genre", "total_ratings", "average_rating", "rating_distribution"
    )


def statistics_writeback(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """User, movie and genre statistics replacing the three statistics collections.

    Returns their union, told apart by ``level``; columns a level does not group by are
    null.  The five most active users, five movies with the highest mean and five genres with
    the most ratings are written to the store's ``_reports`` folder.
    """
    store = CollectionStore(spark, store_root or scratch_path(spark, "statistics"))
    stats = materialize(statistics.stats_by_level(cleansed(spark, root)), "level-statistics")
    levels = {
        "user_statistics": ("user", ["user_id"]),
        "movie_statistics": ("movie", ["movie_id", "title", "genre"]),
        "genre_statistics": ("genre", ["genre"]),
    }
    for name, (level, keys) in levels.items():
        rows = stats.where(F.col("level") == level).select(*keys, "rating_count", "avg_rating")
        store.replace(name, rows)
    users, movies, genres = (store.read(n) for n in levels)
    reports = f"{store.root}/_reports"
    write_parquet(
        statistics.top_k(users, [F.desc("rating_count"), F.asc("user_id")], 5),
        f"{reports}/top_users",
    )
    write_parquet(
        statistics.top_k(
            movies, [F.desc("avg_rating"), F.asc("movie_id"), F.asc("title"), F.asc("genre")], 5
        ),
        f"{reports}/top_movies",
    )
    write_parquet(
        statistics.top_k(genres, [F.desc("rating_count"), F.asc("genre")], 5),
        f"{reports}/top_genres",
    )
    return stats


STATISTICS_WRITEBACK_SQL = f"""
WITH {CLEAN_CTE}
SELECT 'user' AS level, user_id, NULL::BIGINT AS movie_id, NULL AS title, NULL AS genre,
       count(*) AS rating_count, avg(rating) AS avg_rating FROM clean GROUP BY user_id
UNION ALL
SELECT 'movie', NULL, movie_id, title, genre, count(*), avg(rating) FROM clean
GROUP BY movie_id, title, genre
UNION ALL
SELECT 'genre', NULL, NULL, NULL, genre, count(*), avg(rating) FROM clean GROUP BY genre"""


RATINGS_CSV_ROUNDTRIP_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

PARTITIONED_RATINGS_LAYOUT_SQL = RATINGS_CSV_ROUNDTRIP_SQL

BUILD_COLLECTIONS_SQL = MOVIE_DOCUMENTS_SQL
