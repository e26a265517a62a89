"""Jobs over the title catalog: feature films, exact samples and generated ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.ratings import seeded_hash
from cinelytics.functions.text import MISSING_MARKER, genre_names, primary_genre
from cinelytics.operators import cleansing, statistics
from cinelytics.operators.expansion import generate_ratings
from cinelytics.operators.sampling import sample_exact, seeded_shuffle
from cinelytics.plans.sql import CLEAN_CTE, strip_sql
from cinelytics.session import scratch_path
from cinelytics.sources.files import read_title_catalog, write_csv, write_parquet
from cinelytics.sources.tables import CATALOG, LINKS, RATINGS, read_table

SEED = 42
SAMPLE_SIZE = 5000


def feature_films(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose titleType is exactly ``movie`` (case and spaces matter)."""
    return catalog.where(F.col("titleType") == F.lit("movie"))


def _titles(spark: SparkSession, root: str, catalog: str | None) -> DataFrame:
    """The title catalog: the tab-separated text at ``catalog``, or else the stored table."""
    return read_title_catalog(spark, catalog) if catalog else read_table(spark, root, CATALOG)


def ingest_title_catalog(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Feature films with their genres text (null for ``\\N``) and primary genre.

    ``catalog`` is the path of a tab-separated catalog to read instead of the stored table.
    """
    films = feature_films(_titles(spark, root, catalog))
    return films.select(
        "tconst",
        F.col("primaryTitle").alias("primary_title"),
        F.when(F.col("genres") != F.lit(MISSING_MARKER), F.col("genres")).alias("genres"),
        primary_genre("genres").alias("primary_genre"),
    )


INGEST_TITLE_CATALOG_SQL = f"""
SELECT tconst, primaryTitle AS primary_title,
       CASE WHEN genres = '\\N' THEN NULL ELSE genres END AS genres,
       CASE WHEN genres = '\\N' OR genres IS NULL THEN 'Unknown'
            ELSE {strip_sql("split_part(genres, ',', 1)")} END AS primary_genre
FROM title_basics WHERE titleType = 'movie'"""


def catalog_rating_report(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Movies, ratings and mean rating per release decade and catalog genre.

    A movie's latest link names its title.  Movies without a title in the catalog have no decade
    and the genre ``Unknown``; a title with several genres counts in each.  Ratings are summed up
    per movie before anything is joined.  ``catalog`` is as in ``ingest_title_catalog``.
    """
    clean = cleansing.cleanse_ratings(cleansing.drop_redeliveries(read_table(spark, root, RATINGS)))
    movies = clean.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    links = read_table(spark, root, LINKS).groupBy("movie_id").agg(
        F.max_by("tconst", F.struct("linked_at", "link_id")).alias("tconst")
    )
    year = F.when(F.col("startYear").rlike(r"^[0-9]+\z"), F.col("startYear").try_cast("int"))
    titles = _titles(spark, root, catalog).select(
        "tconst", (F.floor(year / 10) * 10).cast("int").alias("decade"), genre_names("genres").alias("genres")
    )
    linked = movies.join(links, "movie_id", "left").join(titles, "tconst", "left")
    genres = F.coalesce("genres", F.array(F.lit("Unknown")))
    return (
        linked.select("decade", F.explode(genres).alias("genre"), "n", "total")
        .groupBy("decade", "genre")
        .agg(
            F.count("*").alias("movies"),
            F.sum("n").alias("rating_count"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
    )


CATALOG_RATING_REPORT_SQL = f"""WITH {CLEAN_CTE},
once AS (SELECT DISTINCT * FROM clean),
links AS (
  SELECT DISTINCT ON (movie_id) movie_id, tconst FROM movie_links
  ORDER BY movie_id, linked_at DESC, link_id DESC),
names AS (
  SELECT DISTINCT tconst, {strip_sql('name')} AS genre
  FROM (SELECT tconst, unnest(string_split(genres, ',')) AS name FROM title_basics WHERE genres <> '\\N')
  WHERE {strip_sql('name')} <> ''),
titles AS (
  SELECT t.tconst, CASE WHEN regexp_full_match(startYear, '[0-9]+')
                        THEN CAST(startYear AS INTEGER) // 10 * 10 END AS decade,
         coalesce(n.genre, 'Unknown') AS genre
  FROM title_basics t LEFT JOIN names n USING (tconst))
SELECT t.decade, coalesce(t.genre, 'Unknown') AS genre, count(DISTINCT o.movie_id) AS movies,
       count(*) AS rating_count, avg(o.rating) AS avg_rating
FROM once o LEFT JOIN links l USING (movie_id) LEFT JOIN titles t ON l.tconst = t.tconst
GROUP BY ALL"""


def sample_titles(
    spark: SparkSession, root: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Exactly min(size, films) distinct feature films, equally likely, repeatable by seed."""
    films = feature_films(read_table(spark, root, CATALOG))
    chosen = sample_exact(films, size, seed, "tconst")
    return chosen.select("tconst", F.col("primaryTitle").alias("primary_title"), "genres")


def expand_ratings_from_catalog(
    spark: SparkSession,
    root: str,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Existing ratings plus generated ratings for sampled films, shuffled and renumbered.

    Sampled films get consecutive new movie ids after the largest existing one (1000 when
    there is none), 100 to 300 generated rows each, every row its own new user id, and a
    rating k drawn with probability k/15.  All rows are put in a seeded random order and
    numbered by seq from 0.  The combined rows are written as CSV with a header to
    ``output``/ratings_csv and profiled to ``output``/profile.
    """
    output = output or scratch_path(spark, "expanded-ratings")
    existing = read_table(spark, root, RATINGS)
    ids = statistics.next_ids(existing).first()
    films = feature_films(read_table(spark, root, CATALOG))
    chosen = sample_exact(films, size, seed, "tconst").select(
        "tconst",
        F.col("primaryTitle").alias("title"),
        primary_genre("genres").alias("genre"),
        _draw(seed),
    )
    generated = generate_ratings(
        chosen, ["_draw", "tconst"], ids["next_movie_id"], ids["next_user_id"], seed
    )
    combined = existing.select(
        F.lit(0).alias("_src"), F.col("seq").alias("_key"),
        "user_id", "movie_id", "title", "genre", "rating",
    ).unionByName(
        generated.select(F.lit(1).alias("_src"), F.col("user_id").alias("_key"), "*")
    )
    shuffled = seeded_shuffle(combined, seed, ["_src", "_key"], "seq").select(
        "seq", "user_id", "movie_id", "title", "genre", "rating"
    )
    # the numbering inside the shuffle is stored, so the CSV, the profile and the returned
    # rows all read the same numbered rows
    result = shuffled
    write_csv(result, f"{output}/ratings_csv")
    profile = result.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("movie_id").alias("unique_movies"),
        F.count_distinct("genre").alias("unique_genres"),
        F.avg("rating").alias("avg_rating"),
    )
    write_parquet(profile, f"{output}/profile")
    return result


def _draw(seed: int):
    return seeded_hash(seed, F.col("tconst")).alias("_draw")
