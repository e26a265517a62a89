"""Jobs over landed rating files: parse, quarantine, cap, cleanse, export and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import cleansing, documents, reduction, statistics
from cinelytics.operators.numbering import ordered_index
from cinelytics.schemas import EXPORT_DOCUMENTS, RATINGS_COLUMNS
from cinelytics.session import materialize, scratch_path
from cinelytics.sources import feed
from cinelytics.sources.files import write_json_lines, write_parquet
from cinelytics.sources.store import CollectionStore
from cinelytics.plans.sql import strip_sql
from cinelytics.sources.tables import FEED, RATINGS, read_table, table_path

# Input order of landed rows: file, then line.
FEED_ORDER = ("feed_file", "line_no")


def landed_lines(spark: SparkSession, root: str, files: str | None) -> DataFrame:
    """Lines of the rating files under the path ``files``; without one, of the stored table of lines."""
    return feed.read_feed_files(spark, files) if files else read_table(spark, root, FEED)


def classified_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed.classify_lines(read_table(spark, root, FEED))


def ingest(spark: SparkSession, lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Parse lines into ``output``/lines, one folder per line kind, and return the typed rows
    (kind good) and the quarantine (kind bad) read back.

    One write stores every classified line; the good rows and the quarantine are its
    ``kind=good`` and ``kind=bad`` folders.  Splitting stored rows also keeps Catalyst from
    pushing the kind filter, with every parsing expression inlined, below the parse.
    """
    classified = feed.classify_lines(lines)
    classified.write.mode("overwrite").partitionBy("kind").parquet(f"{output}/lines")
    stored = spark.read.schema(classified.schema).parquet(f"{output}/lines")
    rows = feed.good_rows(stored.where(F.col("kind") == "good"))
    bad = feed.quarantine(stored.where(F.col("kind") == "bad"))
    return rows, bad


def ingest_rating_feed(
    spark: SparkSession, root: str, output: str | None = None, files: str | None = None
) -> DataFrame:
    """Typed rows of every well-formed landed line; malformed lines go to quarantine."""
    output = output or scratch_path(spark, "feed-ingest")
    rows, _ = ingest(spark, landed_lines(spark, root, files), output)
    return rows


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, header, empty, well-formed and malformed lines."""
    return feed.quality_report(classified_feed(spark, root))


def capped_clean_rows(
    rows: DataFrame, max_users: int | None = 100, max_movies: int | None = 500
) -> tuple[DataFrame, DataFrame]:
    """(reduced, cleansed): cap users then movies in input order, then cleanse."""
    reduced = reduction.reduce_ratings(rows, max_users, max_movies, FEED_ORDER)
    return reduced, cleansing.cleanse_ratings(reduced)


def user_document_export(
    spark: SparkSession,
    root: str,
    max_users: int | None = 100,
    max_movies: int | None = 500,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Cap and cleanse landed rows, then export one rating document per user as JSON.

    Reduction runs before cleansing.  The documents are written to ``output``/documents with
    fields userID and ratings (movieID, title, genre, rating); the returned rows are the same
    documents with snake_case names.
    """
    output = output or scratch_path(spark, "user-export")
    rows, _ = ingest(spark, landed_lines(spark, root, files), f"{output}/ingest")
    _, clean = capped_clean_rows(rows, max_users, max_movies)
    lists = documents.user_rating_lists(clean, FEED_ORDER)
    write_json_lines(documents.to_export_documents(lists), f"{output}/documents")
    return documents.from_export_documents(
        spark.read.schema(EXPORT_DOCUMENTS).json(f"{output}/documents")
    ).orderBy("user_id")


def processing_report(
    spark: SparkSession,
    root: str,
    max_users: int | None = 100,
    max_movies: int | None = 500,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Row and key counts at each stage of the document export, as one row.

    Also writes the report as JSON to ``output``/report, with the documents of the three
    lowest user ids as samples in ``output``/samples.
    """
    output = output or scratch_path(spark, "processing-report")
    rows, _ = ingest(spark, landed_lines(spark, root, files), f"{output}/ingest")
    reduced, clean = capped_clean_rows(rows, max_users, max_movies)
    clean = materialize(clean, "report-cleansed")
    initial = rows.agg(
        F.count("*").alias("initial_rows"),
        F.count_distinct("user_id").alias("unique_users_initial"),
        F.count_distinct("movie_id").alias("unique_movies_initial"),
    )
    after_cap = reduced.agg(F.count("*").alias("reduced_rows"))
    final = clean.agg(
        F.count("*").alias("cleansed_rows"),
        F.count_distinct("user_id").alias("documents_created"),
        F.count_distinct("user_id").alias("unique_users_final"),
        F.count_distinct("movie_id").alias("unique_movies_final"),
    )
    report = statistics.one_row(initial, after_cap, final).select(
        "initial_rows",
        "reduced_rows",
        "cleansed_rows",
        "documents_created",
        "unique_users_initial",
        "unique_movies_initial",
        "unique_users_final",
        "unique_movies_final",
    )
    write_json_lines(report.coalesce(1), f"{output}/report")
    # nest only the three sampled users' rows
    lowest = clean.select("user_id").distinct().orderBy("user_id").limit(3)
    sampled = clean.join(F.broadcast(lowest), "user_id", "left_semi")
    samples = documents.user_rating_lists(sampled, FEED_ORDER)
    write_json_lines(documents.to_export_documents(samples), f"{output}/samples")
    return spark.read.schema(report.schema).json(f"{output}/report")


def cleanse_and_summarise(
    spark: SparkSession,
    root: str,
    max_users: int | None = 100,
    max_movies: int | None = 500,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Cap and cleanse landed rows, save them as Parquet and compute the summary statistics.

    ``output``/cleansed is replaced by the cleansed rows; the statistics (profile, user,
    movie and genre statistics, rating distribution, genre-by-category statistics, ratings of
    4 or more, top five genres) are computed from the saved rows and saved beside them.
    """
    output = output or scratch_path(spark, "cleanse-summarise")
    rows, _ = ingest(spark, landed_lines(spark, root, files), f"{output}/ingest")
    _, clean = capped_clean_rows(rows, max_users, max_movies)
    write_parquet(clean, f"{output}/cleansed")
    saved = spark.read.parquet(f"{output}/cleansed")
    summaries = {
        "dataset_profile": statistics.dataset_profile(saved),
        "user_stats": statistics.user_stats(saved),
        "movie_stats": statistics.movie_stats(saved),
        "genre_stats": statistics.genre_stats(saved),
        "rating_distribution": statistics.rating_distribution(saved),
        "genre_category_stats": statistics.genre_category_stats(saved),
        "high_ratings": statistics.high_ratings(saved),
        "top_genres_by_ratings": statistics.top_genres_by_ratings(saved),
    }
    for name, df in summaries.items():
        write_parquet(df, f"{output}/{name}")
    return saved.select("feed_file", "line_no", "user_id", "movie_id", "title", "genre", "rating")


def number_new_ratings(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New rows as ratings rows numbered on from the existing maximum seq, in input order."""
    start = existing.agg(F.coalesce(F.max("seq"), F.lit(0).cast("bigint"))).scalar()
    numbered = ordered_index(new_rows, list(FEED_ORDER), "_pos")
    return numbered.select(
        (start + 1 + F.col("_pos")).cast("bigint").alias("seq"),
        "user_id",
        "movie_id",
        "title",
        "genre",
        "rating",
        F.lit(None).cast("timestamp").alias("rated_at"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def append_ratings(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Append the well-formed landed rows to the ratings table after its existing rows.

    The ratings table is a collection in a store; the new rows are written to their own
    folder and committed as part of the next version, so existing files are not rewritten.
    """
    store = CollectionStore(spark, store_root or scratch_path(spark, "ratings-store"))
    if store.current_path("ratings") is None:
        store.adopt("ratings", table_path(root, RATINGS))
    existing = store.read("ratings")
    new_rows = ingest_rating_feed(spark, root)
    store.append("ratings", number_new_ratings(existing, new_rows))
    return store.read("ratings").select(*RATINGS_COLUMNS)


# --- reference SQL (DuckDB) -------------------------------------------------------------

_F = '("(?:[^"]|"")*"|[^,"]*)'
_UNQUOTE = "CASE WHEN {f} LIKE '\"%' THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END"
_ID_OK = "({f} = '' OR (regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL))"
_RATING_OK = (
    "({f} IN ('', 'NA') OR regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"
)

FEED_CLASSIFIED_CTE = f"""
stripped AS (
  SELECT feed_file, line_no, line,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '') AS t
  FROM rating_feed),
split AS (
  SELECT *, regexp_extract(t, '^{_F},{_F},{_F},{_F},{_F}$', ['a', 'b', 'c', 'd', 'e']) AS f,
         regexp_full_match(t, '{_F},{_F},{_F},{_F},{_F}') AS five
  FROM stripped),
fields AS (
  SELECT feed_file, line_no, t, five,
         {_UNQUOTE.format(f='f.a')} AS a, {_UNQUOTE.format(f='f.b')} AS b,
         {_UNQUOTE.format(f='f.c')} AS c, {_UNQUOTE.format(f='f.d')} AS d,
         {_UNQUOTE.format(f='f.e')} AS e
  FROM split),
classified AS (
  SELECT *,
         CASE WHEN t = '' THEN 'empty'
              WHEN t = 'userID,movieID,title,genre,rating' THEN 'header'
              WHEN five AND {_ID_OK.format(f='a')} AND {_ID_OK.format(f='b')}
                   AND {_RATING_OK.format(f='e')} THEN 'good'
              ELSE 'bad' END AS kind
  FROM fields)"""

_GOOD_SELECT = """
SELECT feed_file, line_no,
       CAST(NULLIF(a, '') AS BIGINT) AS user_id, CAST(NULLIF(b, '') AS BIGINT) AS movie_id,
       NULLIF(c, '') AS title, NULLIF(d, '') AS genre,
       CASE WHEN e IN ('', 'NA') THEN NULL ELSE CAST(e AS DOUBLE) END AS rating
FROM classified WHERE kind = 'good'"""

INGEST_RATING_FEED_SQL = f"WITH {FEED_CLASSIFIED_CTE} {_GOOD_SELECT}"

FEED_QUALITY_REPORT_SQL = f"""WITH {FEED_CLASSIFIED_CTE}
SELECT feed_file, count(*) AS lines,
       count_if(kind = 'header') AS header_lines, count_if(kind = 'empty') AS empty_lines,
       count_if(kind = 'good') AS good_rows, count_if(kind = 'bad') AS bad_rows
FROM classified GROUP BY feed_file"""


def _capped_clean_cte(max_users: int = 100, max_movies: int = 500) -> str:
    first = "min({'f': feed_file, 'l': line_no})"
    return f"""{FEED_CLASSIFIED_CTE},
good AS ({_GOOD_SELECT}),
first_users AS (SELECT user_id FROM good GROUP BY user_id ORDER BY {first} LIMIT {max_users}),
user_rows AS (SELECT * FROM good g WHERE EXISTS (
  SELECT 1 FROM first_users k WHERE k.user_id IS NOT DISTINCT FROM g.user_id)),
first_movies AS (SELECT movie_id FROM user_rows GROUP BY movie_id ORDER BY {first} LIMIT {max_movies}),
reduced AS (SELECT * FROM user_rows g WHERE EXISTS (
  SELECT 1 FROM first_movies k WHERE k.movie_id IS NOT DISTINCT FROM g.movie_id)),
clean AS (
  SELECT feed_file, line_no, user_id, movie_id, title, {strip_sql('genre')} AS genre,
         CAST(trunc(rating) AS INTEGER) AS rating
  FROM reduced
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND title IS NOT NULL
    AND genre IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND rating >= 0 AND rating <= 5)"""


USER_DOCUMENT_EXPORT_SQL = f"""WITH {_capped_clean_cte()}
SELECT user_id,
       list({{'movie_id': movie_id, 'title': title, 'genre': genre,
              'rating': CAST(rating AS DOUBLE)}} ORDER BY feed_file, line_no) AS ratings
FROM clean GROUP BY user_id ORDER BY user_id"""

CLEANSE_AND_SUMMARISE_SQL = f"""WITH {_capped_clean_cte()}
SELECT * FROM clean"""

PROCESSING_REPORT_SQL = f"""WITH {_capped_clean_cte()}
SELECT (SELECT count(*) FROM good) AS initial_rows,
       (SELECT count(*) FROM reduced) AS reduced_rows,
       (SELECT count(*) FROM clean) AS cleansed_rows,
       (SELECT count(DISTINCT user_id) FROM clean) AS documents_created,
       (SELECT count(DISTINCT user_id) FROM good) AS unique_users_initial,
       (SELECT count(DISTINCT movie_id) FROM good) AS unique_movies_initial,
       (SELECT count(DISTINCT user_id) FROM clean) AS unique_users_final,
       (SELECT count(DISTINCT movie_id) FROM clean) AS unique_movies_final"""

APPEND_RATINGS_SQL = f"""WITH {FEED_CLASSIFIED_CTE},
good AS ({_GOOD_SELECT})
SELECT * FROM movie_ratings
UNION ALL
SELECT (SELECT coalesce(max(seq), 0) FROM movie_ratings)
         + row_number() OVER (ORDER BY feed_file, line_no) AS seq,
       user_id, movie_id, title, genre, rating,
       CAST(NULL AS TIMESTAMPTZ) AS rated_at, CAST(NULL AS TIMESTAMPTZ) AS loaded_at
FROM good"""
