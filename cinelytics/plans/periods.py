"""Results per month that follow arriving ratings without being computed anew as a whole."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.operators.cleansing import cleanse_ratings
from cinelytics.plans.indexing import extend_index
from cinelytics.functions.time import utc_day
from cinelytics.plans.ratings import ratings_table
from cinelytics.plans.sql import strip_sql
from cinelytics.session import scratch_path
from cinelytics.sources.store import CollectionStore

_DATED = ("seq", "user_id", "movie_id", "title", "genre", "rating")


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """Cleansed ratings with a time, each delivered row once, with their UTC ``day`` and ``month``."""
    timed = ratings.where("rated_at IS NOT NULL")
    day = utc_day("rated_at")
    return cleanse_ratings(timed).select(*_DATED, day.alias("day"), F.trunc(day, "month").alias("month"), utc_day("loaded_at").alias("loaded"))


def refresh_months(
    store: CollectionStore, name: str, rows: DataFrame, summarise: Callable[[DataFrame], DataFrame], days: int = 366
) -> DataFrame:
    """Bring the stored result ``name`` up to date with ``rows`` (``dated_ratings``).

    Rows loaded since the last refresh show which months they fall in; ``summarise`` computes these
    months from all their rows, and one commit replaces them.  The last day taken is written down
    after that.  A refresh stopped in between is done again, with the same result.  At most ``days``
    days of arrivals are taken at a time.
    """
    taken = f"{name}_taken"
    last = store.read(taken).first()["loaded"] if taken in store.collections() else None
    new = rows if last is None else rows.where(F.col("loaded") > F.lit(last))
    pending = [r["loaded"] for r in new.select("loaded").distinct().orderBy("loaded").collect()]
    if not pending and name not in store.collections():
        store.replace_groups(name, summarise(rows), "month")
    for first in range(0, len(pending), days):
        some = pending[first : first + days]
        arrived = rows.where(F.col("loaded") <= F.lit(some[-1]))
        months = [r["month"] for r in arrived.where(F.col("loaded") >= F.lit(some[0])).select("month").distinct().collect()]
        store.replace_groups(name, summarise(arrived.where(F.col("month").isin(months))), "month")
        store.replace(taken, store.spark.createDataFrame([(some[-1],)], "loaded date"))
    return store.read(name)


def genre_charts(rows: DataFrame, n: int = 10) -> DataFrame:
    """Per month and genre the ``n`` most rated movies, ties to the smaller id."""
    rows = rows.drop("loaded", "day", "user_id").distinct()
    counts = rows.groupBy("month", "genre", "movie_id").agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("avg_rating"), F.min("seq").alias("seq")
    )
    order = Window.partitionBy("month", "genre").orderBy(F.desc("rating_count"), "movie_id")
    best = counts.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= n) & F.col("seq").isNotNull())
    # A plain equality would drop null seqs on the titles' side alone, which then scans and shuffles all
    # rows again.  The charts are small enough to broadcast: n rows per month and genre, however many ratings.
    titles = rows.select(F.col("seq").alias("first_seq"), "title")
    return titles.join(F.broadcast(best), F.col("first_seq").eqNullSafe(F.col("seq"))).select(
        "month", "genre", "rank", "movie_id", "title", "rating_count", "avg_rating"
    )


def monthly_genre_charts(spark: SparkSession, root: str, store_root: str | None = None, days: int = 366) -> DataFrame:
    """The ten most rated movies per month of rating and genre, kept in the store ``store_root``."""
    store = CollectionStore(spark, store_root or scratch_path(spark, "charts"))
    return refresh_months(store, "genre_charts", dated_ratings(ratings_table(spark, root)), genre_charts, days)


_DATED_CTE = f"""
dated AS (
  SELECT DISTINCT seq, user_id, movie_id, title, {strip_sql('genre')} AS genre, CAST(trunc(rating) AS INTEGER) AS rating,
         CAST(timezone('UTC', rated_at) AS DATE) AS day
  FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND title IS NOT NULL AND genre IS NOT NULL
    AND rating BETWEEN 0 AND 5 AND NOT isnan(rating) AND rated_at IS NOT NULL)"""

MONTHLY_GENRE_CHARTS_SQL = f"""WITH {_DATED_CTE}
SELECT CAST(date_trunc('month', day) AS DATE) AS month, genre,
       CAST(row_number() OVER (PARTITION BY month, genre ORDER BY count(*) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, arg_min(title, seq) AS title, count(*) AS rating_count, avg(rating) AS avg_rating
FROM dated GROUP BY month, genre, movie_id QUALIFY rank <= 10"""


# --- audiences -----------------------------------------------------------------------------


def daily_audiences(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Per day and genre the users who rated, as bitmaps over their numbers, and the ratings.

    A bitmap covers 32,768 users; ``bucket`` tells which.
    """
    numbered = rows.drop("loaded", "title").distinct().join(users.select(F.col("id").alias("user_id"), "idx"), "user_id")
    return numbered.groupBy("month", "day", "genre", F.bitmap_bucket_number("idx").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("idx")).alias("users"), F.count("*").alias("rating_count")
    )


def genre_audience_report(spark: SparkSession, root: str, store_root: str | None = None, days: int = 366) -> DataFrame:
    """Exactly how many users rated each genre, and any genre, per day, month and year.

    Longer periods and totals merge the stored bitmaps of the days; the ratings aren't read again.
    """
    store = CollectionStore(spark, store_root or scratch_path(spark, "audiences"))
    rows = dated_ratings(ratings_table(spark, root))
    users = extend_index(store, "users", rows.select(F.col("user_id").alias("id"), F.col("loaded").alias("since")))
    stored = refresh_months(store, "daily_audiences", rows, lambda some: daily_audiences(some, users), days)

    merged = lambda of, *keys: of.groupBy(*keys, "bucket").agg(
        F.bitmap_or_agg("users").alias("users"), F.sum("rating_count").alias("rating_count")
    )
    by_genre = {"day": stored.select(F.col("day").alias("start"), "genre", "bucket", "users", "rating_count")}
    for period, shorter in (("month", "day"), ("year", "month")):
        longer = by_genre[shorter].withColumn("start", F.trunc("start", period))
        by_genre[period] = merged(longer, "start", "genre")
    report = []
    for period, part in by_genre.items():
        total = merged(part, "start").withColumn("genre", F.lit(None).cast("string"))
        report += [
            level.groupBy(F.lit(period).alias("period"), "start", "genre").agg(
                F.sum(F.bitmap_count("users")).alias("users"), F.sum("rating_count").alias("rating_count")
            )
            for level in (part, total)
        ]
    return reduce(DataFrame.unionByName, report)


GENRE_AUDIENCE_REPORT_SQL = f"""WITH {_DATED_CTE},
periods AS (
  SELECT 'day' AS period, day AS start, * FROM dated
  UNION ALL SELECT 'month', date_trunc('month', day), * FROM dated
  UNION ALL SELECT 'year', date_trunc('year', day), * FROM dated)
SELECT period, CAST(start AS DATE) AS start, genre, count(DISTINCT user_id) AS users, count(*) AS rating_count
FROM periods GROUP BY GROUPING SETS ((period, start, genre), (period, start))"""
