"""Results that follow arriving rows: however arrivals are cut up or stopped, the end is the same."""

import datetime as dt
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinelytics.plans import indexing, monitoring, periods
from cinelytics.plans.ratings import ratings_table
from cinelytics.schemas import RATINGS
from tests.helpers import assert_same, duck, spark_rows

JOBS = {
    periods.monthly_genre_charts: periods.MONTHLY_GENRE_CHARTS_SQL,
    periods.genre_audience_report: periods.GENRE_AUDIENCE_REPORT_SQL,
    indexing.extend_id_index: indexing.EXTEND_ID_INDEX_SQL,
}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_matches_sql(spark, request, which, job):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, JOBS[job])


@pytest.mark.parametrize("job", JOBS)
def test_rows_that_arrive_later(spark, sf0001, tmp_path, job):
    """The table grows twice between runs with one store; the last run equals one over all rows."""
    ratings = ratings_table(spark, sf0001)
    for part, until in enumerate((dt.date(2025, 3, 1), dt.date(2025, 3, 20), dt.date(2030, 1, 1))):
        root = str(tmp_path / str(part))
        ratings.where(F.col("loaded_at") < F.lit(until)).write.parquet(f"{root}/movie_ratings.parquet")
        result = job(spark, root, store_root=str(tmp_path / "store"))
        if part == 0:
            job(spark, root, store_root=str(tmp_path / "store"))
    assert_same(result, sf0001, JOBS[job])


def test_charts_take_titles_from_the_scan_that_counts(spark, sf0001):
    charts = periods.genre_charts(periods.dated_ratings(ratings_table(spark, sf0001)))
    assert charts.collect()
    plan = charts._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_charts_of_rows_without_a_seq(spark):
    """Made-up ratings: those without a seq count, but a movie that has no others gets no title and no row."""
    at = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)
    row = lambda seq, user, movie, title: (seq, user, movie, title, "Drama", 4.0, at, at)
    rows = [row(None, 1, 1, "A"), row(None, 2, 1, "A"), row(5, 1, 2, "new"), row(4, 2, 2, "old"), row(4, 2, 2, "old")]
    rows += [row(None, 3, 2, "B"), row(6, 1, 3, "C")]
    charts = periods.genre_charts(periods.dated_ratings(spark.createDataFrame(rows, RATINGS)))
    found = charts.select("rank", "movie_id", "title", "rating_count").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 2, "old", 3), (3, 3, "C", 1)]


def test_latency_percentiles(spark, sf001):
    rows = monitoring.latency_percentiles(spark, sf001).collect()
    times = {}
    for name, variant, month, seconds in duck(sf001).execute(
        "SELECT query_name, variant, CAST(date_trunc('month', timezone('UTC', started_at)) AS DATE), seconds "
        "FROM timing_runs WHERE seconds IS NOT NULL AND NOT isnan(seconds)"
    ).fetchall():
        for key in (month, None):
            times.setdefault((name, variant, key), []).append(seconds)
    assert {(r.query_name, r.variant, r.month): r.runs for r in rows} == {key: len(t) for key, t in times.items()}
    for r in rows:
        group = times[r.query_name, r.variant, r.month]
        assert min(group) <= r.p50 <= r.p95 <= r.p99 <= max(group)
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert sum(x < value for x in group) <= (q + 0.005) * len(group)
            assert sum(x <= value for x in group) >= (q - 0.005) * len(group)
