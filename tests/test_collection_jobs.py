"""Stored-collection, run-log and document jobs against their reference SQL."""

import duckdb
import pytest
from pyspark.sql import functions as F

from cinelytics.plans import collections as C
from cinelytics.plans import monitoring as M
from cinelytics.plans import ratings as R
from tests.helpers import assert_same

CASES = [
    (C, "high_rated_users", C.HIGH_RATED_USERS_SQL, False),
    (C, "movies_by_genre", C.MOVIES_BY_GENRE_SQL, False),
    (C, "movies_above_threshold", C.MOVIES_ABOVE_THRESHOLD_SQL, False),
    (C, "genre_movie_counts", C.GENRE_MOVIE_COUNTS_SQL, False),
    (C, "top_genres_by_movies", C.TOP_GENRES_BY_MOVIES_SQL, True),
    (C, "stored_user_checks", C.STORED_USER_CHECKS_SQL, False),
    (C, "stored_movie_checks", C.STORED_MOVIE_CHECKS_SQL, False),
    (C, "unique_key_violations", C.UNIQUE_KEY_VIOLATIONS_SQL, False),
    (C, "upsert_movie_documents", C.UPSERT_MOVIE_DOCUMENTS_SQL, False),
    (C, "upsert_user_documents", C.UPSERT_USER_DOCUMENTS_SQL, False),
    (M, "latency_summary", M.LATENCY_SUMMARY_SQL, False),
    (M, "latency_improvement", M.LATENCY_IMPROVEMENT_SQL, False),
    (R, "user_rating_lists", R.USER_RATING_LISTS_SQL, True),
    (R, "user_documents", R.USER_DOCUMENTS_SQL, False),
]


@pytest.mark.parametrize("mod,name,sql,ordered", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, mod, name, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(getattr(mod, name)(spark, root), root, sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collection_stats(spark, request, which):
    root = request.getfixturevalue(which)
    rows = {r["collection"]: r for r in C.collection_stats(spark, root).collect()}
    con = duckdb.connect()
    for name, table in [("users", "stored_users"), ("movies", "stored_movies"),
                        ("ratings", "movie_ratings")]:
        n = con.execute(f"SELECT count(*) FROM '{root}/{table}.parquet'").fetchone()[0]
        assert rows[name]["documents"] == n
        assert rows[name]["files"] >= 1 and rows[name]["bytes"] > 0
    total = rows[None]
    for col in ("documents", "files", "bytes"):
        assert total[col] == sum(rows[k][col] for k in ("users", "movies", "ratings"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_profiles_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = R.dataset_profile(spark, root).first()
    approx = R.approx_dataset_profile(spark, root).first()
    assert approx["total_rows"] == exact["total_rows"]
    for col in ("unique_users", "unique_movies", "unique_genres"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]
    reach = {r["genre"]: r for r in R.approx_genre_user_reach(spark, root).collect()}
    stats = {r["genre"]: r for r in R.genre_stats(spark, root).collect()}
    assert set(reach) == set(stats)
    clean = R.cleansed(spark, root)
    users = {r["genre"]: r["n"] for r in
             clean.groupBy("genre").agg(F.count_distinct("user_id").alias("n")).collect()}
    for g, r in reach.items():
        assert r["rating_count"] == stats[g]["rating_count"]
        assert abs(r["users"] - users[g]) <= 0.05 * users[g]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_movies_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    clean = R.cleansed(spark, root)
    n = clean.count()
    exact = {r["movie_id"]: r["count"] for r in clean.groupBy("movie_id").count().collect()}
    got = {r["movie_id"]: r["rating_count"] for r in R.approx_most_rated_movies(spark, root).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * n


def test_frequent_movies_small_capacity_is_exact_on_a_hot_key(spark):
    # a made-up table where one movie holds a third of all rows and the rest are spread thin
    from cinelytics.operators.approx import frequent_movies
    rows = [(1,)] * 3000 + [(i,) for i in range(2, 6002)]
    df = spark.createDataFrame(rows, "movie_id bigint").repartition(4)
    got = {r["movie_id"]: r["rating_count"] for r in frequent_movies(df, 0.01, 0.01).collect()}
    assert set(got) == {1}
    assert abs(got[1] - 3000) <= 0.01 * 9000


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_user_history_chunks_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(R.user_history_chunks(spark, root), root, R.USER_HISTORY_CHUNKS_SQL)


def test_history_chunks_concatenate_to_the_full_history(spark, sf001):
    from cinelytics.operators import documents

    clean = R.cleansed(spark, sf001)
    chunks = documents.user_history_chunks(clean, chunk_size=7).collect()
    joined = {}
    for c in sorted(chunks, key=lambda r: (r.user_id, r.chunk)):
        assert 1 <= len(c.entries) <= 7
        assert c.first_position == 7 * c.chunk
        joined.setdefault(c.user_id, []).extend(tuple(e) for e in c.entries)
    docs = {r.user_id: [tuple(e) for e in r.rating_history]
            for r in documents.user_documents(clean).collect()}
    assert joined == docs


def test_empty_collections_are_listed(spark, sf001, tmp_path):
    for table in ("stored_users", "stored_movies", "movie_ratings"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    rows = C.collection_stats(spark, str(tmp_path)).collect()
    assert {r.collection: (r.documents, r.files, r.bytes) for r in rows} == {
        name: (0, 0, 0) for name in ("users", "movies", "ratings", None)
    }
