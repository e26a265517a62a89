"""Ratings-table jobs against their reference SQL, on the sample tables and the odd rows."""

import pytest

from cinelytics.plans import ratings as R
from tests.helpers import assert_same

CASES = [
    ("cleanse_ratings", R.CLEANSE_RATINGS_SQL, False),
    ("filter_trainable", R.FILTER_TRAINABLE_SQL, False),
    ("limit_users", R.LIMIT_USERS_SQL, False),
    ("limit_movies", R.LIMIT_MOVIES_SQL, False),
    ("reduce_ratings", R.REDUCE_RATINGS_SQL, False),
    ("dedupe_redeliveries", R.DEDUPE_REDELIVERIES_SQL, False),
    ("current_ratings", R.CURRENT_RATINGS_SQL, False),
    ("distinct_keys", R.DISTINCT_KEYS_SQL, False),
    ("next_ids", R.NEXT_IDS_SQL, False),
    ("preview_rows", R.PREVIEW_ROWS_SQL, False),
    ("ratings_by_value", R.RATINGS_BY_VALUE_SQL, False),
    ("high_ratings", R.HIGH_RATINGS_SQL, False),
    ("rating_documents", R.RATING_DOCUMENTS_SQL, False),
    ("dataset_profile", R.DATASET_PROFILE_SQL, False),
    ("user_stats", R.USER_STATS_SQL, False),
    ("movie_stats", R.MOVIE_STATS_SQL, False),
    ("genre_stats", R.GENRE_STATS_SQL, False),
    ("user_genre_affinity", R.USER_GENRE_AFFINITY_SQL, False),
    ("rating_distribution", R.RATING_DISTRIBUTION_SQL, True),
    ("genre_category_stats", R.GENRE_CATEGORY_STATS_SQL, True),
    ("top_genres_by_ratings", R.TOP_GENRES_BY_RATINGS_SQL, True),
    ("top_users_by_count", R.TOP_USERS_BY_COUNT_SQL, True),
    ("top_movies_by_average", R.TOP_MOVIES_BY_AVERAGE_SQL, True),
    ("count_where", R.COUNT_WHERE_SQL, False),
    ("collection_counts", R.COLLECTION_COUNTS_SQL, False),
    ("movie_documents", R.MOVIE_DOCUMENTS_SQL, False),
    ("document_summary", R.DOCUMENT_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(getattr(R, name)(spark, root), root, sql, ordered=ordered)


def test_shuffle_is_a_seeded_permutation(spark, sf001):
    from tests.helpers import spark_rows

    a = R.shuffle_ratings(spark, sf001)
    rows = a.collect()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    assert spark_rows(a.drop("position")) == spark_rows(R.ratings_table(spark, sf001))
    b = {r.position: r.seq for r in R.shuffle_ratings(spark, sf001).collect()}
    c = {r.position: r.seq for r in R.shuffle_ratings(spark, sf001, seed=7).collect()}
    assert b == {r.position: r.seq for r in rows}
    assert b != c
    assert [r.seq for r in sorted(rows, key=lambda r: r.position)][:50] != sorted(b.values())[:50]
