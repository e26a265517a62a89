"""Hand-built rows with nulls, repeats, dirty genres and out-of-range ratings."""

import pytest

from cinelytics.operators import cleansing, documents, reduction, statistics, timing
from cinelytics.schemas import RATINGS

# made-up ratings covering the cleansing and capping rules
EDGE = [
    (1, 30, 7, 'Salt, "Smoke"', " Drama ", 5.0),
    (2, 10, 8, "Été gris", "Comedy", 4.9),
    (3, 30, 8, "Été gris", "\tComedy", 0.0),
    (4, None, 9, "NA", "Horror", 3.0),
    (5, 20, 7, "Salt (recut)", "Drama", 3.0),
    (6, 20, 9, None, "Horror", 2.0),
    (7, 10, 9, "NA", "Horror", 5.5),
    (8, 40, 9, "NA", "  ", 1.0),
    (9, 40, 9, "NA", "  ", 1.0),
    (10, 50, None, "Orphan", "Drama", 4.0),
    (11, 50, 7, "Salt (recut)", None, 4.0),
    (12, 50, 8, "Été gris", "Comedy", None),
    (13, 50, 8, "Été gris", "Comedy", -0.5),
    (14, 60, 8, "Été gris", "Comedy ", float("nan")),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [r + (None, None) for r in EDGE]
    return spark.createDataFrame(rows, RATINGS)


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_cleanse(edge):
    clean = cleansing.cleanse_ratings(edge)
    rows = {r.seq: r for r in clean.collect()}
    assert sorted(rows) == [1, 2, 3, 5, 8, 9]
    assert [rows[s].rating for s in (1, 2, 3, 5, 8, 9)] == [5, 4, 0, 3, 1, 1]
    assert rows[8].genre == "" and rows[1].genre == "Drama" and rows[3].genre == "Comedy"
    assert seqs(cleansing.cleanse_ratings(clean)) == seqs(clean)


def test_trainable(edge):
    assert seqs(cleansing.trainable_ratings(edge)) == [1, 2, 5, 6, 8, 9, 11]


def test_caps(edge):
    assert seqs(reduction.limit_users(edge, 2)) == [1, 2, 3, 7]
    assert seqs(reduction.limit_users(edge, 3)) == [1, 2, 3, 4, 7]
    assert seqs(reduction.reduce_ratings(edge, 2, 1)) == [1]
    assert seqs(reduction.reduce_ratings(edge, 0, None)) == list(range(1, 15))
    with pytest.raises(ValueError):
        reduction.limit_users(edge, -1)
    shuffled = edge.repartition(7)
    assert seqs(reduction.limit_users(shuffled, 3)) == [1, 2, 3, 4, 7]


def test_documents(edge):
    clean = cleansing.cleanse_ratings(edge)
    users = {r.user_id: r for r in documents.user_documents(clean).collect()}
    assert users[30].total_ratings == 2 and users[30].average_rating == 2.5
    assert [e.movie_id for e in users[30].rating_history] == [7, 8]
    assert users[40].total_ratings == 2
    movies = {r.movie_id: r for r in documents.movie_documents(clean).collect()}
    assert len(movies) == 3
    assert movies[7].title == 'Salt, "Smoke"'
    assert movies[8].total_ratings == 2 and movies[8].average_rating == 2.0
    assert tuple(movies[8].rating_distribution) == (0, 0, 0, 1, 0)
    assert statistics.movie_stats(clean).count() == 4
    ids = statistics.next_ids(edge).first()
    assert (ids.next_user_id, ids.next_movie_id) == (61, 10)
    empty = statistics.next_ids(edge.limit(0)).first()
    assert (empty.next_user_id, empty.next_movie_id) == (1000, 1000)


def test_rating_category(spark):
    from cinelytics.functions.ratings import rating_category

    # made-up ratings
    df = spark.createDataFrame([(5,), (4,), (3,), (2,), (0,), (None,)], "rating int")
    got = [r[0] for r in df.select(rating_category("rating")).collect()]
    assert got == ["High", "High", "Medium", "Low", "Low", "Low"]


def test_timing_summaries(spark):
    # made-up run log
    runs = spark.createDataFrame(
        [
            (1, "q", "baseline", 1.0, 5), (2, "q", "baseline", 2.0, 6), (3, "q", "baseline", 3.0, None),
            (4, "q", "tuned", 1.0, 7), (5, "one", "tuned", 2.0, 1), (6, "none", "baseline", None, 9),
            (7, "zero", "baseline", 0.0, 1), (8, "zero", "tuned", 0.0, 1),
        ],
        "run_id bigint, query_name string, variant string, seconds double, result_count bigint",
    )
    s = {(r.query_name, r.variant): r for r in timing.latency_summary(runs).collect()}
    assert s[("q", "baseline")].avg_time == 2.0 and s[("q", "baseline")].std_dev == 1.0
    assert s[("q", "baseline")].result_count is None
    assert s[("one", "tuned")].std_dev == 0.0
    assert s[("none", "baseline")].runs == 0 and s[("none", "baseline")].avg_time is None
    assert s[("none", "baseline")].result_count == 9
    imp = {r.query_name: r for r in timing.latency_improvement(runs).collect()}
    assert imp["q"].improvement_pct == pytest.approx(50.0)
    assert imp["zero"].improvement_pct is None
    assert imp["one"].baseline_avg is None and imp["one"].improvement_pct is None


def test_large_caps_use_the_distributed_path(spark, edge, monkeypatch):
    monkeypatch.setattr(reduction, "TOP_N_LIMIT", 0)
    assert seqs(reduction.limit_users(edge, 2)) == [1, 2, 3, 7]
    assert seqs(reduction.limit_users(edge, 3)) == [1, 2, 3, 4, 7]
    assert seqs(reduction.reduce_ratings(edge, 2, 1)) == [1]


def test_strip_matches_python_for_every_space_character(spark):
    import sys

    from cinelytics.functions.text import strip_unicode

    spaces = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    others = ["​", "᠎", "﻿", "x", "é"]
    texts = [f"{c}Drama{c}" for c in spaces + others] + ["".join(spaces), " \t\xa0 "]
    df = spark.createDataFrame([(t,) for t in texts], "g string")
    got = [r[0] for r in df.select(strip_unicode("g")).collect()]
    assert got == [t.strip() for t in texts]
