"""Title-catalog jobs: feature films, exact samples and the generated-ratings expansion."""

import collections

import duckdb
import pytest

from cinelytics.plans import catalog as P
from tests.helpers import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_title_catalog_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(P.ingest_title_catalog(spark, root), root, P.INGEST_TITLE_CATALOG_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalog_rating_report_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(P.catalog_rating_report(spark, root), root, P.CATALOG_RATING_REPORT_SQL)


def test_catalog_jobs_read_tab_separated_text(spark, odd, tmp_path):
    # a made-up catalog with an unbalanced quote
    lines = [
        "tconst\ttitleType\tprimaryTitle\tstartYear\tgenres",
        'x1\tmovie\t"Half a quote\t1999\t Drama ,Comedy,Drama',
        "x2\tmovie\tPlain\t\\N\t\\N",
    ]
    path = tmp_path / "titles.tsv"
    path.write_text("\n".join(lines) + "\n")
    got = {tuple(r) for r in P.ingest_title_catalog(spark, odd, str(path)).collect()}
    assert got == {
        ("x1", '"Half a quote', " Drama ,Comedy,Drama", "Drama"),
        ("x2", "Plain", None, "Unknown"),
    }
    report = P.catalog_rating_report(spark, odd, str(path)).collect()
    assert [(r.decade, r.genre) for r in report] == [(None, "Unknown")]  # no link names these titles


def test_primary_genre_edge_cases(spark):
    from pyspark.sql import functions as F

    from cinelytics.functions.text import primary_genre

    # made-up genre lists
    rows = [("Comedy,Drama",), (" Drama ,Romance",), ("\\N",), (None,), (" ,Drama",), ("Sci-Fi",)]
    df = spark.createDataFrame(rows, "genres string")
    got = [r[0] for r in df.select(primary_genre(F.col("genres"))).collect()]
    assert got == ["Comedy", "Drama", "Unknown", "Unknown", "", "Sci-Fi"]


def films(root):
    return {
        r[0]: r
        for r in duckdb.connect().execute(
            f"SELECT tconst, primaryTitle, genres FROM '{root}/title_basics.parquet' "
            "WHERE titleType = 'movie'"
        ).fetchall()
    }


def test_sample_titles_exact_size_distinct_and_repeatable(spark, sf001):
    all_films = films(sf001)
    a = P.sample_titles(spark, sf001, size=100).collect()
    b = P.sample_titles(spark, sf001, size=100).collect()
    c = P.sample_titles(spark, sf001, size=100, seed=7).collect()
    assert len(a) == 100 and len({r.tconst for r in a}) == 100
    assert sorted(a) == sorted(b)
    assert {r.tconst for r in a} != {r.tconst for r in c}
    for r in a:
        assert tuple(r) == all_films[r.tconst]
    everything = P.sample_titles(spark, sf001, size=10**6).collect()
    assert len(everything) == len(all_films)


def test_sample_large_size_path_matches_top_k_path(spark, sf001):
    from cinelytics.operators import sampling
    from cinelytics.sources.tables import read_table

    df = P.feature_films(read_table(spark, sf001, "title_basics"))
    small = {r.tconst for r in sampling.sample_exact(df, 300, 42, "tconst").collect()}
    old = sampling.TOP_K_SAMPLE_LIMIT
    sampling.TOP_K_SAMPLE_LIMIT = 0
    try:
        big = {r.tconst for r in sampling.sample_exact(df, 300, 42, "tconst").collect()}
    finally:
        sampling.TOP_K_SAMPLE_LIMIT = old
    assert small == big


def test_expand_ratings(spark, sf001):
    out = P.expand_ratings_from_catalog(spark, sf001)
    rows = out.collect()
    con = duckdb.connect()
    existing = con.execute(
        f"SELECT user_id, movie_id, title, genre, rating FROM '{sf001}/movie_ratings.parquet'"
    ).fetchall()
    max_user, max_movie = con.execute(
        f"SELECT max(user_id), max(movie_id) FROM '{sf001}/movie_ratings.parquet'"
    ).fetchone()
    n_films = len(films(sf001))
    assert sorted(r.seq for r in rows) == list(range(len(rows)))
    generated = [r for r in rows if r.user_id is not None and r.user_id > max_user]
    kept = [r for r in rows if not (r.user_id is not None and r.user_id > max_user)]

    def key(t):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in t)

    assert collections.Counter(key(tuple(r)[1:]) for r in kept) == collections.Counter(
        key(t) for t in existing
    )
    users = sorted(r.user_id for r in generated)
    assert users == list(range(max_user + 1, max_user + 1 + len(generated)))
    per_movie = collections.Counter(r.movie_id for r in generated)
    assert sorted(per_movie) == list(range(max_movie + 1, max_movie + 1 + min(5000, n_films)))
    assert all(100 <= n <= 300 for n in per_movie.values())
    shares = collections.Counter(int(r.rating) for r in generated)
    assert len(generated) >= 100_000
    for k in range(1, 6):
        assert abs(shares[k] / len(generated) - k / 15) <= 0.01
    again = P.expand_ratings_from_catalog(spark, sf001).collect()
    assert sorted(map(key, again)) == sorted(map(key, rows))


@pytest.mark.parametrize("size", [1, 10, 500, 999, 1000, 5000])
def test_sample_exact_sizes(spark, size):
    from cinelytics.operators.sampling import sample_exact

    # made-up keys spread over several partitions
    df = spark.createDataFrame([(f"k{i}",) for i in range(1000)], "k string").repartition(7)
    got = [r.k for r in sample_exact(df, size, 42, "k").collect()]
    assert len(got) == min(size, 1000) and len(set(got)) == len(got)
    again = [r.k for r in sample_exact(df.coalesce(2), size, 42, "k").collect()]
    assert sorted(got) == sorted(again)
