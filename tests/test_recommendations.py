"""Dense ids, the split and the ALS jobs: exact where the result is fixed, laws elsewhere."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from cinelytics.operators import recommend as rec
from cinelytics.plans import recommendations as P
from tests.helpers import assert_same


@pytest.mark.parametrize("name", ["dense_id_index", "encode_ids", "decode_ids"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_index_jobs_match_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, root), root, getattr(P, name.upper() + "_SQL"))


def test_numbering_ignores_partitioning(spark):
    from cinelytics.operators.numbering import ordered_index, ordered_offsets

    # made-up ids with repeats, spread over many partitions
    df = spark.createDataFrame([(i * 7919 % 1000, i % 5) for i in range(3000)], "k bigint, w int")
    a = {tuple(r) for r in ordered_index(df.repartition(13), ["k", "w"], "i").collect()}
    b = {tuple(r) for r in ordered_index(df.coalesce(1), ["k", "w"], "i", partitions=3).collect()}
    assert a == b
    assert sorted(r[2] for r in a) == list(range(3000))
    off = ordered_offsets(df.dropDuplicates(["k"]), ["k"], "w", "o").orderBy("k").collect()
    running = 0
    for r in off:
        assert r.o == running
        running += r.w


def test_split_is_by_pair_and_about_a_fifth(spark, sf001):
    rows = P.train_test_split(spark, sf001).collect()
    labels = {}
    for r in rows:
        labels.setdefault((r.user_id, r.movie_id), set()).add(r.split)
    assert all(len(v) == 1 for v in labels.values())
    share = sum("test" in v for v in labels.values()) / len(labels)
    assert 0.18 <= share <= 0.22
    n = duckdb.connect().execute(
        f"SELECT count(*) FROM '{sf001}/movie_ratings.parquet' WHERE user_id IS NOT NULL "
        "AND movie_id IS NOT NULL AND rating >= 1 AND rating <= 5 AND NOT isnan(rating)"
    ).fetchone()[0]
    assert len(rows) == n
    again = P.train_test_split(spark, sf001)
    shuffled = {tuple(r) for r in again.repartition(5).collect()}
    assert shuffled == {tuple(r) for r in rows}


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return P.train(spark, sf001)


def test_als_laws(spark, trained):
    t = trained
    train = t.prepared.side("train")
    test = t.prepared.side("test")
    f = rec.indexed_factors(t.model)
    users = {r.user_idx for r in train.select("user_idx").distinct().collect()}
    movies = {r.movie_idx for r in train.select("movie_idx").distinct().collect()}
    got = {(r.kind, r.idx): r.features for r in f.collect()}
    assert {i for k, i in got if k == "user"} == users
    assert {i for k, i in got if k == "movie"} == movies
    assert all(len(v) == 10 and all(math.isfinite(x) for x in v) for v in got.values())
    on_train = rec.rmse(rec.predict(t.model, train)).first()
    base = rec.mean_baseline_rmse(rec.predict(t.model, train), train).first()
    assert on_train.rmse < base.mean_rmse
    pred = rec.predict(t.model, test).collect()
    for r in pred[:50]:
        dot = sum(a * b for a, b in zip(got[("user", r.user_idx)], got[("movie", r.movie_idx)]))
        assert abs(dot - r.prediction) < 1e-4
    assert all(r.user_idx in users and r.movie_idx in movies for r in pred)
    unseen = test.where(~F.col("user_idx").isin(list(users)) | ~F.col("movie_idx").isin(list(movies)))
    assert len(pred) == test.count() - unseen.count()


def test_rmse_of_fixed_predictions(spark):
    # made-up predictions with errors of +1 and -1
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "rating float, prediction float")
    r = rec.rmse(df).first()
    assert r.rmse == pytest.approx(1.0) and r.scored_rows == 2
    empty = rec.rmse(df.limit(0)).first()
    assert empty.rmse is None and empty.scored_rows == 0


def test_recommendation_lists(spark, trained):
    t = trained
    movies = t.prepared.movies
    n_movies = t.model.itemFactors.count()
    lists = rec.recommend_movies(t.model, t.prepared.users, movies, 10)
    sample = lists.orderBy("user_id").limit(20).collect()
    mf = {r.id: r.features for r in rec.factors(t.model, t.prepared.users, movies).collect()
          if r.kind == "movie"}
    uf = {r.id: r.features for r in rec.factors(t.model, t.prepared.users, movies).collect()
          if r.kind == "user"}
    for r in sample:
        recs = r.recommendations
        assert len(recs) == min(10, n_movies)
        scores = [e.rating for e in recs]
        assert scores == sorted(scores, reverse=True)
        best = sorted(
            ((-sum(a * b for a, b in zip(uf[r.user_id], f)), m) for m, f in mf.items())
        )[:10]
        assert [e.movie_id for e in recs][:5] == [m for _, m in best][:5]
    flat = rec.flatten_lists(lists, "user_id", "movie_id", 5).collect()
    assert all(1 <= r.position <= 5 for r in flat)


def test_full_run_metrics(spark, sf001):
    m = P.als_recommendation_run(spark, sf001).first()
    total = m.train_rows + m.test_rows
    assert 0.15 <= m.test_rows / total <= 0.25
    assert m.scored_rows <= m.test_rows and m.rmse is not None


def test_held_out_error_beats_the_mean(spark, trained):
    t = trained
    scored = rec.predict(t.model, t.prepared.side("test"))
    als = rec.rmse(scored).first()
    base = rec.mean_baseline_rmse(scored, t.prepared.side("train")).first()
    assert als.scored_rows > 0 and als.rmse < base.mean_rmse


def test_factors_carry_original_ids(spark, sf001, trained):
    t = trained
    got = rec.factors(t.model, t.prepared.users, t.prepared.movies).collect()
    train_rows = P.train_test_split(spark, sf001).where(F.col("split") == "train")
    users = {r[0] for r in train_rows.select("user_id").distinct().collect()}
    movies = {r[0] for r in train_rows.select("movie_id").distinct().collect()}
    assert {r.id for r in got if r.kind == "user"} == users
    assert {r.id for r in got if r.kind == "movie"} == movies


def test_users_per_movie_lists(spark, trained):
    t = trained
    f = rec.factors(t.model, t.prepared.users, t.prepared.movies).collect()
    uf = {r.id: r.features for r in f if r.kind == "user"}
    mf = {r.id: r.features for r in f if r.kind == "movie"}
    lists = {r.movie_id: r.recommendations
             for r in rec.recommend_users(t.model, t.prepared.users, t.prepared.movies, 10).collect()}
    assert set(lists) == set(mf)
    for m in sorted(mf)[:15]:
        recs = lists[m]
        assert len(recs) == min(10, len(uf))
        best = sorted((-sum(a * b for a, b in zip(uf[u], mf[m])), u) for u in uf)[:10]
        assert [e.user_id for e in recs][:5] == [u for _, u in best][:5]
        scores = [e.rating for e in recs]
        assert scores == sorted(scores, reverse=True)
    flat = rec.flatten_lists(
        rec.recommend_users(t.model, t.prepared.users, t.prepared.movies, 10), "movie_id", "user_id", 3
    ).collect()
    assert all(1 <= r.position <= 3 for r in flat)
    assert len(flat) == 3 * len(lists)


def test_saved_model_scores_the_same(spark, trained):
    t = trained
    # No ratings to train on there: the saved model must do.
    again = P.trained(spark, "/no/ratings", saved=t.folder).model
    test = t.prepared.side("test")
    a = {(r.seq, r.prediction) for r in rec.predict(t.model, test).collect()}
    b = {(r.seq, r.prediction) for r in rec.predict(again, test).collect()}
    assert a == b and a


def test_numbering_survives_adaptive_coalescing(spark):
    from cinelytics.operators.numbering import ordered_index

    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                           "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4096")
    try:
        # made-up keys in scrambled order over many partitions
        df = spark.createDataFrame([((i * 7919) % 20011,) for i in range(20000)], "k bigint")
        rows = ordered_index(df.repartition(9), ["k"], "i").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    by_index = [r.k for r in sorted(rows, key=lambda r: r.i)]
    assert sorted(r.i for r in rows) == list(range(20000))
    assert by_index == sorted(by_index)


def test_coverage_against_brute_force(spark, trained):
    import numpy as np

    t = trained
    f = rec.indexed_factors(t.model).collect()
    users = np.array([r.features for r in f if r.kind == "user"])
    movie_idx = np.array([r.idx for r in f if r.kind == "movie"])
    movies = np.array([r.features for r in f if r.kind == "movie"])
    scores = users @ movies.T
    top = np.argsort(-scores, axis=1)[:, :10]
    covered = set(movie_idx[top].ravel().tolist())
    got = rec.coverage(t.model, 10).first()
    assert got.movies == len(movie_idx)
    assert abs(got.recommended_movies - len(covered)) <= 2
    assert got.coverage == pytest.approx(got.recommended_movies / got.movies)


def test_ties_go_to_the_smallest_ids(spark):
    """30 users who all rate 30 films alike: every score ties."""
    ids = spark.range(30).select((F.col("id") + 1000).alias("id"), F.col("id").cast("int").alias("idx"))
    rows = ids.select(F.col("idx").alias("user_idx")).join(ids.select(F.col("idx").alias("movie_idx")))
    model = rec.fit(rows.withColumn("rating", F.lit(4.0)), blocks=3)
    first = list(range(1000, 1010))
    for row in rec.recommend_movies(model, ids, ids, 10).collect():
        scores = [e.rating for e in row.recommendations]
        if len(set(scores)) == 1:
            assert [e.movie_id for e in row.recommendations] == first
        assert scores == sorted(scores, reverse=True)
    lists = rec.recommend_users(model, ids, ids, 10).collect()
    assert len(lists) == 30 and all(len(r.recommendations) == 10 for r in lists)


def test_top_lists_against_brute_force(spark, monkeypatch):
    """Made-up vectors, many of them equal, over several blocks, with some items ruled out."""
    from cinelytics.operators import toplists

    for name, size in (("OWNERS", 20), ("ITEMS", 30), ("_TILE", 100)):
        monkeypatch.setattr(toplists, name, size)
    vector = lambda i: [float(i % 3 - 1), float(i % 2)]
    owners = [(i, vector(i)) for i in range(50)]
    items = [(1000 + i, vector(i // 5)) for i in range(100)]
    excluded = [(o, 1000 + i) for o in range(0, 50, 3) for i in range(100) if (i + o) % 4] + [(1, i) for i, _ in items]
    tables = [spark.createDataFrame(rows, "id long, features array<float>") for rows in (owners, items)]
    lists = toplists.top_lists(*tables, 10, spark.createDataFrame(excluded * 2, "owner long, item long"))
    found = {r.owner: [(e.item, e.score) for e in r.entries] for r in lists.collect()}
    out = set(excluded)
    for owner, u in owners:
        best = sorted((-(u[0] * v[0] + u[1] * v[1]), i) for i, v in items if (owner, i) not in out)[:10]
        assert found.get(owner, []) == [(i, -below) for below, i in best]


def test_items_out_of_reach_are_not_scored(monkeypatch):
    """Made-up vectors, few of them long: the short ones can't enter any list."""
    import numpy as np
    import pandas as pd

    from cinelytics.operators import toplists

    scored, score = [], toplists._scores
    monkeypatch.setattr(toplists, "_scores", lambda a, b: scored.append(score(a, b)) or scored[-1])
    vectors = np.random.default_rng(1).random((20_000, 4)).astype(np.float32) + 1
    vectors[50:] /= 100
    items = pd.DataFrame({"id": range(20_000), "features": list(vectors)})
    owners = items[:100].assign(excluded=None)
    found = toplists._best_of_blocks(10)(owners, items)
    assert len(found) == 1000 and found["item"].max() < 50
    assert sum(s.size for s in scored) < 100 * 20_000 / 10


def test_no_ratings_to_train_on(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/movie_ratings.parquet").limit(0).write.parquet(f"{tmp_path}/movie_ratings.parquet")
    root = str(tmp_path)
    assert P.rmse(spark, root).first().asDict() == {"rmse": None, "scored_rows": 0}
    run = P.als_recommendation_run(spark, root, output=f"{root}/run").first()
    assert (run.train_rows, run.test_rows, run.scored_rows, run.rmse) == (0, 0, 0, None)
    assert P.recommend_for_movies(spark, root).collect() == []
    assert P.als_factors(spark, root).collect() == []


def test_tuning_saves_the_best_combination(spark, sf0001, tmp_path):
    from cinelytics.plans import recommendations as P

    saved = str(tmp_path / "tuned")
    rows = P.tune_recommender(spark, sf0001, ranks=(3, 5), reg_params=(0.05, 0.5), output=saved).collect()
    assert len(rows) == 4 and len({r.scored_rows for r in rows}) == 1 and rows[0].scored_rows > 0
    (best,) = [r for r in rows if r.chosen]
    assert best.rmse == min(r.rmse for r in rows)
    assert all((r.test_rmse is None) != r.chosen for r in rows)
    assert abs(P.rmse(spark, sf0001, saved=saved).first().rmse - best.test_rmse) < 1e-6
