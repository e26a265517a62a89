"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row, first-N
caps broadcast a bounded key set, and aggregates stay hash-based."""

import pytest

from cinelytics.plans import feed, ratings
from cinelytics.plans import collections as C


def executed_plan(df):
    """The final physical plan, after running the frame's own query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleanse_pushes_filters_and_prunes_columns(spark, sf001):
    plan = executed_plan(ratings.genre_stats(spark, sf001))
    assert "PushedFilters: [GreaterThanOrEqual(rating,0.0), LessThanOrEqual(rating,5.0)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "rated_at" not in scan and "loaded_at" not in scan and "seq" not in scan


@pytest.mark.parametrize(
    "job",
    [
        ratings.genre_stats,
        ratings.user_stats,
        ratings.movie_stats,
        ratings.dataset_profile,
        ratings.movie_documents,
        ratings.document_summary,
        ratings.dedupe_redeliveries,
        C.stored_user_checks,
        feed.feed_quality_report,
    ],
)
def test_no_python_rows_and_hash_aggregates(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "SortAggregate", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_caps_broadcast_a_bounded_key_set(spark, sf001):
    plan = executed_plan(ratings.reduce_ratings(spark, sf001))
    assert plan.count("LeftSemi") >= 2
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_hot_movie_join_is_split_by_adaptive_execution(spark):
    from cinelytics.operators import recommend
    from cinelytics.session import scratch_path

    keys = ("spark.sql.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.adaptive.coalescePartitions.enabled",
            "spark.sql.shuffle.partitions")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1024")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1024")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # made-up ratings where movie 1 holds a third of all rows
        rows = [(i, i % 997, 1 if i % 3 == 0 else i % 500 + 2, 4.0) for i in range(60000)]
        path = scratch_path(spark, "skewed-ratings")
        spark.createDataFrame(rows, "seq bigint, user_id bigint, movie_id bigint, rating double") \
            .write.parquet(path)
        df = spark.read.parquet(path)
        users = recommend.dense_index(df, "user_id")
        movies = recommend.dense_index(df, "movie_id")
        encoded = recommend.encode(df, users, movies)
        plan = executed_plan(encoded)
        assert encoded.count() == 60000
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert "isFinalPlan=true" in plan
    # the hot movie's shuffle partition is split across tasks
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan
