"""Streaming jobs on small landing folders built by the tests, including restarts."""

import datetime as dt
import os
import time

import pytest

from cinelytics.schemas import RATINGS
from cinelytics.session import scratch_path
from cinelytics.streaming import ratings as streams


def T(day, hour=12, minute=0):
    return dt.datetime(2025, 1, day, hour, minute)


# made-up arrivals: (seq, user, movie, title, genre, rating, rated_at, loaded_at)
WAVES = [
    [
        (1, 1, 10, "A", " Drama", 4.0, T(1), T(1, 12, 5)),
        (2, 2, 10, "A", "Drama", 2.0, T(1), T(1, 12, 6)),
        (2, 2, 10, "A", "Drama", 2.0, T(1), T(1, 12, 6)),
        (3, 3, 11, "B", "Comedy", 9.0, T(1), T(1, 12, 7)),
    ],
    [
        (4, 1, 11, "B", "Comedy", 5.0, T(2), T(2, 12, 1)),
        (5, 2, 10, "A", "Drama", 3.0, T(1, 3), T(2, 13)),  # late: rated a day before arrival
        (2, 2, 10, "A", "Drama", 2.0, T(1), T(1, 12, 6)),  # re-delivery in a later file
        (6, 4, 12, "C", None, 3.0, None, T(2, 14)),
    ],
    [
        (7, 5, 10, "A", "Drama ", 4.9, None, T(3, 9)),
        (8, 5, 11, "B", "Comedy", 1.0, T(3, 8), T(3, 9, 30)),
    ],
]


def land(spark, folder, wave_index):
    path = f"{folder}/wave-{wave_index}"
    spark.createDataFrame(WAVES[wave_index], RATINGS).coalesce(1).write.parquet(path)
    stamp = time.time() - 100 + wave_index
    for f in os.listdir(path.removeprefix("file:")):
        os.utime(os.path.join(path.removeprefix("file:"), f), (stamp, stamp))


@pytest.fixture()
def landing(spark):
    return scratch_path(spark, "test-landing")


def test_ingest_and_restart(spark, landing):
    out = scratch_path(spark, "test-stream-out")
    land(spark, landing, 0)
    first = streams.ingest_ratings(spark, landing, f"{out}/t", f"{out}/c")
    assert sorted(r.seq for r in first.collect()) == [1, 2]
    land(spark, landing, 1)
    land(spark, landing, 2)
    rows = streams.ingest_ratings(spark, landing, f"{out}/t", f"{out}/c").collect()
    assert sorted(r.seq for r in rows) == [1, 2, 4, 5, 7, 8]
    byseq = {r.seq: r for r in rows}
    assert byseq[1].genre == "Drama" and byseq[7].rating == 4


@pytest.mark.parametrize(
    "job", [streams.ingest_ratings, streams.daily_genre_counts, streams.movie_running_stats, streams.hourly_genre_counts]
)
def test_state_has_few_partitions_a_core(spark, landing, job):
    out = scratch_path(spark, "test-stream-parts")
    land(spark, landing, 0)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        job(spark, landing, f"{out}/t", f"{out}/c")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [p for p in os.listdir(f"{out}/c/state/0".removeprefix("file:")) if p.isdigit()]
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism


def test_running_stats_continue_after_restart(spark, landing):
    out = scratch_path(spark, "test-stream-stats")
    land(spark, landing, 0)
    got = {r.movie_id: (r.rating_count, r.avg_rating)
           for r in streams.movie_running_stats(spark, landing, f"{out}/l", f"{out}/c").collect()}
    assert got == {10: (2, 3.0)}
    land(spark, landing, 1)
    land(spark, landing, 2)
    got = {r.movie_id: (r.rating_count, r.avg_rating)
           for r in streams.movie_running_stats(spark, landing, f"{out}/l", f"{out}/c").collect()}
    assert got == {10: (4, 13 / 4), 11: (2, 3.0)}


def test_daily_counts_take_late_rows(spark, landing):
    out = scratch_path(spark, "test-stream-daily")
    for i in range(3):
        land(spark, landing, i)
    got = {(r.day, r.genre): (r.rating_count, r.avg_rating)
           for r in streams.daily_genre_counts(spark, landing, f"{out}/l", f"{out}/c").collect()}
    assert got == {
        (dt.date(2025, 1, 1), "Drama"): (3, 3.0),
        (dt.date(2025, 1, 2), "Comedy"): (1, 5.0),
        (dt.date(2025, 1, 3), "Comedy"): (1, 1.0),
    }


def test_hourly_counts_drop_rows_after_their_hour_closed(spark, landing):
    out = scratch_path(spark, "test-stream-hourly")
    args = (spark, landing, f"{out}/t", f"{out}/c")
    land(spark, landing, 0)
    first = streams.hourly_genre_counts(*args, lateness="1 hour").collect()
    # nothing is final yet: the noon hour of day one is still open
    assert first == []
    land(spark, landing, 1)
    land(spark, landing, 2)
    rows = streams.hourly_genre_counts(*args, lateness="1 hour").collect()
    got = {(r.hour_start, r.genre): r.rating_count for r in rows}
    # the noon hour closes once day two arrives; the row rated at 03:00 on day one arrives
    # after the watermark passed its hour and is dropped
    assert got[(T(1), "Drama")] == 2
    assert (T(1, 3), "Drama") not in got
    assert got[(T(2), "Comedy")] == 1


def test_changelog_snapshots_keep_the_latest_rows(spark):
    from cinelytics.streaming import sinks

    path = scratch_path(spark, "test-changelog")
    write = sinks.changelog_writer(path)
    # made-up updates of two keys over five batches
    for b, rows in enumerate([[(1, 10)], [(2, 20)], [(1, 11)], [(2, 21)], [(1, 12)]]):
        write(spark.createDataFrame(rows, "k bigint, v bigint"), b)
        if b == 2:
            assert sinks.snapshot(spark, path, ["k"], every=3)
            assert not sinks.snapshot(spark, path, ["k"], every=3)
    got = {r.k: r.v for r in sinks.latest_by_key(spark, path, ["k"]).collect()}
    assert got == {1: 12, 2: 21}
    assert sinks.snapshot(spark, path, ["k"], every=2)
    got = {r.k: r.v for r in sinks.latest_by_key(spark, path, ["k"]).collect()}
    assert got == {1: 12, 2: 21}


def test_file_that_lands_days_late_is_counted(spark, tmp_path):
    import datetime as dt

    from cinelytics.schemas import RATINGS
    from cinelytics.streaming import ratings as late

    paths = {k: str(tmp_path / k) for k in ("in", "out", "log", "chk", "chk2")}
    at = lambda day: dt.datetime(2024, 5, day, tzinfo=dt.timezone.utc)
    # made-up ratings; the second file holds an older row, the third repeats one of each
    for rows in ([(1, 9), (2, 9)], [(3, 2)], [(1, 9), (3, 2)]):
        table = [(seq, seq, 7, "t", "Drama", 4.0, at(day), at(day)) for seq, day in rows]
        spark.createDataFrame(table, RATINGS).coalesce(1).write.mode("append").parquet(paths["in"])
        got = late.ingest_ratings(spark, paths["in"], paths["out"], paths["chk"])
        stats = late.movie_running_stats(spark, paths["in"], paths["log"], paths["chk2"])
    assert sorted(r.seq for r in got.collect()) == [1, 2, 3]
    assert stats.first()["rating_count"] == 3
