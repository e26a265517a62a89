"""Round trips, stored layouts, the collection store and restartable loading."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from cinelytics.plans import loading, storage
from cinelytics.plans import ratings as R
from cinelytics.schemas import RATINGS
from cinelytics.session import scratch_path
from tests.helpers import assert_same, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_roundtrip_is_exact(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(storage.ratings_csv_roundtrip(spark, root), root, storage.RATINGS_CSV_ROUNDTRIP_SQL)


def test_csv_keeps_awkward_text(spark):
    from cinelytics.schemas import CLEAN_RATINGS
    from cinelytics.sources.files import read_csv, write_csv

    # made-up titles with quotes, commas, a leading unbalanced quote and non-ASCII letters
    rows = [
        (1, 1, 1, '"Open quote', "", 3),
        (2, 1, 1, 'Salt, "Smoke"', " Drama ", 0),
        (3, 1, 1, "Été gris " * 200, "Comedy", 5),
        (4, 1, 1, "NA", "  x", 1),
    ]
    df = spark.createDataFrame(rows, CLEAN_RATINGS)
    path = scratch_path(spark, "csv-test")
    write_csv(df, path)
    assert sorted(read_csv(spark, path, CLEAN_RATINGS).collect()) == sorted(df.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_json_roundtrip_is_exact(spark, request, which):
    root = request.getfixturevalue(which)
    got = spark_rows(storage.json_documents_roundtrip(spark, root))
    want = spark_rows(R.user_rating_lists(spark, root))
    assert got == want


def test_partitioned_layout(spark, sf001):
    out = scratch_path(spark, "layout-test")
    df = storage.partitioned_ratings_layout(spark, sf001, output=out)
    assert_same(df, sf001, storage.PARTITIONED_RATINGS_LAYOUT_SQL)
    five = spark.read.parquet(out).where(F.col("rating") == 5)
    files = {r[0] for r in five.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("/rating=5/" in f for f in files)
    plan = five._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(rating" in plan and "(rating#" in plan
    assert_same(five.select(*df.columns), sf001, R.RATINGS_BY_VALUE_SQL)
    # rows are sorted by user_id then movie_id within each file
    for f in sorted(files)[:3]:
        keys = [(r.user_id, r.movie_id) for r in spark.read.parquet(f).collect()]
        assert keys == sorted(keys)


def _distinct_input(root):
    return duckdb.connect().execute(
        f"SELECT DISTINCT * FROM '{root}/movie_ratings.parquet'"
    ).fetchall()


def test_restartable_load_survives_stops(spark, sf001):
    src = R.ratings_table(spark, sf001)
    target = scratch_path(spark, "load-test")
    loader = loading.DailyLoader(spark, target)
    loader.run(src, days_per_job=60, max_jobs=2)
    first = loader.last_committed()
    assert first is not None
    # a stop in the middle of the next job: its folder is written but never committed
    days = sorted(
        r[0] for r in src.select(loading.utc_day().alias("d")).distinct().collect()
        if r[0] > first
    )[:60]
    loader.write_days(src, days[:30])
    assert loader.last_committed() == first
    partial = loader.committed().count()
    # restarts, one of them stopped again after one job
    loading.DailyLoader(spark, target).run(src, days_per_job=45, max_jobs=1)
    loading.DailyLoader(spark, target).run(src, days_per_job=60)
    loading.DailyLoader(spark, target).run(src, days_per_job=60)
    out = loading.DailyLoader(spark, target).committed()
    rows = out.collect()
    assert partial < len(rows)
    assert len({r.seq for r in rows}) == len(rows)
    norm = lambda t: tuple("nan" if isinstance(v, float) and v != v else
                           (v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v)
                           for v in t)
    assert sorted(map(norm, rows), key=repr) == sorted(map(norm, _distinct_input(sf001)), key=repr)


def test_restartable_load_takes_rows_that_arrive_later(spark):
    day = lambda d, h=0: dt.datetime(2024, 5, d, h, tzinfo=dt.timezone.utc)
    row = lambda seq, at: (seq, 1, 1, "t", "Drama", 3.0, None, at)
    first = [row(1, day(2)), row(2, day(2, 1)), row(2, day(2, 1))]
    later = [row(3, day(2, 9)), row(4, day(1)), row(5, None), row(6, day(3))]
    loader = loading.DailyLoader(spark, scratch_path(spark, "late-load-test"))
    loader.run(spark.createDataFrame(first, RATINGS))
    everything = spark.createDataFrame(first + later, RATINGS)
    for _ in range(2):
        assert sorted(r.seq for r in loader.run(everything).collect()) == [1, 2, 3, 4, 5, 6]


def test_restartable_load_reads_only_folders_that_can_hold_a_day(spark, monkeypatch):
    day = lambda d, h=0: dt.datetime(2024, 5, d, h, tzinfo=dt.timezone.utc)
    # made-up ratings of four days, with a copy and rows without a seq
    row = lambda seq, at: (seq, 1, 1, "t", "Drama", 3.0, None, at)
    first = [row(1, day(1)), row(2, day(2)), row(2, day(2)), row(3, day(3)), row(None, day(3))]
    late = [row(4, day(2, 9)), row(5, day(4)), row(5, day(4)), row(None, day(4))]
    loader, read, opened = loading.DailyLoader(spark, scratch_path(spark, "folders-test")), loading.DailyLoader._read, []
    loader.run(spark.createDataFrame(first, RATINGS), days_per_job=1)
    monkeypatch.setattr(loading.DailyLoader, "_read", lambda self, folders: opened.append(folders) or read(self, folders))
    everything = spark.createDataFrame(first + late, RATINGS)
    new = loader.write_days(everything, [day(4).date()])
    assert not opened
    assert [r.seq for r in read(loader, [new]).orderBy("seq").collect()] == [None, 5]
    again = loader.write_days(everything, [day(2).date()])
    assert [[name[:10] for name in folders] for folders in opened] == [["2024-05-02", "2024-05-03"]]
    assert [r.seq for r in read(loader, [again]).collect()] == [4]


def test_partitioned_files_are_sorted(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq
    from cinelytics.sources.files import write_partitioned

    rows = spark.range(4000).selectExpr("id % 3 as rating", "(id * 7919) % 4001 as user_id")
    write_partitioned(rows, str(tmp_path / "t"), ["rating"], ["user_id"])
    files = glob.glob(str(tmp_path / "t" / "*" / "*.parquet"))
    users = [pq.ParquetFile(f).read().column("user_id").to_pylist() for f in files]
    assert all(u == sorted(u) for u in users) and sum(map(len, users)) == 4000


def test_title_catalog_tsv_roundtrip(spark, sf001):
    from cinelytics.sources.files import read_title_catalog, write_title_catalog

    src = spark.read.parquet(f"{sf001}/title_basics.parquet")
    path = scratch_path(spark, "catalog-tsv")
    write_title_catalog(src, path)
    back = read_title_catalog(spark, path)
    # the catalog's \N marker reads back as null, everything else as the same text
    want = src.select(*[F.when(F.col(c) != "\\N", F.col(c)).alias(c) for c in src.columns])
    assert spark_rows(back.select(*src.columns)) == spark_rows(want)


def test_ratings_csv_reader(spark, sf001):
    from cinelytics.sources.files import read_ratings_csv, write_ratings_csv

    src = spark.read.parquet(f"{sf001}/movie_ratings.parquet").select(
        "user_id", "movie_id", "title", "genre", "rating"
    ).where(F.col("title").isNotNull() & F.col("genre").isNotNull() & (F.col("genre") != ""))
    path = scratch_path(spark, "ratings-file")
    write_ratings_csv(src, path)
    assert spark_rows(read_ratings_csv(spark, path)) == spark_rows(src)


def test_restartable_load_matches_sql(spark, odd):
    assert_same(loading.restartable_ratings_load(spark, odd), odd, loading.RESTARTABLE_RATINGS_LOAD_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_arrival_report_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(loading.late_arrival_report(spark, root), root, loading.LATE_ARRIVAL_REPORT_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lookups_read_few_files(spark, request, which):
    root = request.getfixturevalue(which)
    report = storage.index_effectiveness(spark, root, rows_per_file=500)
    assert_same(report.select("collection", "field", "matches"), root, storage.INDEX_MATCHES_SQL)
    for row in report.collect():
        assert row.files > 8 and row.files_read < row.files, row
