"""Restartable loading of ratings into a target table in daily arrival batches.

Layout of the target folder::

    data/<last day>-<attempt id>/...   the rows of one job attempt: some UTC days of loaded_at
    _committed/<last day>-<attempt id> the marker that commits the folder of the same name

A job compares how many different seqs each day has in the source and in the committed folders.
Days that differ are loaded, oldest first: new days, days that have filled up since, and rows
without a loading time.  Of those days it takes one row per seq (copies of a row are identical)
that no committed folder holds, writes a folder of its own, and only then creates the marker.
Readers see only folders with a marker, so a run that stops half-way leaves nothing visible and
the restart loads the same rows again into a fresh folder.  Any number of stops, restarts and late
rows neither loses nor doubles a row, and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.time import utc_day
from cinelytics.plans.ratings import ratings_table
from cinelytics.schemas import RATINGS, RATINGS_COLUMNS
from cinelytics.session import scratch_path

_UNDATED = "undated"  # in place of the day for rows without a loading time


class DailyLoader:
    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.data = f"{self.target}/data"
        self.markers = f"{self.target}/_committed"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _markers(self) -> list[str]:
        fs, p = self._fs(self.markers)
        if not fs.exists(p):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(p)]
        return sorted(n for n in names if not n.startswith("."))

    def last_committed(self) -> dt.date | None:
        days = [n[:10] for n in self._markers() if not n.startswith(_UNDATED)]
        return dt.date.fromisoformat(max(days)) if days else None

    def _commit(self, folder: str) -> None:
        fs, p = self._fs(f"{self.markers}/{folder}")
        fs.create(p, False).close()

    def _read(self, folders: list[str]) -> DataFrame:
        paths = [f"{self.data}/{f}" for f in folders]
        return self.spark.read.schema(RATINGS).parquet(*paths)

    def committed(self) -> DataFrame:
        """The target's committed rows."""
        folders = self._markers()
        if not folders:
            return self.spark.createDataFrame([], RATINGS)
        return self._read(folders).select(*RATINGS_COLUMNS)

    def pending_days(self, source: DataFrame) -> list[dt.date | None]:
        """Days whose seqs are not all loaded, oldest first; None stands for no loading time."""
        per_day = lambda df, n: df.groupBy(utc_day().alias("day")).agg(F.count_distinct("seq").alias(n))
        have = per_day(source, "have").alias("a")
        held = per_day(self.committed(), "held").alias("b")
        differ = have.join(held, F.col("a.day").eqNullSafe(F.col("b.day")), "left").where(
            F.col("have") > F.coalesce("held", F.lit(0))
        )
        return [r[0] for r in differ.select("a.day").orderBy("day").collect()]

    def write_days(self, source: DataFrame, days: list[dt.date | None]) -> str:
        """Write one job attempt's folder for the given days, without committing it; returns the
        folder's name."""
        dated = [d for d in days if d is not None]
        chosen = F.col("loaded_at").isNull() if None in days else F.lit(False)
        if dated:
            # a range filter on the raw timestamp reaches the Parquet scan
            start = dt.datetime.combine(min(dated), dt.time(), tzinfo=dt.timezone.utc)
            end = dt.datetime.combine(max(dated) + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
            within = (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))
            chosen = chosen | (within & utc_day().isin(dated))
        batch = source.where(chosen).distinct()
        # copies of a row share its loaded_at, so only rows of the same days can hold its seq
        folders = self._markers()
        if dated and None not in days:
            # a folder is named after its last day: those that end earlier have no such rows
            first = min(dated).isoformat()
            folders = [f for f in folders if f >= first and not f.startswith(_UNDATED)]
        if folders:
            held = self._read(folders).where(chosen).select("seq")
            batch = batch.join(held, "seq", "left_anti")
        last = max(dated).isoformat() if dated else _UNDATED
        folder = f"{last}-{uuid.uuid4().hex[:12]}"
        batch.select(*RATINGS_COLUMNS).sortWithinPartitions("seq").write.parquet(
            f"{self.data}/{folder}"
        )
        return folder

    def run(self, source: DataFrame, days_per_job: int = 92, max_jobs: int | None = None) -> DataFrame:
        """Load every pending day of ``source``, oldest first; stop after ``max_jobs`` jobs."""
        days = self.pending_days(source)
        for jobs, i in enumerate(range(0, len(days), days_per_job)):
            if max_jobs is not None and jobs >= max_jobs:
                break
            self._commit(self.write_days(source, days[i : i + days_per_job]))
        return self.committed()


def restartable_ratings_load(
    spark: SparkSession, root: str, target: str | None = None, days_per_job: int = 92
) -> DataFrame:
    """Load the ratings table into ``target`` in daily batches; returns the target content."""
    loader = DailyLoader(spark, target or scratch_path(spark, "ratings-load"))
    return loader.run(ratings_table(spark, root), days_per_job)


# Reference SQL (DuckDB): after a completed run the target holds each distinct row once.
RESTARTABLE_RATINGS_LOAD_SQL = "SELECT DISTINCT * FROM movie_ratings"


def late_arrival_report(spark: SparkSession, root: str, late_after_hours: int = 24) -> DataFrame:
    """Per UTC day of rating: rows, rows that arrived more than ``late_after_hours`` after they
    were rated, and the longest delay in hours; sizes the lateness allowance of streaming jobs.
    Rows without a rating time are left out."""
    df = ratings_table(spark, root).where(F.col("rated_at").isNotNull())
    delay_hours = (F.unix_micros("loaded_at") - F.unix_micros("rated_at")) / F.lit(3_600_000_000)
    return (
        df.groupBy(utc_day("rated_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(delay_hours > late_after_hours).alias("late_rows"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS rows,
       count_if((epoch_us(loaded_at) - epoch_us(rated_at)) / 3600000000 > 24) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(rated_at)) / 3600000000) AS max_delay_hours
FROM movie_ratings WHERE rated_at IS NOT NULL GROUP BY 1"""
