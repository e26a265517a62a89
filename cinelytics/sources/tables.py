"""The stored tables, one Parquet data set per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the tables the jobs read.
RATINGS = "movie_ratings"
FEED = "rating_feed"
CATALOG = "title_basics"
STORED_MOVIES = "stored_movies"
STORED_USERS = "stored_users"
TIMINGS = "timing_runs"
LINKS = "movie_links"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))
