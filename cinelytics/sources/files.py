"""File sinks and their round trips: CSV, JSON lines and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written for a null field; chosen so no real text equals it.  Cleansed rows have no nulls,
# so in practice it never appears, and it keeps '' and null apart on read.
CSV_NULL = "\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Comma-separated text with a header and LF line ends; fields with commas or quotes are
    quoted with inner quotes doubled; nothing is trimmed; '' stays distinct from null."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``write_csv`` wrote, with a fixed schema."""
    opts = dict(_CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["multiLine"] = "true"
    opts["mode"] = "FAILFAST"
    return spark.read.options(**opts).schema(schema).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line; null fields are written as null rather than left out."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_by: list[str], sort_by: list[str], mode: str = "overwrite"
) -> None:
    """One folder per value of ``partition_by``; rows sorted by ``sort_by`` within each file.

    Rows are dealt out by ranges of the partition and sort columns together, so each task writes
    few folders, a large folder is written by many tasks, and every file is sorted, which lets
    Parquet statistics skip row groups on lookups by the leading sort column.
    """
    (
        df.repartitionByRange(*partition_by, *sort_by)
        .sortWithinPartitions(*partition_by, *sort_by)
        .write.mode(mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


# A ratings file as landed: header userID,movieID,title,genre,rating.  The rating is read as
# a double so that 3.5 or 4.0 are kept rather than turned into null; cleansing truncates it.
RATINGS_FILE_SCHEMA = T.StructType(
    [
        T.StructField("userID", T.LongType()),
        T.StructField("movieID", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings files with the fixed five-column schema, renamed to snake_case.

    Doubled quotes inside quoted fields are one quote (the way such files are written); a
    field that does not fit its type becomes null, and empty lines are skipped.
    """
    df = (
        spark.read.schema(RATINGS_FILE_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select(
        F.col("userID").alias("user_id"),
        F.col("movieID").alias("movie_id"),
        "title",
        "genre",
        "rating",
    )


def write_ratings_csv(df: DataFrame, path: str) -> None:
    """Write (user_id, movie_id, title, genre, rating) rows as a ratings file with a header."""
    out = df.select(
        F.col("user_id").alias("userID"),
        F.col("movie_id").alias("movieID"),
        "title",
        "genre",
        "rating",
    )
    write_csv(out, path)


def read_title_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The raw title catalog: tab-separated text with a header, ``\\N`` for missing values
    and no quoting (a title may start with an unbalanced quote).  Every field is text."""
    return (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("nullValue", "\\N")
        .csv(path)
    )


def write_title_catalog(df: DataFrame, path: str) -> None:
    """Write a catalog in the raw tab-separated form ``read_title_catalog`` reads."""
    (
        df.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "\\N")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
