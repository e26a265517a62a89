"""Row-level clean-up of rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.ratings import is_clean_rating, is_trainable_rating
from cinelytics.functions.text import strip_unicode


def cleanse_ratings(df: DataFrame) -> DataFrame:
    """Keep complete rows with a rating in 0..5, strip the genre and truncate the rating.

    A row is kept when user_id, movie_id, title, genre and rating are all present and the
    rating lies between 0 and 5 inclusive (NaN fails).  The genre loses leading and trailing
    Unicode white space (white space only becomes ''), case is kept, and the rating becomes an
    integer by truncation (4.9 -> 4).  Other columns pass through; repeated rows stay.
    Cleansing its own output changes nothing.

    One filter and one projection: Catalyst pushes the null checks and the range check into
    the Parquet scan and fuses the rest into the same code-generated stage.
    """
    return df.where(is_clean_rating()).withColumns(
        {"genre": strip_unicode("genre"), "rating": F.col("rating").cast("int")}
    )


def trainable_ratings(df: DataFrame) -> DataFrame:
    """Rows a recommender can learn from: both ids present and a rating from 1 to 5.

    Title and genre are not looked at and values are unchanged (4.9 stays 4.9).
    """
    return df.where(is_trainable_rating())


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """One row per arrival sequence number.

    Rows sharing ``seq`` are re-deliveries identical in every column, so removing exact
    duplicates leaves one row per seq.  That is a hash aggregate on the whole row with a
    map-side combine; keying on ``seq`` alone would need ``first()`` of every string column,
    which Spark can only run as a sort-based aggregate.  Rows that differ in ``seq`` stay even
    when every other column is equal.
    """
    return df.distinct()
