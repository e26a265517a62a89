"""What users think of movies now, when they have rated some of them more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PAIR = ("user_id", "movie_id")


def current_ratings(clean: DataFrame) -> DataFrame:
    """Each user's latest row for each movie, the score before it, and how often they rated it.

    Latest goes by ``rated_at`` (null comes first of all), then ``seq``.  Only the two latest rows
    of a pair leave each task, and the rows are counted by partial sums, so a pair with very many
    rows burdens no single task.
    """
    latest_first = Window.partitionBy(*_PAIR).orderBy(F.desc_nulls_last("rated_at"), F.desc("seq"))
    latest = (
        clean.withColumn("_age", F.row_number().over(latest_first))
        .where(F.col("_age") <= 2)
        .withColumn("previous_rating", F.lead("rating").over(latest_first))
        .where(F.col("_age") == 1)
    )
    counts = clean.groupBy(*_PAIR).agg(F.count("*").alias("times_rated"))
    return latest.join(counts, list(_PAIR)).select(
        *_PAIR, "title", "genre", "rating", "rated_at", "previous_rating", "times_rated"
    )
