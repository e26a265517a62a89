"""Compact ids that stay as they are while new users and movies arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators.cleansing import trainable_ratings
from cinelytics.operators.numbering import ordered_index
from cinelytics.functions.time import utc_day
from cinelytics.plans.ratings import ratings_table
from cinelytics.session import scratch_path
from cinelytics.sources.store import CollectionStore


def extend_index(store: CollectionStore, name: str, ids: DataFrame) -> DataFrame:
    """Number the ids (``id``, ``since``) that the stored index lacks, on from its last number.

    New ids are numbered by the day on which they first occur, then by id, so taking several days at
    once gives the numbers that one day after the other would.  One commit adds them; stored entries
    never change.
    """
    new = ids.dropna(subset=["id"]).groupBy("id").agg(F.min("since").alias("since"))
    start = 0
    if name in store.collections():
        known = store.read(name)
        start = known.count()
        new = new.join(known, "id", "left_anti")
        if new.isEmpty():
            return known
    numbered = ordered_index(new, ["since", "id"], "_at")
    store.append(name, numbered.select("id", (F.col("_at") + start).cast("int").alias("idx"), "since"))
    return store.read(name)


def extend_id_index(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """(kind, id, idx, since) for all users and movies of trainable rows, numbered as they arrive.

    Run it again with the same ``store_root`` to add new ids; a model trained with the earlier
    numbers still fits.
    """
    store = CollectionStore(spark, store_root or scratch_path(spark, "id-index"))
    rows = trainable_ratings(ratings_table(spark, root)).withColumn("since", utc_day("loaded_at"))
    index = lambda kind: extend_index(store, f"{kind}_ids", rows.select(F.col(f"{kind}_id").alias("id"), "since")).select(
        F.lit(kind).alias("kind"), "id", "idx", "since"
    )
    return index("user").unionByName(index("movie"))


_NUMBERED = """
SELECT '{kind}' AS kind, id, CAST(row_number() OVER (ORDER BY since, id) - 1 AS INTEGER) AS idx, since
FROM (SELECT {kind}_id AS id, min(CAST(timezone('UTC', loaded_at) AS DATE)) AS since FROM movie_ratings
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND NOT isnan(rating) GROUP BY id)"""
EXTEND_ID_INDEX_SQL = f"{_NUMBERED.format(kind='user')} UNION ALL {_NUMBERED.format(kind='movie')}"
