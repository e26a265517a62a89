"""Capping a ratings table to the first users and movies to appear."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.numbering import ordered_index
from cinelytics.session import materialize

# Caps up to this many keys are shipped to every task; the key list is bounded by the cap.
BROADCAST_KEY_LIMIT = 1_000_000
# Caps up to this many keys are picked with a top-n whose final merge runs in one task (at
# most the cap per partition); larger caps number the keys with range partitions instead.
TOP_N_LIMIT = 10_000


def _order_value(order: Sequence[str]):
    return F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])


def first_keys(df: DataFrame, key: str, n: int, order: Sequence[str] = ("seq",)) -> DataFrame:
    """The first ``n`` distinct values of ``key`` by first appearance in ``order``.

    Null counts as one value.  The first appearance of each key is a grouped minimum (map-side
    combined, so a hot key costs one row per task), then a top-n over those minima.
    """
    firsts = df.groupBy(key).agg(F.min(_order_value(order)).alias("_first"))
    if n <= TOP_N_LIMIT:
        return firsts.orderBy("_first").limit(n).select(key)
    numbered = ordered_index(firsts, ["_first"], "_pos")
    return numbered.where(F.col("_pos") < n).select(key)


def keep_first_keys(
    df: DataFrame, key: str, n: int | None, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Every row whose ``key`` is among the first ``n`` to appear; null matches null.

    ``n`` of None or 0 means no cap; a negative cap is an error.  The result depends only on
    the ``order`` columns, never on how the table is split or stored.
    """
    if n is None or n == 0:
        return df
    if n < 0:
        raise ValueError(f"cap must not be negative, got {n}")
    # the key set (at most n rows) is stored once, so later steps that reuse the capped rows
    # do not recompute the grouped minimum over the whole table
    keys = materialize(first_keys(df, key, n, order).withColumnRenamed(key, "_key"), "first-keys")
    if n <= BROADCAST_KEY_LIMIT:
        keys = F.broadcast(keys)
    kept = df.join(keys, df[key].eqNullSafe(keys["_key"]), "left_semi")
    return kept


def limit_users(
    df: DataFrame, max_users: int | None = 100, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """All rows of the first ``max_users`` users to appear."""
    return keep_first_keys(df, "user_id", max_users, order)


def limit_movies(
    df: DataFrame, max_movies: int | None = 500, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """All rows of the first ``max_movies`` movies to appear."""
    return keep_first_keys(df, "movie_id", max_movies, order)


def reduce_ratings(
    df: DataFrame,
    max_users: int | None = 100,
    max_movies: int | None = 500,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Cap users first, then movies among the surviving rows (which can drop users again)."""
    return limit_movies(limit_users(df, max_users, order), max_movies, order)
