"""Repeatable sampling, shuffling and splitting driven by a seed and the rows' own values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.ratings import seeded_hash
from cinelytics.operators.numbering import ordered_index

# Samples up to this size are finished with a top-k whose merge runs in one task.
TOP_K_SAMPLE_LIMIT = 100_000

_HASH_SPAN = 2**64


def _candidates(keyed: DataFrame, size: int, rows: int) -> DataFrame:
    """Rows whose draw lies below a threshold that at least ``size`` rows pass.

    Draws are uniform over the 64-bit range, so a threshold at the quantile size/rows plus a
    margin keeps about ``size`` rows; the count is checked and the threshold widened if short.
    Only these rows reach the final ordering, whatever the number of partitions.
    """
    fraction = min(1.0, size / rows * (1.1 + 3 / math.sqrt(size)))
    while True:
        if fraction >= 1.0:
            return keyed
        limit = -(2**63) + int(fraction * _HASH_SPAN)
        cand = keyed.where(F.col("_draw") < F.lit(limit))
        if cand.count() >= size:
            return cand
        fraction *= 2


def sample_exact(df: DataFrame, size: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(size, rows)`` distinct rows, each equally likely, repeatable by seed.

    Each row draws a pseudo-random number from the seed and its unique ``key``; the rows with
    the smallest draws are chosen.  A threshold on the draw first cuts the rows to about
    ``size`` candidates; small samples then take a top-k of the candidates, large ones number
    the candidates by draw and keep those below ``size``, so no task holds more than the
    sample.
    """
    keyed = df.withColumn("_draw", seeded_hash(seed, F.col(key)))
    rows = keyed.count()
    if rows <= size:
        return keyed.drop("_draw")
    cand = _candidates(keyed, size, rows)
    if size <= TOP_K_SAMPLE_LIMIT:
        return cand.orderBy("_draw", key).limit(size).drop("_draw")
    numbered = ordered_index(cand, ["_draw", key], "_pos")
    return numbered.where(F.col("_pos") < size).drop("_draw", "_pos")


def seeded_shuffle(df: DataFrame, seed: int, tie_breakers: list[str], name: str = "position"):
    """All rows in a seeded random order, numbered from 0.

    The order is a hash of the seed and ``tie_breakers`` (then the tie-breakers themselves);
    rows equal in all of them are copies of one another, so their relative order is moot.
    """
    keyed = df.withColumn("_draw", seeded_hash(seed, *tie_breakers))
    numbered = ordered_index(keyed, ["_draw", *tie_breakers], name)
    return numbered.drop("_draw")


def split_by_pair(
    df: DataFrame, seed: int = 42, test_fraction: float = 0.2, keys=("user_id", "movie_id")
) -> DataFrame:
    """Label each row ``train`` or ``test``; all rows of one key pair share a label.

    The label depends only on the seed and the pair, so it does not change with partitioning,
    row order or repeats.
    """
    buckets = 1_000_000
    bucket = F.pmod(seeded_hash(seed, *keys), F.lit(buckets))
    is_test = bucket < F.lit(int(round(test_fraction * buckets)))
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))
