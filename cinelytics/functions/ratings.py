"""Rating predicates, labels and repeatable pseudo-random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five columns a usable rating row must have.
RATING_FIELDS = ("user_id", "movie_id", "title", "genre", "rating")


def is_clean_rating(rating: str = "rating", fields=RATING_FIELDS) -> Column:
    """All rating fields present and the score within 0..5 inclusive (NaN fails)."""
    cond = F.col(rating).between(0, 5)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def is_trainable_rating(rating: str = "rating") -> Column:
    """Both ids present and a score from 1 to 5 inclusive; title and genre are not looked at."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col(rating).between(1, 5)
    )


def rating_category(rating: Column | str = "rating") -> Column:
    """High at 4 or more, Medium at 3 or more, otherwise (null included) Low."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r >= 4, "High").when(r >= 3, "Medium").otherwise("Low")


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given values; the same inputs give the same value on
    every run, partitioning and row order."""
    return F.xxhash64(F.lit(int(seed)), *cols)
