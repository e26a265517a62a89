"""Column expressions shared by the operators."""

from cinelytics.functions.text import primary_genre, strip_unicode
from cinelytics.functions.ratings import (
    is_clean_rating,
    is_trainable_rating,
    rating_category,
    seeded_hash,
)

__all__ = [
    "primary_genre",
    "strip_unicode",
    "is_clean_rating",
    "is_trainable_rating",
    "rating_category",
    "seeded_hash",
]
