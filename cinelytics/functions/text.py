"""Text clean-up expressions, evaluated inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: \s under (?U) is the Unicode White_Space set
# (tabs, no-break spaces, ideographic space, line separators ...); U+001C..U+001F are the
# information separators that Python's str.strip also removes.
STRIP_PATTERN = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"

# The catalog's marker for a missing value.
MISSING_MARKER = "\\N"


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; white space only becomes ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, STRIP_PATTERN, "")


def genre_names(genres: Column | str) -> Column:
    """The different names in a comma-separated list, stripped; ``Unknown`` when there is none."""
    g = F.col(genres) if isinstance(genres, str) else genres
    names = F.transform(F.split(F.when(g != F.lit(MISSING_MARKER), g), ","), strip_unicode)
    found = F.array_distinct(F.filter(names, lambda name: name != ""))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("Unknown")))


def primary_genre(genres: Column | str) -> Column:
    """The first comma-separated genre, stripped; ``Unknown`` when the list is missing.

    A first entry that strips to nothing (``' ,Drama'``) stays the empty string.
    """
    g = F.col(genres) if isinstance(genres, str) else genres
    present = F.when(g != F.lit(MISSING_MARKER), g)
    return F.coalesce(strip_unicode(F.substring_index(present, ",", 1)), F.lit("Unknown"))
