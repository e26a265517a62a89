"""SQL building blocks shared by the reference queries (DuckDB dialect)."""

# Leading or trailing Unicode white space, spelled out for RE2 (whose \s is ASCII only).
WHITESPACE = (
    r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


# Cleansed ratings: complete rows with a 0..5 rating, stripped genre, truncated rating.
CLEAN_CTE = f"""
clean AS (
  SELECT seq, user_id, movie_id, title,
         {strip_sql('genre')} AS genre,
         CAST(trunc(rating) AS INTEGER) AS rating
  FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND title IS NOT NULL
    AND genre IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND rating >= 0 AND rating <= 5
)"""

# Rows a recommender can learn from.
TRAINABLE_CTE = """
trainable AS (
  SELECT * FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND rating >= 1 AND rating <= 5
)"""
