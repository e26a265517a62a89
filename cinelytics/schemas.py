"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# One rating event per row, denormalised, as the ratings table stores it.
RATINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RATINGS_COLUMNS = [f.name for f in RATINGS.fields]

# Cleansed rating rows: stripped genre, whole-number rating.
CLEAN_RATINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_RATINGS.fields]

# Raw lines of landed rating files.
FEED_LINES = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Header line of a rating file.
FEED_HEADER = "userID,movieID,title,genre,rating"

# Typed rows parsed from rating files.
FEED_ROWS = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

RATING_DISTRIBUTION = T.StructType([T.StructField(str(k), T.LongType()) for k in range(1, 6)])

# The movies collection.
MOVIE_DOCUMENTS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("total_ratings", T.LongType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("rating_distribution", RATING_DISTRIBUTION),
    ]
)

HISTORY_ENTRY = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

# The users collection.
USER_DOCUMENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("total_ratings", T.LongType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("rating_history", T.ArrayType(HISTORY_ENTRY)),
    ]
)

LIST_ENTRY = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

# One nested rating list per user.
USER_RATING_LISTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ratings", T.ArrayType(LIST_ENTRY)),
    ]
)

# The same documents under the field names of the exported JSON files.
EXPORT_ENTRY = T.StructType(
    [
        T.StructField("movieID", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)
EXPORT_DOCUMENTS = T.StructType(
    [
        T.StructField("userID", T.LongType()),
        T.StructField("ratings", T.ArrayType(EXPORT_ENTRY)),
    ]
)

# Timed benchmark runs.
TIMING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("query_name", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("result_count", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)
