"""Job outputs carry exactly the declared column names and types."""

import pytest

from cinelytics import schemas
from cinelytics.operators import documents
from cinelytics.plans import collections as C
from cinelytics.plans import feed as P
from cinelytics.plans import ratings as R
from tests.helpers import spark_rows


def shape(struct):
    return [(f.name, f.dataType.simpleString()) for f in struct.fields]


@pytest.mark.parametrize(
    "job,schema",
    [
        (R.movie_documents, schemas.MOVIE_DOCUMENTS),
        (R.user_documents, schemas.USER_DOCUMENTS),
        (R.user_rating_lists, schemas.USER_RATING_LISTS),
        (R.cleanse_ratings, schemas.CLEAN_RATINGS),
        (R.dedupe_redeliveries, schemas.RATINGS),
        (C.high_rated_users, schemas.USER_DOCUMENTS),
        (C.movies_by_genre, schemas.MOVIE_DOCUMENTS),
        (C.upsert_movie_documents, schemas.MOVIE_DOCUMENTS),
        (C.upsert_user_documents, schemas.USER_DOCUMENTS),
        (P.ingest_rating_feed, schemas.FEED_ROWS),
    ],
)
def test_output_schema(spark, sf0001, job, schema):
    assert shape(job(spark, sf0001).schema) == shape(schema)


def test_stored_tables_have_the_declared_schemas(spark, sf0001):
    for name, schema in [
        ("movie_ratings", schemas.RATINGS),
        ("rating_feed", schemas.FEED_LINES),
        ("stored_movies", schemas.MOVIE_DOCUMENTS),
        ("stored_users", schemas.USER_DOCUMENTS),
        ("timing_runs", schemas.TIMING_RUNS),
    ]:
        assert shape(spark.read.parquet(f"{sf0001}/{name}.parquet").schema) == shape(schema)


def test_list_summary_equals_flat_summary(spark, sf001):
    clean = R.cleansed(spark, sf001)
    from_lists = documents.summarise_rating_lists(documents.user_rating_lists(clean))
    assert spark_rows(from_lists) == spark_rows(documents.rating_list_summary(clean))
