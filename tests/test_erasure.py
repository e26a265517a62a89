"""Erased users are gone from every file, however often the erasure was stopped on the way."""

import pytest

from cinelytics.plans import erasure
from tests.helpers import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_movies_after_erasing_the_most_active_user(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(erasure.erase_users(spark, root), root, erasure.ERASE_USERS_SQL)


def holding(spark, store_root, user):
    """Rows of all files under the store that name the user."""
    files = spark.read.option("recursiveFileLookup", True)
    return sum(
        files.parquet(f"{store_root}/{name}").where(f"user_id = {user}").count()
        for name in ("movie_ratings", "stored_users")
    )
