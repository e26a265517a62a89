"""Movies with similar audiences, against a comparison of all pairs."""

import random

import pytest
from cinelytics.plans import ratings
from tests.helpers import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_all_pairs(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(ratings.movies_liked_together(spark, root), root, ratings.MOVIES_LIKED_TOGETHER_SQL)
