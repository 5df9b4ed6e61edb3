"""Recommendations against a plain computation, per user."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from reelstats.plans.recommendations import KNOWN_BEFORE, recommend_movies_per_user
from reelstats.tables import RatingTables
from tests.tables import make_tables


def expected(t: RatingTables, k: int) -> set:
    rated, votes = defaultdict(set), Counter()
    for r in t.ratings.collect():
        if None not in (r.user_id, r.movie_id, r.rated_at) and r.rated_at < KNOWN_BEFORE:
            rated[r.user_id].add(r.movie_id)
            votes[r.movie_id] += 1
    catalogue = {m.movie_id for m in t.movies.collect()}
    chart = sorted(votes.keys() & catalogue, key=lambda m: (-votes[m], m))
    return {(u, i, m) for u, seen in rated.items() for i, m in enumerate([m for m in chart if m not in seen][:k], 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_most_rated_unrated_movies(spark, data_root, folder):
    t = RatingTables.load(spark, os.path.join(data_root, folder))
    assert set(map(tuple, recommend_movies_per_user(t).collect())) == expected(t, 10)


def test_few_movies_and_no_ratings(spark):
    movies = [(m, f"Film {m}", None) for m in range(4)]
    t = make_tables(spark, [(1, 0, 5), (1, 1, 5), (2, 1, 3), (3, 99, 3), (4, 0, 1), (4, 1, 1)], [], movies)
    assert set(map(tuple, recommend_movies_per_user(t).collect())) == {(2, 1, 0), (3, 1, 1), (3, 2, 0)}
    assert recommend_movies_per_user(make_tables(spark, [], [], movies)).count() == 0
