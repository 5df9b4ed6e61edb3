"""Approximate statistics within their stated errors, and held-out model accuracy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstats.plans import approx
from reelstats.plans.relations import ratings_users
from reelstats.tables import RatingTables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return RatingTables.load(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_raters_within_error(tables):
    est = approx.approx_distinct_raters_per_movie(tables)
    exact = tables.ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.countDistinct("user_id").alias("exact")
    )
    joined = exact.join(est, "movie_id", "full")
    err = F.abs(F.col("raters_estimate") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1))
    rows = joined.select(err.alias("e")).collect()
    assert all(r.e is not None for r in rows)
    errors = sorted(r.e for r in rows)
    assert errors[-1] <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(tables):
    rated = ratings_users(tables).where(F.col("rating").isNotNull()).select("age", "rating").collect()
    by_age = {}
    for r in rated:
        by_age.setdefault(r.age, []).append(r.rating)
    for row in approx.approx_rating_quantiles_by_age(tables).collect():
        values = sorted(by_age[row.age])
        n = len(values)
        for q, got in ((0.5, row.median_rating), (0.9, row.p90_rating)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the estimate is a value of the group"
            target = q * n
            assert min(abs(rank - target) for rank in range(ranks[0] - 1, ranks[-1] + 1)) <= 0.01 * n + 1


def test_heavy_hitters_cover_the_threshold(tables):
    n = tables.ratings.count()
    exact = {r.movie_id: r["count"] for r in tables.ratings.groupBy("movie_id").count().collect()}
    got = {r.movie_id: r.votes_estimate for r in approx.approx_most_rated_movies(tables).collect()}
    for movie, count in exact.items():
        if movie is not None and count > 0.011 * n:
            assert movie in got
        if count < 0.009 * n:
            assert movie not in got
    for movie, estimate in got.items():
        assert abs(estimate - exact[movie]) <= 0.001 * n
