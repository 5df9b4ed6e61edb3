"""Released profiles are shared by enough users, and nothing leads back to the old ids."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from reelstats.plans.anonymous import release_anonymously
from reelstats.tables import read_table


def plain_release(users: list[tuple], votes: Counter, k: int) -> set[tuple]:
    """Groups by level, found user by user; `users` holds (id, gender, age, occupation, postal code)."""
    levels = [
        lambda g, a, o, z: (g, a, o, z),
        lambda g, a, o, z: (g, a, o, z if z is None else z[:3]),
        lambda g, a, o, z: (g, a, o, None),
        lambda g, a, o, z: (g, a, None, None),
        lambda g, a, o, z: (g, None, None, None),
        lambda g, a, o, z: (None,) * 4,
    ]
    groups = set()
    for level, show in enumerate(levels, 1):
        sizes, rated = Counter(), Counter()
        for user, *profile in users:
            sizes[show(*profile)] += 1
            rated[show(*profile)] += votes[user]
        groups |= {(level, *shown, n, rated[shown]) for shown, n in sizes.items() if n >= k}
        users = [user for user in users if sizes[show(*user[1:])] < k]
    return groups


@pytest.mark.parametrize("folder, k", [("sf0.01", 10), ("odd", 3)])
def test_release_equals_a_plain_count(spark, data_root, scratch, folder, k):
    path = os.path.join(data_root, folder)
    users, ratings = read_table(spark, path, "users"), read_table(spark, path, "ratings")
    groups = release_anonymously(users, ratings, f"{scratch}/release", k)
    votes = Counter(row.user_id for row in ratings.select("user_id").collect())
    assert {tuple(row) for row in groups.collect()} == plain_release([tuple(row) for row in users.collect()], votes, k)

    released = spark.read.parquet(f"{scratch}/release/users.parquet")
    assert released.select("release_id").distinct().count() == released.count()
    assert "user_id" not in released.columns + spark.read.parquet(f"{scratch}/release/ratings.parquet").columns


def test_too_few_users_are_withheld(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    users, ratings = read_table(spark, path, "users").limit(9), read_table(spark, path, "ratings")
    assert release_anonymously(users.checkpoint(), ratings, f"{scratch}/release").isEmpty()
