"""Pairs of movies that the same users like, for lists of what else to watch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.plans.prediction import numbered
from reelstats.tables import RatingTables, reads_tables

LIKED_STARS = (4, 5)
#: A pair needs this many users who like both movies, and this share of all users who like any.
MIN_USERS, MIN_SHARE = 5, 0.001
#: Pairs that a task counts at a time.
_PAIRS = 1 << 22


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the lists (of increasing numbers) hold each pair; a pair may come again in a later batch."""
    for batch in batches:
        lengths = batch["places"].value_lengths().to_numpy()
        places = batch["places"].flatten().to_numpy().astype(np.int64)
        at = np.arange(len(places))
        later = np.repeat(np.cumsum(lengths), lengths) - at - 1  # places after this one in the same list
        before = np.concatenate([[0], np.cumsum(later)])
        start = 0
        while start < len(places):
            stop = max(start + 1, int(np.searchsorted(before, before[start] + _PAIRS, side="right")) - 1)
            partners = np.arange(before[start], before[stop]) + np.repeat(at[start:stop] + 1 - before[start:stop], later[start:stop])
            pairs, users = np.unique(np.repeat(places[start:stop], later[start:stop]) << 32 | places[partners], return_counts=True)
            yield pa.RecordBatch.from_pydict({"a": (pairs >> 32).astype(np.int32), "b": pairs.astype(np.int32), "users": users})
            start = stop


@reads_tables
def movies_liked_together(t: RatingTables, min_users: int = MIN_USERS, min_share: float = MIN_SHARE) -> DataFrame:
    """Movie pairs that at least `min_users` users and `min_share` of all users like both, with their lift.

    A user likes a movie rated 4 or 5 in any of the user's rows.  `lift` is how
    much more often both are liked than if tastes were independent.

    A pair can't be more popular than its movies, so only movies that reach
    the limits themselves are paired; their number grows with the likes a
    user gives, not with the users.  Tasks count pairs over many users at a
    time and hand on the counts, not each user's pairs.
    """
    liked = t.ratings.where(F.col("rating").isin(*LIKED_STARS)).select("user_id", "movie_id")
    likes = liked.dropna().distinct().checkpoint()
    everyone = likes.agg(F.count_distinct("user_id")).scalar()

    def common(users: str):
        return (F.col(users) >= min_users) & (F.col(users) / everyone >= min_share)

    popular = numbered(likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("users")).where(common("users")), "place")
    lists = likes.join(popular.select("movie_id", "place"), "movie_id").groupBy("user_id").agg(F.array_sort(F.collect_list("place")).alias("places"))
    pairs = (
        lists.where(F.size("places") > 1).select("places").mapInArrow(_count_pairs, "a int, b int, users long")
        .groupBy("a", "b").agg(F.sum("users").alias("users_both")).where(common("users_both"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(popular.select(F.col("place").alias(side), F.struct("movie_id", "users").alias(f"movie_{side}")), side)
    # Structs compare by movie first.
    first, second = F.least("movie_a", "movie_b"), F.greatest("movie_a", "movie_b")
    lift = F.col("users_both") * everyone / (first["users"] * second["users"])
    return pairs.select(
        first["movie_id"].alias("movie_id_1"), second["movie_id"].alias("movie_id_2"), "users_both",
        first["users"].alias("users_1"), second["users"].alias("users_2"), lift.alias("lift"),
    )


MOVIES_LIKED_TOGETHER_SQL = """
WITH likes AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IN (4, 5) AND user_id IS NOT NULL AND movie_id IS NOT NULL),
n AS (SELECT count(DISTINCT user_id) AS n FROM likes),
m AS (SELECT movie_id, count(*) AS users FROM likes GROUP BY movie_id),
p AS (SELECT a.movie_id AS movie_id_1, b.movie_id AS movie_id_2, count(*) AS users_both
      FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL)
SELECT movie_id_1, movie_id_2, users_both, x.users AS users_1, y.users AS users_2,
       users_both * n::DOUBLE / (x.users * y.users) AS lift
FROM p JOIN m x ON x.movie_id = movie_id_1 JOIN m y ON y.movie_id = movie_id_2 CROSS JOIN n
WHERE users_both >= 5 AND users_both * 1000 >= n
"""
