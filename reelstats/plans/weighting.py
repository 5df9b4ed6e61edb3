"""Vote shares corrected for how much each audience votes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.plans.relations import SEGMENT_KEYS, ratings_supported, users_named
from reelstats.tables import RatingTables, reads_tables

#: Totals may be off by this share of all voters.
ACCURACY = 1e-12


def raked(shares: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], rounds: int = 100_000) -> np.ndarray:
    """`shares` times one factor per group in each of `groups`, so that every group's sum meets its target.

    `groups` holds one numbering of the shares for each way to group them.
    Each step scales one numbering's groups to their targets (iterative
    proportional fitting), until no step changes anything.
    """
    fitted = shares.astype(float)
    for _ in range(rounds):
        off = 0.0
        for group, target in zip(groups, targets):
            sums = np.bincount(group, fitted, len(target))
            off = max(off, float(np.abs(sums - target).max(initial=0)))
            fitted = fitted * (target / sums)[group]
        if off <= ACCURACY:
            return fitted
    raise RuntimeError("the shares don't settle")


@reads_tables
def raked_vote_shares(t: RatingTables) -> DataFrame:
    """Shares of supported votes by gender, age and occupation, and the same as if all voters voted equally much.

    In `raked_share`, every gender, age and occupation has the weight it has
    among the people who vote, while the mix inside stays as close to the votes
    as that allows.  What is fitted, on the driver, is one row per combination
    of profile codes; its number doesn't grow with users or votes.
    """
    per_user = ratings_supported(t).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("votes"))
    segments = per_user.join(users_named(t), "user_id").groupBy(*SEGMENT_KEYS).agg(
        F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("voters")
    )
    rows = segments.collect()
    votes, voters = (np.array([row[name] for row in rows], float) for name in ("votes", "voters"))
    shares = votes / votes.sum()
    groups, targets = [], []
    for key in SEGMENT_KEYS:
        numbers = {value: i for i, value in enumerate({row[key]: None for row in rows})}
        groups.append(np.array([numbers[row[key]] for row in rows], int))
        targets.append(np.bincount(groups[-1], voters / voters.sum(), len(numbers)))
    fitted = raked(shares, groups, targets)
    found = [(row["gender"], row["age"], row["occupation"], float(a), float(b)) for row, a, b in zip(rows, shares, fitted)]
    return t.spark.createDataFrame(found, "gender string, age int, occupation string, vote_share double, raked_share double")
