"""Counts and mergeable rating statistics.

A group's mean rating is kept as three additive parts: `n` (rows),
`n_rated` (non-null ratings) and `rating_sum`.  Parts computed at a fine
grain, such as per segment and movie, can be filtered on the movie and then
summed to a coarser grain (per genre, per title) exactly, so raw ratings are
aggregated once and never exploded or re-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], counted: str | None = None, name: str = "count") -> DataFrame:
    """Rows per key; with `counted`, only rows where that column is not null."""
    measure = F.count(counted) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(name))


def rating_stats(df: DataFrame, keys: Sequence[str], rating: str = "rating") -> DataFrame:
    """Per group of `keys`: rows, non-null ratings and their sum."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(rating).alias("n_rated"),
        F.sum(rating).alias("rating_sum"),
    )


def merge_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the parts of `rating_stats` rows up to the coarser grain `keys`."""
    return df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("n_rated").alias("n_rated"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def mean_rating(n_rated: str = "n_rated", rating_sum: str = "rating_sum") -> Column:
    """Mean of the non-null ratings; null when there are none."""
    return F.try_divide(F.col(rating_sum).cast("double"), F.col(n_rated))


def supported_mean(stats: DataFrame, min_count: int = 5, name: str = "avg_rating") -> DataFrame:
    """Groups with at least `min_count` rows, with their mean rating as `name`.

    The statistics columns are dropped; the group keys are kept.
    """
    return (
        stats.where(F.col("n") >= min_count)
        .withColumn(name, mean_rating())
        .drop("n", "n_rated", "rating_sum")
    )
