"""Cohort contrasts: items one group rates above another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.stats import mean_rating


def cohort_contrast(
    stats: DataFrame,
    item_keys: Sequence[str],
    high: Column,
    low: Column,
    high_name: str,
    low_name: str,
    min_count: int = 5,
) -> DataFrame:
    """Items whose `low` cohort mean is strictly below the `high` cohort mean.

    `stats` holds `rating_stats` parts at a grain finer than `item_keys`
    (for example per item and age); `high` and `low` are conditions on the
    other columns that pick each cohort.  Both cohorts need `min_count` rows.
    One conditional aggregation replaces two filtered aggregates and a join.
    """

    def part(cond: Column, col: str) -> Column:
        return F.sum(F.when(cond, F.col(col)))

    agg = stats.groupBy(*item_keys).agg(
        part(high, "n").alias("_hn"),
        part(high, "n_rated").alias("_hr"),
        part(high, "rating_sum").alias("_hs"),
        part(low, "n").alias("_ln"),
        part(low, "n_rated").alias("_lr"),
        part(low, "rating_sum").alias("_ls"),
    )
    return (
        agg.where((F.col("_hn") >= min_count) & (F.col("_ln") >= min_count))
        .withColumn(high_name, mean_rating("_hr", "_hs"))
        .withColumn(low_name, mean_rating("_lr", "_ls"))
        .where(F.col(low_name) < F.col(high_name))
        .drop("_hn", "_hr", "_hs", "_ln", "_lr", "_ls")
    )
