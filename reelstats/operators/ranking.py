"""Per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_last(c: str) -> Column:
    """Descending, nulls last: the best value first, a missing one at the end."""
    return F.col(c).desc_nulls_last()


def asc_first(c: str) -> Column:
    """Ascending, nulls first: the tie-break order for remaining columns."""
    return F.col(c).asc_nulls_first()


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first `k` rows of each group of `keys` under `order`.

    `row_number() <= k` lets Spark insert a `WindowGroupLimit` on both sides
    of the shuffle, so each map task forwards at most `k` rows per group and
    a group with millions of candidates never reaches one task whole.  Give
    `order` enough columns to make it total, or ties are cut arbitrarily.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
