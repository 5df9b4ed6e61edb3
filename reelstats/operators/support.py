"""Minimum-support filters: keep the rows of keys that occur often enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUPPORT_KEY = "_supported_key"


def supported_keys(df: DataFrame, key: str, counted: str, min_count: int = 5) -> DataFrame:
    """Values of `key` with at least `min_count` rows whose `counted` is not null.

    A null key is a group of its own.  The result is an aggregate with one
    row per qualifying key, so it stays small next to the rows it filters,
    and partial aggregation absorbs hot keys before the shuffle.
    """
    return (
        df.groupBy(key)
        .agg(F.count(counted).alias("_support"))
        .where(F.col("_support") >= min_count)
        .select(F.col(key).alias(SUPPORT_KEY))
    )


def keep_supported(df: DataFrame, supported: DataFrame, key: str) -> DataFrame:
    """Rows of `df` whose `key` is among `supported` (from `supported_keys`).

    A null-safe inner join with unique keys: nulls match the null group and
    rows are never duplicated.  An inner join rather than a left semi join
    keeps the filter where it is written: Catalyst moves semi joins below
    aggregates, which would undo filtering pre-aggregated statistics and
    shuffle the raw rows on the (skewed) key instead.  Keys are looked up by
    hash, so the far more numerous rows needn't be sorted.
    """
    supported = supported.hint("shuffle_hash")
    joined = df.join(supported, df[key].eqNullSafe(supported[SUPPORT_KEY]), "inner")
    return joined.drop(SUPPORT_KEY)
