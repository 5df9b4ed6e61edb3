"""The building blocks against brute force on generated rows with a hot key.

One key holds a third of all rows, values repeat so orders tie, and nulls
appear in keys and measures.  Each operator's result must equal a plain
pandas computation over the same rows.
"""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.operators.contrast import cohort_contrast
from reelstats.operators.ranking import asc_first, desc_last, top_k_per_group
from reelstats.operators.stats import merge_stats, rating_stats, supported_mean
from reelstats.operators.support import keep_supported, supported_keys

SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("grp", T.LongType()),
        T.StructField("item", T.LongType()),
        T.StructField("cohort", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
    ]
)


def generated_rows(n: int = 3000, seed: int = 7) -> list[tuple]:
    """Rows where group 1 holds a third, some keys and ratings are null, ratings tie often."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            grp = 1
        elif rnd.random() < 0.01:
            grp = None
        else:
            grp = rnd.randint(2, 40)
        item = rnd.randint(1, 60) if rnd.random() > 0.01 else None
        rating = rnd.randint(1, 5) if rnd.random() > 0.03 else None
        rows.append((i, grp, item, rnd.choice([1, 18, 25, 35]), rating))
    return rows


@pytest.fixture(scope="module")
def rows():
    return generated_rows()


@pytest.fixture(scope="module")
def df(spark, rows):
    # Spread the rows over several partitions so the hot group is split across tasks.
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


@pytest.fixture(scope="module")
def pdf(rows):
    return pd.DataFrame(rows, columns=SCHEMA.fieldNames()).astype({"grp": "Int64", "item": "Int64", "rating": "Int64"})


def as_set(records) -> set[tuple]:
    def norm(v):
        if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, float):
            return round(v, 9)
        return int(v) if hasattr(v, "__int__") and not isinstance(v, bool) else v

    return {tuple(norm(v) for v in r) for r in records}


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_k_per_group_equals_sorting_each_group(df, pdf, k):
    # Order: rating descending with nulls last, then row_id, which makes it total.
    got = top_k_per_group(df, ["grp"], [desc_last("rating"), asc_first("row_id")], k)
    expected = []
    for _, g in pdf.groupby("grp", dropna=False):
        g = g.assign(_null=g["rating"].isna(), _r=g["rating"].fillna(0))
        g = g.sort_values(["_null", "_r", "row_id"], ascending=[True, False, True]).head(k)
        expected += list(g[SCHEMA.fieldNames()].itertuples(index=False, name=None))
    assert as_set(got.select(*SCHEMA.fieldNames()).collect()) == as_set(expected)
    assert got.count() == len(expected)


@pytest.mark.parametrize("min_count", [1, 5, 80])
def test_keep_supported_equals_counting_each_key(df, pdf, min_count):
    got = keep_supported(df, supported_keys(df, "item", "grp", min_count), "item")
    counts = pdf.groupby("item", dropna=False)["grp"].count()
    kept = {None if pd.isna(key) else int(key) for key, c in counts.items() if c >= min_count}
    expected = pdf[pdf["item"].map(lambda v: (None if pd.isna(v) else int(v)) in kept)]
    assert as_set(got.select(*SCHEMA.fieldNames()).collect()) == as_set(expected.itertuples(index=False, name=None))
    assert got.count() == len(expected)


def test_stats_merged_from_a_finer_grain_equal_stats_at_the_coarse_grain(df):
    fine = rating_stats(df, ["grp", "item", "cohort"])
    merged = merge_stats(fine, ["grp"])
    direct = rating_stats(df, ["grp"])
    assert as_set(merged.collect()) == as_set(direct.select(*merged.columns).collect())


def test_supported_mean_equals_group_mean_of_non_null_ratings(df, pdf):
    got = supported_mean(rating_stats(df, ["grp"]), min_count=50)
    expected = []
    for key, g in pdf.groupby("grp", dropna=False):
        if len(g) >= 50:
            rated = g["rating"].dropna()
            expected.append((None if pd.isna(key) else int(key), rated.sum() / len(rated) if len(rated) else None))
    assert len(expected) > 1
    assert as_set(got.collect()) == as_set(expected)


def test_cohort_contrast_equals_two_group_means(df, pdf):
    stats = rating_stats(df, ["item", "cohort"])
    young, old = F.col("cohort") <= 18, F.col("cohort") > 18
    got = cohort_contrast(stats, ["item"], old, young, "old_mean", "young_mean", min_count=5)
    expected = []
    for key, g in pdf.groupby("item", dropna=False):
        y, o = g[g["cohort"] <= 18], g[g["cohort"] > 18]
        if len(y) < 5 or len(o) < 5:
            continue
        ym, om = y["rating"].dropna().mean(), o["rating"].dropna().mean()
        if ym < om:
            expected.append((None if pd.isna(key) else int(key), om, ym))
    assert expected
    assert as_set(got.select("item", "old_mean", "young_mean").collect()) == as_set(expected)
