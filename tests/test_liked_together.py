"""Movies liked together: against SQL, and a small table whose pairs are known."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pyarrow as pa
import pytest

from reelstats.plans import liked_together
from reelstats.plans.liked_together import MOVIES_LIKED_TOGETHER_SQL, movies_liked_together
from reelstats.tables import RatingTables
from tests.compare import assert_same_rows, duck
from tests.tables import make_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(movies_liked_together(RatingTables.load(spark, path)), duck(path), MOVIES_LIKED_TOGETHER_SQL)


@pytest.mark.parametrize("at_a_time", [1, 7, 1000])
def test_pairs_of_long_lists_are_counted_in_parts(monkeypatch, at_a_time):
    monkeypatch.setattr(liked_together, "_PAIRS", at_a_time)
    lists = [[0, 1, 2, 5], [], [3], list(range(9)), [1, 5]]
    batch = pa.RecordBatch.from_pydict({"places": pa.array([[7, 8], *lists], pa.list_(pa.int32()))}).slice(1)
    counted = Counter()
    for part in liked_together._count_pairs(iter([batch])):
        for row in part.to_pylist():
            counted[row["a"], row["b"]] += row["users"]
    assert counted == Counter(pair for places in lists for pair in itertools.combinations(places, 2))


def test_known_pairs(spark):
    big = 2**40  # ids may exceed 32 bits
    rows = [(u, m, 5) for u in range(5) for m in (big, 2, 3)] + [(0, 2, 4), (0, 2, 1), (None, 2, 5), (5, None, 5)]
    rows += [(u, 4, 3) for u in range(5)] + [(u, 2, 4) for u in range(5, 10)]
    found = movies_liked_together(make_tables(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [(2, 3, 5, 10, 5, 1.0), (2, big, 5, 10, 5, 1.0), (3, big, 5, 5, 5, 2.0)]
    assert movies_liked_together(make_tables(spark, rows), min_share=0.6).count() == 0
    assert movies_liked_together(make_tables(spark)).count() == 0
