"""Confidence, audience gaps, preferences and coordinated raters against plain versions on made-up ratings."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from reelstats.plans.certainty import audience_gap_tests, ranking_confidence
from reelstats.plans.preference import preference_ranking
from tests.tables import make_tables, user


@pytest.fixture(scope="module")
def votes():
    """(user, movie, rating) rows in which user u is a woman if even, and movie 0 is rated by gender."""
    drawn = random.Random(3)
    rows = [(u, m, drawn.choice([1, 2, 3, 4, 5, None])) for u in range(60) for m in range(12) if drawn.random() < 0.6]
    return rows + [(u, 0, 5 if u % 2 else 1) for u in range(60)]


@pytest.fixture(scope="module")
def tables(spark, votes):
    people = [user(u, gender="FM"[u % 2], age=(18, 25)[u % 3 > 0], occupation_id=(1, 4)[u % 4 > 1]) for u in range(60)]
    return make_tables(spark, votes, people, [(m, f"Film {m % 5} (1999)", None) for m in range(12)])


def test_gaps_equal_a_sorted_search(tables, votes):
    of = {"gender": lambda u: 1 + u % 2, "age": lambda u: 1 + (u % 3 > 0), "study": lambda u: 1 + (u % 4 < 2)}
    expected = {}
    for contrast, side in of.items():
        tests = []
        for movie in range(12):
            groups = [[r for u, m, r in votes if m == movie and r is not None and side(u) == s] for s in (1, 2)]
            if min(map(len, groups)) >= 5:
                v = statistics.variance(groups[0] + groups[1])
                gap = statistics.mean(groups[0]) - statistics.mean(groups[1])
                z = gap / math.sqrt(v / len(groups[0]) + v / len(groups[1])) if v else 0
                tests.append((math.erfc(abs(z) / 2**0.5), movie))
        tests.sort()
        last = max((k for k, (p, _) in enumerate(tests, 1) if p <= 0.05 * k / len(tests)), default=0)
        expected |= {(contrast, movie): place < last for place, (_, movie) in enumerate(tests)}
    assert {(r.contrast, r.movie_id): r.significant for r in audience_gap_tests(tables).collect()} == expected
    assert expected["gender", 0]


def test_confidence_equals_plain_redrawing(tables, votes):
    titles = {m: f"Film {m % 5} (1999)" for m in range(12)}

    def ranking(rows):
        by_movie = defaultdict(list)
        for m, r in rows:
            by_movie[m].append(r)
        mean = lambda rs: statistics.fmean([r for r in rs if r is not None] or [-99])
        return sorted((m for m, rs in by_movie.items() if len(rs) >= 5), key=lambda m: (-mean(by_movie[m]), titles[m], m))[:10]

    occupation = lambda u: "college/grad student" if u % 4 > 1 else "academic/educator"
    drawn, times = random.Random(1), defaultdict(int)
    for _ in range(1500):
        again = drawn.choices(votes, k=len(votes))
        for name in ("college/grad student", "academic/educator"):
            for rank, movie in enumerate(ranking([(m, r) for u, m, r in again if occupation(u) == name]), 1):
                times[name, movie] += 1
                times[name, movie, rank] += 1
    found = ranking_confidence(tables).collect()
    for name in ("college/grad student", "academic/educator"):
        own = sorted((r for r in found if r.occupation == name), key=lambda r: r["rank"])
        assert [r.movie_id for r in own] == ranking([(m, r) for u, m, r in votes if occupation(u) == name])
        for row in own:
            assert abs(row.in_top_ten - times[name, row.movie_id] / 1500) < 0.08
            assert abs(row.same_rank - times[name, row.movie_id, row["rank"]] / 1500) < 0.08


def test_preferences_solve_the_sum_over_all_pairs(tables, votes):
    current = {}
    for u, m, r in votes:  # later rows have later times
        if r is not None:
            current[u, m] = r
    left, right = 5 * np.eye(12), np.zeros(12)
    for u in range(60):
        own = [(m, r) for (v, m), r in current.items() if v == u]
        for (a, x), (b, y) in combinations(own, 2):
            weight, outcome = 1 / len(own), (x > y) - (x < y)
            left[[a, b], [a, b]] += weight
            left[[a, b], [b, a]] -= weight
            right[a] += weight * outcome
            right[b] -= weight * outcome
    expected = (1 + np.linalg.solve(left, right)) / 2
    found = preference_ranking(tables).collect()
    assert len(found) == 12 and all(abs(r.preference - expected[r.movie_id]) < 1e-5 for r in found)
    assert [r.preference for r in found] == sorted((r.preference for r in found), reverse=True)
