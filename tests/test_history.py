"""Change points, survival, raked shares and null genres on small tables with results worked out by hand or by plain loops."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from reelstats.plans import audience, history, relations, weighting
from reelstats.plans.similar_titles import _candidates, similar_titles
from reelstats.tables import REGISTRATIONS_SCHEMA, RatingTables
from tests.tables import BASE_TIME, make_tables, user

DAY = 86_400


def cuts(rows: list[tuple[int, int]]) -> list[tuple[int, float, float]]:
    """Change points of (day, rating) rows, trying every cut of every period anew."""
    def parts(period):
        mean = lambda values: sum(values) / len(values)
        best = None
        for day in sorted({d for d, _ in period}):
            before, after = [r for d, r in period if d < day], [r for d, r in period if d >= day]
            if len(before) >= 5 and len(after) >= 5:
                gain = len(before) * len(after) / len(period) * (mean(before) - mean(after)) ** 2
                if best is None or gain > best[0] * (1 + 1e-9) + 1e-12:
                    best = (gain, day)
        spread = mean([r * r for _, r in period]) - mean([r for _, r in period]) ** 2
        if best is None or best[0] <= 1e-9 or best[0] < 12 * spread * (1 - 1e-9):
            return [period]
        return parts([x for x in period if x[0] < best[1]]) + parts([x for x in period if x[0] >= best[1]])

    found = parts(rows)
    mean = lambda period: sum(r for _, r in period) / len(period)
    return [(min(d for d, _ in b), mean(a), mean(b)) for a, b in zip(found, found[1:])]


def test_change_points_equal_a_search_through_all_cuts(spark):
    rng = random.Random(8)
    series = {}
    for movie in range(40):
        level, series[movie] = 3, []
        for day in range(60):
            if rng.random() < 0.06:
                level = rng.randint(1, 5)
            series[movie] += [(day - 5, min(5, max(1, level + rng.choice([0, 0, 0, 1, -1])))) for _ in range(rng.randrange(5))]
    rows = [(1, movie, rating, day * DAY + rng.randrange(DAY), BASE_TIME) for movie, own in series.items() for day, rating in own]
    rows += [(1, None, 5, 1, BASE_TIME), (1, 1, None, 1, BASE_TIME), (1, 1, 5, None, BASE_TIME)]
    found = history.reception_change_points(make_tables(spark, rows)).collect()
    expected = {(m, datetime.date(1970, 1, 1) + datetime.timedelta(d), round(a, 9), round(b, 9)) for m, own in series.items() for d, a, b in cuts(own)}
    assert {(r.movie_id, r.changed_on, round(r.mean_before, 9), round(r.mean_after, 9)) for r in found} == expected
    assert len(expected) > 40 and history.reception_change_points(make_tables(spark)).count() == 0


def test_prior_means_leave_out_the_same_second_and_unknown_keys(spark):
    rows = [(1, 7, 5, DAY - 1, BASE_TIME), (2, 7, 3, DAY, BASE_TIME), (3, 7, 1, DAY, BASE_TIME), (4, 7, None, DAY + 1, BASE_TIME)]
    rows += [(5, None, 4, DAY, BASE_TIME), (6, None, 4, DAY + 1, BASE_TIME), (7, 7, 4, None, BASE_TIME)]
    found = {r.user_id: (r.prior_votes, r.prior_mean) for r in history.rating_with_prior_mean(make_tables(spark, rows)).collect()}
    assert found == {1: (0, None), 2: (1, 5.0), 3: (1, 5.0), 4: (3, 3.0), 5: (0, None), 6: (0, None), 7: (0, None)}


def test_survival_keeps_users_who_may_return_out_of_the_losses(spark):
    month = 30 * DAY
    signups = [(1, 0), (1, 0), (2, 0), (3, 0), (4, None), (5, 8 * month)]
    ratings = [(1, 1, 5, 2 * month, BASE_TIME), (3, 1, 5, 9 * month, BASE_TIME), (5, 1, 5, 7 * month, BASE_TIME), (9, 1, 5, 10 * month, BASE_TIME)]
    # User 2 stops at once, user 1 after two months; users 3 and 5 may return.
    found = audience.rater_survival(spark.createDataFrame(signups, REGISTRATIONS_SCHEMA), make_tables(spark, ratings).ratings)
    rows = sorted(map(tuple, found.collect()))
    assert [row[:3] for row in rows] == [(0, 4, 1), (2, 2, 1), (9, 1, 0)]
    assert [row[3] for row in rows] == pytest.approx([3 / 4, 3 / 8, 3 / 8])


def test_a_repeated_registration_changes_no_cohort(spark):
    signups = spark.createDataFrame([(1, 0), (1, 0), (2, 0)], REGISTRATIONS_SCHEMA)
    (row,) = audience.signup_cohort_activity(signups, make_tables(spark, [(1, 1, 5, 5, BASE_TIME)]).ratings).collect()
    assert (row.users, row.active_users, row.retention) == (2, 1, 0.5)


def test_raked_shares_meet_the_voters_totals(spark, data_root):
    tables = RatingTables.load(spark, f"{data_root}/sf0.01")
    rows = weighting.raked_vote_shares(tables).collect()
    voters = relations.ratings_users(tables).select("user_id", "gender", "age", "occupation").distinct().collect()
    for key in ("gender", "age", "occupation"):
        sums, people = defaultdict(float), Counter(r[key] for r in voters)
        for r in rows:
            sums[r[key]] += r.raked_share
        assert sums == pytest.approx({value: n / len(voters) for value, n in people.items()}, abs=1e-9)
    # One factor for each group: in any two-by-two square of cells, the factors cancel out.
    factor = {(r.gender, r.age, r.occupation): math.log(r.raked_share / r.vote_share) for r in rows}
    squares = [(g, a, o) for g, a, o in factor if {("F", a, o), (g, 25, o), ("F", 25, o)} <= factor.keys()]
    assert len(squares) > 50
    assert all(abs(factor[g, a, o] + factor["F", 25, o] - factor["F", a, o] - factor[g, 25, o]) < 1e-6 for g, a, o in squares)
    assert weighting.raked_vote_shares(make_tables(spark)).count() == 0


def test_missing_genres_stay_missing(spark):
    ratings = [(u, movie, 4) for movie in (10, 20, 30) for u in range(1, 6)]
    movies = [(10, "A (1990)", None), (20, "B (1991)", ""), (30, "C (1992)", "Drama||Drama|")]
    t = make_tables(spark, ratings, [user(u) for u in range(1, 6)], movies)
    found = {r.movie_id: r.genres for r in relations.ratings_full(t).collect()}
    assert found == {10: None, 20: [], 30: ["Drama", "Drama"]}


def test_similar_titles_ignore_word_order_and_years(spark):
    movies = [(1, "Harbor Bridge, The (1987)", ""), (2, " the harbor  bridge (2001)", ""), (3, "Other", ""), (4, None, ""), (5, "(1999)", "")]
    (row,) = similar_titles(make_tables(spark, movies=[*movies, (6, "The Harbor Bridge", "")])).collect()
    assert (row.name_1, row.name_2, row.movies_1, row.movies_2) == ("harbor bridge, the", "the harbor bridge", 1, 2)
    with pytest.raises(ValueError):
        similar_titles(make_tables(spark), 0.5)


def test_few_titles_are_compared_besides_similar_ones(spark):
    words = ["harbor", "bridge", "silent", "river", "golden", "city", "winter", "road", "paper", "moon"]
    names = [" ".join(w) for w in itertools.permutations(words, 3) if w[0] < w[2]]
    pieces = {i: {f" {w} "[at : at + 2] for w in name.split() for at in range(len(w) + 1)} for i, name in enumerate(names)}
    similar = {(i, j) for i, j in itertools.combinations(pieces, 2) if len(pieces[i] & pieces[j]) >= 0.6 * len(pieces[i] | pieces[j])}
    rows = spark.createDataFrame([(i, sorted(p)) for i, p in pieces.items()], "id long, pieces array<string>")
    compared = [tuple(sorted(row)) for row in _candidates(rows, 0.6).collect()]
    assert similar <= set(compared)
    assert len(set(compared)) == len(compared) <= 1.5 * len(similar)
