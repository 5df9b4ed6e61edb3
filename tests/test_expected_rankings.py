"""Rankings, shares and reports over a small made-up audience, with expected rows worked out by hand.

Three groups of five users: women students of 18, men educators of 35, and
artists of unknown gender and age.  All of a group give a movie the same stars.
Movies 1 and 3 share title and year; the fourth has no year and no genres.
"""

from __future__ import annotations

import pytest

from reelstats.plans import contrasts, profiles, rankings, reports, shares
from tests.compare import normalised
from tests.tables import make_tables, user

STUDENT, EDUCATOR, ARTIST = "college/grad student", "academic/educator", "artist"
# movie: {group: stars}
STARS = {1: {0: 5, 1: 3}, 2: {0: 4, 1: 4, 2: 4}, 3: {1: 5}, 4: {2: 2}}

EXPECTED = {
    # 10 of 35 votes by students, 15 by educators, 10 by artists
    shares.vote_share_gender: [("F", 10 / 35), ("M", 15 / 35), (None, 10 / 35)],
    shares.vote_share_gender_age: [("F", 18, 10 / 35), ("M", 35, 15 / 35), (None, None, 10 / 35)],
    shares.vote_share_occupation_gender: [(STUDENT, "F", 10 / 35), (EDUCATOR, "M", 15 / 35), (ARTIST, None, 10 / 35)],
    rankings.top_genre_by_occupation: [(STUDENT, "Comedy", 5.0), (EDUCATOR, "Comedy", 4.0), (ARTIST, "Drama", 4.0)],
    rankings.top_movie_by_occupation_genre: [
        (STUDENT, "Comedy", "Alpha", 1990, 5.0),
        (STUDENT, "Drama", "Alpha", 1990, 5.0),
        (EDUCATOR, "Comedy", "Alpha", 1990, 5.0),
        (EDUCATOR, "Drama", "Beta", 1991, 4.0),
        (ARTIST, "Drama", "Beta", 1991, 4.0),
        (ARTIST, None, "Gamma", None, 2.0),
    ],
    # Students and educators tie on the two Alphas, all three on Beta: the first label wins.
    rankings.best_occupation_per_movie: [("Alpha", 1990, EDUCATOR, 5.0), ("Beta", 1991, EDUCATOR, 4.0), ("Gamma", None, ARTIST, 2.0)],
    rankings.best_gender_per_movie: [
        ("Alpha", 1990, "F", 5.0, 2.0),
        ("Alpha", 1990, "M", 5.0, 0.0),
        ("Beta", 1991, None, 4.0, 0.0),
        ("Gamma", None, None, 2.0, 0.0),
    ],
    rankings.best_age_per_movie: [("Alpha", 1990, 18, 5.0), ("Alpha", 1990, 35, 5.0), ("Beta", 1991, None, 4.0), ("Gamma", None, None, 2.0)],
    rankings.best_occupation_gender_per_movie: [
        ("Alpha", 1990, STUDENT, "F", 5.0),
        ("Alpha", 1990, EDUCATOR, "M", 5.0),
        ("Beta", 1991, EDUCATOR, "M", 4.0),
        ("Gamma", None, ARTIST, None, 2.0),
    ],
    rankings.best_gender_age_per_movie: [
        ("Alpha", 1990, "F", 18, 5.0),
        ("Alpha", 1990, "M", 35, 5.0),
        ("Beta", 1991, None, None, 4.0),
        ("Gamma", None, None, None, 2.0),
    ],
    rankings.top_movie_by_age: [(18, "Alpha", 1990, 5.0), (35, "Alpha", 1990, 5.0)],
    # Pooled, educators give the two Alphas 3 and 5 stars: 4 on average.
    rankings.top5_title_genres_by_occupation: [
        (STUDENT, "Alpha", "Comedy", 5.0),
        (STUDENT, "Alpha", "Drama", 5.0),
        (STUDENT, "Beta", "Drama", 4.0),
        (EDUCATOR, "Alpha", "Comedy", 4.0),
        (EDUCATOR, "Beta", "Drama", 4.0),
        (EDUCATOR, "Alpha", "Drama", 3.0),
        (ARTIST, "Beta", "Drama", 4.0),
        (ARTIST, "Gamma", None, 2.0),
    ],
    rankings.best_gender_per_title: [("Alpha", 1990, "F", 5.0, 1.0), ("Beta", 1991, None, 4.0, 0.0)],
    rankings.best_age_per_title: [("Alpha", 1990, 18, 5.0), ("Beta", 1991, None, 4.0), ("Gamma", None, None, 2.0)],
    rankings.best_occupation_gender_per_title: [
        ("Alpha", 1990, STUDENT, "F", 5.0),
        ("Beta", 1991, EDUCATOR, "M", 4.0),
        ("Gamma", None, ARTIST, None, 2.0),
    ],
    rankings.top_title_by_age: [(18, "Alpha", 1990, 5.0), (35, "Alpha", 1990, 4.0), (None, "Beta", 1991, 4.0)],
    contrasts.young_favourites_top5: [("Alpha", 1990, 5.0, 3.0)],
    contrasts.student_educator_contrast_top5: [("Alpha", 1990, 5.0, 3.0)],
    contrasts.student_favourites_top5: [("Alpha", 1990, 5.0, 3.0)],
    reports.report_votes_age: [("18-24", 1000 / 35, "28.6%"), ("35-44", 1500 / 35, "42.9%"), (None, 1000 / 35, "28.6%")],
    reports.report_votes_gender: [("Female", 1000 / 35, "28.6%"), ("Male", 1500 / 35, "42.9%"), (None, 1000 / 35, "28.6%")],
    reports.report_votes_gender_age: [("Female, 18-24", 1000 / 35, "28.6%"), ("Male, 35-44", 1500 / 35, "42.9%"), (None, 1000 / 35, "28.6%")],
    reports.report_votes_occupation: [(STUDENT, 1000 / 35, "28.6%"), (EDUCATOR, 1500 / 35, "42.9%"), (ARTIST, 1000 / 35, "28.6%")],
    reports.report_votes_occupation_gender: [
        (f"{STUDENT}, Female", 1000 / 35, "28.6%"),
        (f"{EDUCATOR}, Male", 1500 / 35, "42.9%"),
        (None, 1000 / 35, "28.6%"),
    ],
    reports.report_movies_timeline: [(None, 1), (1990, 2), (1991, 1)],
    profiles.occupation_profile_report: [
        ("other", 0, 0, 0.0, None, None),
        (STUDENT, 5, 10, 10 / 35, "Comedy", 5.0),
        (EDUCATOR, 5, 15, 15 / 35, "Comedy", 4.0),
        (ARTIST, 5, 10, 10 / 35, "Drama", 4.0),
    ],
    profiles.age_profile_report: [
        (18, 5, 10, 10 / 35, 4.5, "Alpha", 1990, 5.0),
        (35, 5, 15, 15 / 35, 4.0, "Alpha", 1990, 5.0),
        (None, 5, 10, 10 / 35, 3.0, None, None, None),
    ],
    profiles.movie_audience_summary: [
        (1, "Alpha", 1990, 10, "F", 2.0, 18),
        (2, "Beta", 1991, 15, None, 0.0, None),
        (3, "Alpha", 1990, 5, "M", 0.0, 35),
        (4, "Gamma", None, 5, None, 0.0, None),
    ],
}


@pytest.fixture(scope="module")
def audience(spark):
    people = [("F", 18, 4), ("M", 35, 1), (None, None, 2)]
    return make_tables(
        spark,
        ratings=[(5 * g + i, m, stars) for m, groups in STARS.items() for g, stars in groups.items() for i in range(5)],
        users=[user(5 * g + i, *person) for g, person in enumerate(people) for i in range(5)],
        movies=[(1, "Alpha (1990)", "Drama|Comedy"), (2, "Beta (1991)", "Drama"), (3, "Alpha (1990)", "Comedy"), (4, "Gamma", None)],
    )


def rounded(rows):
    return normalised([tuple(round(v, 5) if isinstance(v, float) else v for v in row) for row in rows])


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_expected_rows(audience, query):
    assert rounded(query(audience).collect()) == rounded(EXPECTED[query])
