"""Every query with a SQL statement of its result gives exactly that result.

The SQL is written in the plain shape (filter rows, join, group, rank);
the Spark plans pre-aggregate and re-group, so agreement checks the
rewrites.  Runs on sf0.01 and on the odd tables (nulls, repeats, bad codes).
"""

from __future__ import annotations

import os

import pytest

from reelstats.plans import (
    contrasts,
    counts,
    rankings,
    reports,
    similar_titles,
)
from reelstats.sources import rating_lines
from reelstats.tables import RatingTables, read_table
from tests.compare import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duck(os.path.join(data_root, name)) for name in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
def test_rating_lines_match_sql(spark, data_root, connections, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "rating_lines")
    con = connections[folder]
    assert_same_rows(rating_lines.parse_lenient(lines), con, rating_lines.PARSE_RATING_LINES_LENIENT_SQL)
    accepted = rating_lines.accepted_ratings(rating_lines.validate_lines(lines))
    assert_same_rows(accepted, con, rating_lines.INGEST_RATING_LINES_SQL)


def test_sorted_results_are_in_order(spark, data_root):
    tables = RatingTables.load(spark, os.path.join(data_root, "sf0.01"))
    by_count = [r["count"] for r in counts.users_by_occupation(tables).collect()]
    assert by_count == sorted(by_count, reverse=True)
    means = [r["avg_rating"] for r in rankings.avg_rating_by_age(tables).collect()]
    assert means == sorted(means, reverse=True)
    years = [r["year"] for r in reports.report_movies_timeline(tables).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])
    olders = [r["rating_above_18"] for r in contrasts.age_contrast_top5(tables).collect()]
    assert olders == sorted(olders)
