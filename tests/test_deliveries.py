"""Stored tables that deliveries merge into, and the tab-separated inputs."""

from __future__ import annotations

import datetime
import os

import pytest

from reelstats.plans import audience, deliveries, rankings, scores
from reelstats.sources.tsv import write_tsv
from reelstats.tables import RATING_EVENTS_SCHEMA, RatingTables, read_table
from reelstats.versions import current_snapshot, newest_version, write_version
from tests.compare import assert_same_rows, duck, normalised
from tests.tables import make_tables, user


def test_newest_version_counts_even_when_empty(spark, scratch):
    table = os.path.join(scratch, "table")
    assert newest_version(spark, table) is None and current_snapshot(spark, table) is None
    write_version(spark.range(3), table, 0)
    write_version(spark.range(0), table, 1)
    os.makedirs(f"{table}/batch=2")  # a write that never finished
    assert newest_version(spark, table) == 1
    assert current_snapshot(spark, table).count() == 0
    assert current_snapshot(spark, table, before=1).count() == 3


def test_an_unfinished_version_is_written_anew(spark, scratch):
    table = os.path.join(scratch, "table")
    write_version(spark.range(3), table, 0)
    os.makedirs(f"{table}/batch=1/try=0")  # a write that never finished
    assert newest_version(spark, table) == 0
    write_version(spark.range(5), table, 1)
    write_version(spark.range(9), table, 1)  # complete by now, so it stays
    assert current_snapshot(spark, table).count() == 5


def test_events_merge_in_any_order(spark, scratch):
    def event(event_id, rating, minute, user_id=1):
        return event_id, user_id, 7, rating, 1_000, datetime.datetime(2004, 1, 1, 0, minute)

    first = spark.createDataFrame([event(1, 3, 0), event(2, 4, 0), event(2, 4, 5), event(3, None, 1)], RATING_EVENTS_SCHEMA)
    second = spark.createDataFrame([event(1, 5, 9), event(3, None, 4), event(4, 4, 5)], RATING_EVENTS_SCHEMA)
    expected = [(1, 5, 0, 9, True), (2, 4, 0, 5, False), (3, None, 1, 4, False), (4, 4, 5, 5, False)]
    for name, batches in {"forward": [first, second, second], "backward": [second, first]}.items():
        for batch in batches:
            stored = deliveries.store_rating_events(batch, os.path.join(scratch, name))
        got = [(r.event_id, r.rating, r.first_delivered_at.minute, r.last_delivered_at.minute, r.corrected) for r in stored.collect()]
        assert sorted(got) == expected


def test_tsv_inputs_give_the_same_rankings(spark, data_root, scratch):
    t = RatingTables.load(spark, os.path.join(data_root, "sf0.001"))
    for name, schema in deliveries.INPUT_FILES.items():
        write_tsv(getattr(t, name).select(*schema.names), f"{scratch}/{name}.tsv")
    report = deliveries.load_tsv_inputs(spark, scratch, f"{scratch}/loaded")
    rows = {r.table_name: r.rows for r in report.collect()}
    assert rows == {name: getattr(t, name).count() for name in deliveries.INPUT_FILES}
    loaded = RatingTables.load(spark, f"{scratch}/loaded/tables")
    expected = rankings.top10_movies_by_occupation(t).collect()
    assert normalised(rankings.top10_movies_by_occupation(loaded).collect()) == normalised(expected)


def test_tsv_keeps_rows_of_nulls_and_odd_texts(spark, scratch):
    # Made-up users: a row of nulls, and a code with quotes, a backslash and outer spaces.
    rows = [(None,) * 5, (None,) * 5, (1, ' "F\\', 25, 0, " é ")]
    schema = deliveries.INPUT_FILES["users"]
    write_tsv(spark.createDataFrame(rows, schema), f"{scratch}/users.tsv")
    assert normalised(deliveries.read_tsv(spark, f"{scratch}/users.tsv", schema).collect()) == normalised(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_equal_their_sql(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder)
    con, t = duck(path), RatingTables.load(spark, path)
    merged = deliveries.merge_rating_files(t.ratings, read_table(spark, path, "rating_lines"), f"{scratch}/files")
    assert_same_rows(merged, con, deliveries.MERGE_RATING_FILES_SQL)
    events = deliveries.store_rating_events(read_table(spark, path, "rating_events"), f"{scratch}/events")
    assert_same_rows(events, con, deliveries.RATING_EVENTS_SQL)
    assert_same_rows(scores.merge_duplicate_movies(t, f"{scratch}/movies"), con, scores.MERGE_DUPLICATE_MOVIES_SQL)
    activity = audience.signup_cohort_activity(read_table(spark, path, "registrations"), t.ratings)
    assert_same_rows(activity, con, audience.SIGNUP_COHORT_ACTIVITY_SQL)


def test_duplicate_movies_by_name_and_year(spark):
    titles = ["Bridge, The (1990)", " the  bridge(1990) ", "The Bridge (1991)", "The Bridge", "The Bridge", None, "An Éclair (1990)", "éclair, an (1990)"]
    movies = spark.createDataFrame([(i, title) for i, title in enumerate(titles)], "movie_id long, raw_title string")
    assert sorted(map(tuple, scores.duplicate_map(movies).collect())) == [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6)]


def test_balanced_score_weighs_segments_by_users(spark):
    # Made-up audience: 30 women and 10 men, but 5 of each rate; a segment with one rating is left out.
    users = [user(i, "F") for i in range(30)] + [user(i, "M") for i in range(30, 40)] + [user(40, "M", 56)]
    rated = [(i, 1, 5) for i in range(5)] + [(i, 1, 1) for i in range(30, 35)] + [(40, 1, 1)]
    row = scores.balanced_movie_scores(make_tables(spark, rated, users, [(1, "Film (2000)", "Drama")])).first()
    assert (row.avg_rating, row.balanced_rating, row.covered_share) == (pytest.approx(31 / 11), 4.0, pytest.approx(40 / 41))


def test_weighted_chart_pulls_few_votes_to_the_mean(spark):
    rated = [(i, 1, 4) for i in range(15)] + [(1, 2, 5), (2, 9, 1), (3, 1, None)]
    rows = scores.weighted_movie_chart(make_tables(spark, rated, [], [(1, "A", None), (2, "B", None)])).collect()
    overall = 65 / 16
    assert [(r.movie_id, r.votes) for r in rows] == [(2, 1), (1, 15)]
    assert [r.score for r in rows] == pytest.approx([(5 + 5 * overall) / 6, (60 + 5 * overall) / 20])


def test_taste_segments_are_nearest_to_their_members(spark, data_root):
    t = RatingTables.load(spark, os.path.join(data_root, "sf0.01"))
    profiles = {r.user_id: r.profile for r in audience.genre_profiles(t).collect()}
    segments = {r.user_id: r.segment for r in audience.taste_segments(t).collect()}
    assert segments.keys() == profiles.keys() and set(segments.values()) == set(range(8))
    members = [[profiles[u] for u, s in segments.items() if s == k] for k in range(8)]
    centres = [[sum(column) / len(rows) for column in zip(*rows)] for rows in members]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    misplaced = sum(min(distance(p, c) for c in centres) < distance(p, centres[segments[u]]) - 1e-12 for u, p in profiles.items())
    assert misplaced <= 0.01 * len(profiles)


def test_few_distinct_tastes_are_segments_of_their_own(spark):
    rated = [(u, 1 + u % 2, 4) for u in range(4) for _ in range(5)]
    t = make_tables(spark, rated, [], [(1, "A", "Drama"), (2, "B", "Comedy|Drama")])
    assert sorted(r.segment for r in audience.taste_segments(t).collect()) == [0, 0, 1, 1]
    assert audience.taste_segments(make_tables(spark)).count() == 0
