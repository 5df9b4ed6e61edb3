"""Alerts on sudden ratings: whatever the batches, they equal a plain count row by row."""

from __future__ import annotations

import datetime
import os
import random
from collections import defaultdict

import pytest

from reelstats.streaming.bursts import rating_bursts_stream
from reelstats.streaming.sources import read_ratings_stream
from reelstats.versions import current_snapshot
from tests.tables import make_tables, ratings_df

START = datetime.datetime(2003, 1, 1)


def made_up_ratings() -> list[tuple]:
    """Made-up ratings of four movies over 70 days, in order of arrival, with sudden days, repeated rows and a null movie."""
    draw, rows = random.Random(7), []
    for movie, usual in [(1, 0.3), (2, 2), (3, 6), (None, 9)]:
        for day in range(70):
            many = 12 if day in (20, 27, 28, 40, 41, 69) else 1
            for _ in range(int(usual * many + draw.random())):
                at = START + datetime.timedelta(days=day, seconds=draw.choice([5, 6, draw.randrange(86_400)]))
                rows.append((draw.randrange(50), movie, draw.choice([None, 3, 5]), None, at))
    rows += [(n, 4, 5, None, START + datetime.timedelta(days=28 * (n > 0), seconds=n)) for n in range(6)]
    return sorted(rows + rows[::9], key=lambda row: row[4])


def plain_alerts(rows: list[tuple]) -> set[tuple]:
    per_day, first, alerts = defaultdict(int), {}, {}
    for row in dict.fromkeys(row for row in rows if row[1] is not None):
        movie, at = row[1], row[4]
        day = (at - START).days
        first.setdefault(movie, day)
        per_day[movie, day] += 1
        usual = sum(per_day.get((movie, day - back), 0) for back in range(1, 29)) / 28
        if day >= first[movie] + 28 and per_day[movie, day] >= 5 and per_day[movie, day] >= 3 * usual:
            alerts.setdefault((movie, at.date()), (at, usual))
    return {(*key, at, round(usual, 9)) for key, (at, usual) in alerts.items()}


@pytest.mark.parametrize("cuts", [[], [400], [3, 90, 91, 350, 700]])
def test_alerts_do_not_depend_on_batches_or_stops(spark, scratch, cuts):
    rows, tables = made_up_ratings(), make_tables(spark)
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        ratings_df(spark, rows[low:high]).coalesce(1).write.parquet(f"{scratch}/landing/delivery={i}")
        if i == len(cuts) // 2 or i == len(cuts):  # stops once on the way
            stream = read_ratings_stream(spark, f"{scratch}/landing", files_per_batch=1)
            alerts = rating_bursts_stream(stream, tables, f"{scratch}/out", f"{scratch}/checkpoint")
    found = [(r.movie_id, r.day, r.raised_at, round(r.usual_per_day, 9)) for r in alerts.collect()]
    assert len(found) == len(set(found)) >= 4
    assert set(found) == plain_alerts(rows)


def test_only_the_newest_rows_of_a_delivery_are_kept_to_tell_repeats(spark, scratch):
    rows, tables = made_up_ratings(), make_tables(spark)
    ratings_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing/delivery=0")
    stream = read_ratings_stream(spark, f"{scratch}/landing", files_per_batch=1)
    rating_bursts_stream(stream, tables, f"{scratch}/out", f"{scratch}/checkpoint")
    newest = max(row[4] for row in rows if row[1] is not None)
    last = {row for row in rows if row[1] is not None and row[4] >= newest - datetime.timedelta(hours=1)}
    assert {tuple(row) for row in current_snapshot(spark, f"{scratch}/out/recent").collect()} == last
    assert not os.path.exists(f"{scratch}/checkpoint/state")
