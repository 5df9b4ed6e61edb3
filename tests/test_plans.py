"""Physical plans: native expressions, bounded rankings and pruned scans."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from reelstats.plans import contrasts, history, preference, rankings, relations, shares
from reelstats.tables import RatingTables


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return RatingTables.load(spark, os.path.join(data_root, "sf0.01"))


@pytest.mark.parametrize(
    "query",
    [
        rankings.top10_movies_by_occupation,
        rankings.top_genre_by_occupation,
        rankings.best_gender_per_movie,
        rankings.top_title_by_age,
        contrasts.age_contrast_top5,
        contrasts.genre_gender_contrast_top5,
        shares.vote_share_gender_age,
        shares.zip_region_vote_share,
        shares.occupation_genre_affinity,
    ],
)
def test_no_python_in_the_plan(tables, query):
    text = plan_text(query(tables))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


@pytest.mark.parametrize("query", [shares.vote_share_gender_age, relations.ratings_users])
def test_ratings_are_not_sorted_to_find_their_raters(tables, query):
    assert "ShuffledHashJoin" in plan_text(query(tables))


@pytest.mark.parametrize("query", [shares.vote_share_gender_age, relations.ratings_users])
def test_raters_are_joined_in_more_parts_in_larger_tables(tables, monkeypatch, query):
    monkeypatch.setattr(relations, "ROWS_PER_TASK", tables.ratings.count() // 300)
    text = plan_text(query(tables))
    assert len(re.findall(r"hashpartitioning\(user_id#\d+L, 30[01]\)", text)) >= 2
    assert not re.search(r"hashpartitioning\(user_id#\d+L, 8\)", text)


@pytest.mark.parametrize("query", [shares.vote_share_gender_age])
def test_segments_of_movies_are_counted_in_more_parts_in_larger_tables(tables, monkeypatch, query):
    monkeypatch.setattr(relations, "ROWS_PER_TASK", tables.ratings.count() // 300)
    assert not re.search(r"hashpartitioning\([^)]*movie_id#\d+L[^)]*, 8\)", plan_text(query(tables)))


def test_ratings_are_not_sorted_to_find_supported_movies(tables):
    assert "ShuffledHashJoin" in plan_text(relations.ratings_supported(tables))


def test_sittings_are_split_further_in_larger_tables(tables, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", tables.ratings.count() // 30)
    assert re.search(r"hashpartitioning\(user_id#\d+L, 3[01]\)", plan_text(history.rating_sessions(tables)))


def test_top_k_is_limited_per_group_before_the_shuffle(tables):
    text = plan_text(rankings.top10_movies_by_occupation(tables))
    assert "WindowGroupLimit" in text


def test_global_top_k_is_a_bounded_sort(tables):
    assert "TakeOrderedAndProject" in plan_text(contrasts.age_contrast_top5(tables))


def test_ratings_scan_reads_only_needed_columns(tables):
    text = plan_text(rankings.top10_movies_by_occupation(tables))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "rating" in line]
    assert scans
    assert all("ingested_at" not in line and "rated_at" not in line for line in scans)


def test_ratings_are_aggregated_before_the_movie_join(tables):
    text = plan_text(rankings.top10_movies_by_occupation(tables))
    assert "partial_count" in text and "partial_sum" in text


def test_sums_per_user_of_stored_ratings_need_no_shuffle(tables):
    pairs = preference._by_user(tables.ratings.select("user_id", "movie_id", "rating"))
    assert "Exchange" not in plan_text(pairs.groupBy("user_id").count())
