"""Every runnable query and stream by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans import (
    activity,
    anonymous,
    approx,
    audience,
    certainty,
    contrasts,
    coordinated,
    counts,
    deliveries,
    erasure,
    history,
    jobs,
    liked_together,
    prediction,
    preference,
    profiles,
    quality,
    rankings,
    recommendations,
    relations,
    reports,
    scores,
    shares,
    similar_titles,
    weighting,
)
from reelstats.sources import rating_lines
from reelstats.streaming import bursts, queries

Runner = Callable[[SparkSession, str], DataFrame]

_TABLE_QUERIES = [
    relations.users_named,
    relations.movies_parsed,
    relations.movie_genres,
    relations.ratings_supported,
    relations.ratings_users,
    relations.ratings_full,
    relations.ratings_genres,
    counts.users_by_occupation,
    counts.users_by_age,
    counts.users_by_gender,
    counts.users_by_occupation_gender,
    counts.movies_by_year,
    counts.movies_by_genre,
    counts.movies_by_year_genre,
    shares.vote_share_occupation,
    shares.vote_share_gender,
    shares.vote_share_age,
    shares.vote_share_gender_age,
    shares.vote_share_occupation_gender,
    shares.most_rated_movies,
    shares.most_rated_movies_min5,
    shares.zip_region_vote_share,
    shares.occupation_genre_affinity,
    rankings.top10_movies_by_occupation,
    rankings.top_genre_by_occupation,
    rankings.top5_movie_genres_by_occupation,
    rankings.top_movie_by_occupation_genre,
    rankings.best_occupation_per_movie,
    rankings.best_gender_per_movie,
    rankings.best_age_per_movie,
    rankings.best_occupation_gender_per_movie,
    rankings.best_gender_age_per_movie,
    rankings.avg_rating_by_age,
    rankings.top_movie_by_age,
    rankings.top5_title_genres_by_occupation,
    rankings.best_gender_per_title,
    rankings.best_age_per_title,
    rankings.best_occupation_gender_per_title,
    rankings.top_title_by_age,
    contrasts.age_contrast_top5,
    contrasts.student_educator_contrast_top5,
    contrasts.young_favourites_top5,
    contrasts.student_favourites_top5,
    contrasts.age_contrast_by_title_top5,
    contrasts.genre_gender_contrast_top5,
    reports.report_year_genre,
    reports.report_movies_timeline,
    reports.report_users_age,
    reports.report_users_gender,
    reports.report_users_occupation_gender,
    reports.report_votes_age,
    reports.report_votes_gender,
    reports.report_votes_gender_age,
    reports.report_votes_occupation,
    reports.report_votes_occupation_gender,
    reports.report_popular_movies,
    quality.orphan_ratings_report,
    quality.invalid_users_report,
    quality.title_parse_exceptions_report,
    approx.approx_distinct_raters_per_movie,
    approx.approx_rating_quantiles_by_age,
    approx.approx_most_rated_movies,
    prediction.rating_prediction_model,
    profiles.occupation_profile_report,
    profiles.age_profile_report,
    profiles.movie_audience_summary,
    activity.genre_year_trend,
    activity.rating_histogram_by_segment,
    activity.user_activity_profile,
    activity.late_arrival_report,
    activity.rerating_report,
    activity.most_divisive_movies,
    activity.rating_hour_profile,
    activity.movie_reception_by_quarter,
    scores.weighted_movie_chart,
    scores.balanced_movie_scores,
    audience.taste_segments,
    recommendations.recommend_movies_per_user,
    liked_together.movies_liked_together,
    history.rating_with_prior_mean,
    history.rating_sessions,
    history.reception_change_points,
    similar_titles.similar_titles,
    weighting.raked_vote_shares,
    preference.preference_ranking,
    certainty.ranking_confidence,
    certainty.audience_gap_tests,
    coordinated.coordinated_raters,
]

_JOBS = [
    jobs.run_catalogue_counts_job,
    jobs.run_vote_share_job,
    jobs.run_age_contrast_title_job,
    jobs.run_rating_analyses_job,
    jobs.run_publish_all_results,
    jobs.run_export_catalogue_tsv,
    jobs.run_reload_published_result,
    quality.run_sample_ratings,
    quality.run_latest_rating_per_user_movie,
    quality.run_drop_redelivered_ratings,
    quality.run_quarantine_invalid_users,
    rating_lines.run_parse_rating_lines_lenient,
    rating_lines.run_ingest_rating_lines,
    deliveries.run_merge_rating_files_job,
    deliveries.run_rating_events_job,
    scores.run_merge_duplicate_movies_job,
    audience.run_signup_cohort_activity,
    audience.run_rater_survival,
    erasure.run_erase_users_job,
    anonymous.run_anonymous_release_job,
]

_STREAMS = [
    queries.vote_shares_stream,
    queries.movie_votes_stream,
    queries.daily_rating_counts_stream,
    queries.latest_ratings_upsert_stream,
    queries.hourly_votes_watermarked_stream,
    queries.top10_movies_by_occupation_stream,
    bursts.rating_bursts_stream,
]


def streams() -> dict[str, Callable[..., DataFrame | None]]:
    """Stream name to its function of (stream, tables, out_dir, checkpoint_dir)."""
    return {s.__name__: s for s in _STREAMS}


def runners() -> dict[str, Runner]:
    """Query name to its function of (spark, data_dir); jobs drop their `run_` prefix."""
    named = {q.__name__: q.from_dir for q in _TABLE_QUERIES}
    named.update({j.__name__.removeprefix("run_"): j for j in _JOBS})
    return named
