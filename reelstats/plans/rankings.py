"""Rankings: the best movies, genres and audience segments by mean rating.

Each ranking follows the same plan: `segment_stats` (one shuffle of the
ratings, pre-aggregated per segment and movie), optional re-grouping to
genres or to pooled titles, the per-group threshold, then a per-group
top-k.  Ties after the mean are cut by the remaining output columns,
ascending with nulls first, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.ranking import asc_first, desc_last, top_k_per_group
from reelstats.operators.stats import mean_rating, merge_stats, supported_mean
from reelstats.plans.relations import (
    MIN_GROUP_SUPPORT,
    RELATIONS_SQL,
    genre_stats,
    segment_stats,
    titled_stats,
)
from reelstats.tables import RatingTables, reads_tables


def _rank(means: DataFrame, keys: Sequence[str], ties: Sequence[str], k: int) -> DataFrame:
    return top_k_per_group(means, keys, [desc_last("avg_rating"), *[asc_first(c) for c in ties]], k)


def _with_lead(means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `diff`: the group mean minus the lowest mean among `keys`; 0 for a single group, even without a mean."""
    groups = Window.partitionBy(*keys)
    lead = F.col("avg_rating") - F.min("avg_rating").over(groups)
    return means.withColumn("diff", F.when(F.count(F.lit(1)).over(groups) == 1, 0.0).otherwise(lead))


@reads_tables
def top10_movies_by_occupation(t: RatingTables, k: int = 10) -> DataFrame:
    """For each occupation, the `k` movies its members rate highest on average."""
    means = supported_mean(segment_stats(t, ["occupation"]), MIN_GROUP_SUPPORT)
    titled = titled_stats(means, t)
    return _rank(titled, ["occupation"], ["title", "year"], k).select("occupation", "title", "year", "avg_rating")


@reads_tables
def top_genre_by_occupation(t: RatingTables) -> DataFrame:
    """For each occupation, the genre with the highest mean over rating-genre rows."""
    stats = genre_stats(segment_stats(t, ["occupation"]), t, ["occupation", "genre"])
    means = supported_mean(stats, MIN_GROUP_SUPPORT)
    return _rank(means, ["occupation"], ["genre"], 1).select("occupation", "genre", "avg_rating")


@reads_tables
def top5_movie_genres_by_occupation(t: RatingTables, k: int = 5) -> DataFrame:
    """For each occupation, the `k` best (movie, genre) pairs over all genres together."""
    stats = genre_stats(segment_stats(t, ["occupation"]), t, ["occupation", "movie_id", "genre"])
    means = supported_mean(stats, MIN_GROUP_SUPPORT)
    return _rank(means, ["occupation"], ["movie_id", "genre"], k).select(
        "occupation", "movie_id", "genre", "avg_rating"
    )


@reads_tables
def top_movie_by_occupation_genre(t: RatingTables) -> DataFrame:
    """For each occupation and genre, the movie the occupation rates highest."""
    keys = ["occupation", "genre", "movie_id", "title", "year"]
    means = supported_mean(genre_stats(segment_stats(t, ["occupation"]), t, keys), MIN_GROUP_SUPPORT)
    return _rank(means, ["occupation", "genre"], ["title", "year"], 1).select(
        "occupation", "genre", "title", "year", "avg_rating"
    )


@reads_tables
def best_occupation_per_movie(t: RatingTables) -> DataFrame:
    """For each title and year, the occupation whose (occupation, movie) mean is highest."""
    means = titled_stats(supported_mean(segment_stats(t, ["occupation"]), MIN_GROUP_SUPPORT), t)
    return _rank(means, ["title", "year"], ["occupation"], 1).select("title", "year", "occupation", "avg_rating")


def _best_per_movie(t: RatingTables, segment: Sequence[str], lead: bool = False) -> DataFrame:
    means = supported_mean(segment_stats(t, segment), MIN_GROUP_SUPPORT)
    if lead:
        means = _with_lead(means, ["movie_id"])
    best = _rank(means, ["movie_id"], segment, 1)
    cols = ["title", "year", *segment, "avg_rating"] + (["diff"] if lead else [])
    return titled_stats(best, t).select(*cols)


@reads_tables
def best_gender_per_movie(t: RatingTables) -> DataFrame:
    """For each movie, the gender that rates it highest and its lead over the lowest."""
    return _best_per_movie(t, ["gender"], lead=True)


@reads_tables
def best_age_per_movie(t: RatingTables) -> DataFrame:
    """For each movie, the age bucket that rates it highest."""
    return _best_per_movie(t, ["age"])


@reads_tables
def best_occupation_gender_per_movie(t: RatingTables) -> DataFrame:
    """For each movie, the (occupation, gender) segment that rates it highest."""
    return _best_per_movie(t, ["occupation", "gender"])


@reads_tables
def best_gender_age_per_movie(t: RatingTables) -> DataFrame:
    """For each movie, the (gender, age) segment that rates it highest."""
    return _best_per_movie(t, ["gender", "age"])


def _pooled_by_title(t: RatingTables, segment: Sequence[str], drop_null_title: bool = False) -> DataFrame:
    """Segment statistics pooled over movie ids that share title and year."""
    titled = titled_stats(segment_stats(t, segment), t)
    if drop_null_title:
        titled = titled.where(F.col("title").isNotNull() & F.col("year").isNotNull())
    return merge_stats(titled, ["title", "year", *segment])


def _best_per_title(t: RatingTables, segment: Sequence[str], lead: bool = False, drop_null_title: bool = False):
    means = supported_mean(_pooled_by_title(t, segment, drop_null_title), MIN_GROUP_SUPPORT)
    if lead:
        means = _with_lead(means, ["title", "year"])
    cols = ["title", "year", *segment, "avg_rating"] + (["diff"] if lead else [])
    return _rank(means, ["title", "year"], segment, 1).select(*cols)


@reads_tables
def best_gender_per_title(t: RatingTables) -> DataFrame:
    """`best_gender_per_movie` with ids sharing title and year pooled; null titles or years dropped."""
    return _best_per_title(t, ["gender"], lead=True, drop_null_title=True)


@reads_tables
def best_age_per_title(t: RatingTables) -> DataFrame:
    """`best_age_per_movie` with ids sharing title and year pooled."""
    return _best_per_title(t, ["age"])


@reads_tables
def best_occupation_gender_per_title(t: RatingTables) -> DataFrame:
    """`best_occupation_gender_per_movie` with ids sharing title and year pooled."""
    return _best_per_title(t, ["occupation", "gender"])


@reads_tables
def avg_rating_by_age(t: RatingTables) -> DataFrame:
    """Mean rating per age bucket over supported ratings, most generous first.

    No per-bucket minimum and no movie join: ratings of uncatalogued movies count.
    """
    stats = merge_stats(segment_stats(t, ["age"]), ["age"])
    return stats.select("age", mean_rating().alias("avg_rating")).orderBy(desc_last("avg_rating"))


@reads_tables
def top_movie_by_age(t: RatingTables) -> DataFrame:
    """For each age bucket (null age skipped), the movie its raters rate highest."""
    stats = segment_stats(t, ["age"]).where(F.col("age").isNotNull())
    means = titled_stats(supported_mean(stats, MIN_GROUP_SUPPORT), t)
    return _rank(means, ["age"], ["title", "year"], 1).select("age", "title", "year", "avg_rating")


@reads_tables
def top_title_by_age(t: RatingTables) -> DataFrame:
    """For each age bucket, null included, the title and year rated highest, ids pooled."""
    means = supported_mean(_pooled_by_title(t, ["age"]), MIN_GROUP_SUPPORT)
    return _rank(means, ["age"], ["title", "year"], 1).select("age", "title", "year", "avg_rating")


@reads_tables
def top5_title_genres_by_occupation(t: RatingTables, k: int = 5) -> DataFrame:
    """For each occupation, the `k` best (title, genre) pairs; remakes pool by title."""
    stats = genre_stats(segment_stats(t, ["occupation"]), t, ["occupation", "title", "genre"])
    means = supported_mean(stats, MIN_GROUP_SUPPORT)
    return _rank(means, ["occupation"], ["title", "genre"], k).select("occupation", "title", "genre", "avg_rating")


# DuckDB texts of the rankings, written in the plain shape (filter the rows,
# join, group, rank) as an independent check of the pre-aggregated plans.
MEAN_SQL = "sum(rating)::DOUBLE / count(rating)"

TOP10_MOVIES_BY_OCCUPATION_SQL = RELATIONS_SQL + f"""
, g AS (SELECT occupation, movie_id, {MEAN_SQL} AS avg_rating
        FROM ratings_users GROUP BY occupation, movie_id HAVING count(*) >= 5)
SELECT occupation, title, year, avg_rating FROM (
    SELECT g.occupation, m.title, m.year, g.avg_rating,
           row_number() OVER (PARTITION BY g.occupation ORDER BY g.avg_rating DESC NULLS LAST,
                              m.title ASC NULLS FIRST, m.year ASC NULLS FIRST) AS rn
    FROM g JOIN movies_parsed m ON g.movie_id = m.movie_id)
WHERE rn <= 10
"""

TOP_GENRE_BY_OCCUPATION_SQL = RELATIONS_SQL + f"""
, g AS (SELECT occupation, genre, {MEAN_SQL} AS avg_rating
        FROM ratings_genres GROUP BY occupation, genre HAVING count(*) >= 5)
SELECT occupation, genre, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY avg_rating DESC NULLS LAST,
                                 genre ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

TOP5_MOVIE_GENRES_BY_OCCUPATION_SQL = RELATIONS_SQL + f"""
, g AS (SELECT occupation, movie_id, genre, {MEAN_SQL} AS avg_rating
        FROM ratings_genres GROUP BY occupation, movie_id, genre HAVING count(*) >= 5)
SELECT occupation, movie_id, genre, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY avg_rating DESC NULLS LAST,
                                 movie_id ASC NULLS FIRST, genre ASC NULLS FIRST) AS rn FROM g)
WHERE rn <= 5
"""

TOP_MOVIE_BY_OCCUPATION_GENRE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT occupation, genre, movie_id, title, year, {MEAN_SQL} AS avg_rating
        FROM ratings_genres GROUP BY occupation, genre, movie_id, title, year HAVING count(*) >= 5)
SELECT occupation, genre, title, year, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY occupation, genre ORDER BY avg_rating DESC NULLS LAST,
                                 title ASC NULLS FIRST, year ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

BEST_OCCUPATION_PER_MOVIE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT occupation, movie_id, {MEAN_SQL} AS avg_rating
        FROM ratings_users GROUP BY occupation, movie_id HAVING count(*) >= 5)
SELECT title, year, occupation, avg_rating FROM (
    SELECT m.title, m.year, g.occupation, g.avg_rating,
           row_number() OVER (PARTITION BY m.title, m.year ORDER BY g.avg_rating DESC NULLS LAST,
                              g.occupation ASC NULLS FIRST) AS rn
    FROM g JOIN movies_parsed m ON g.movie_id = m.movie_id)
WHERE rn = 1
"""

BEST_GENDER_PER_MOVIE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT movie_id, title, year, gender, {MEAN_SQL} AS avg_rating
        FROM ratings_full GROUP BY movie_id, title, year, gender HAVING count(*) >= 5)
SELECT title, year, gender, avg_rating, diff FROM (
    SELECT *, avg_rating - min(avg_rating) OVER (PARTITION BY movie_id) AS diff,
           row_number() OVER (PARTITION BY movie_id ORDER BY avg_rating DESC NULLS LAST,
                              gender ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

BEST_AGE_PER_MOVIE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT movie_id, title, year, age, {MEAN_SQL} AS avg_rating
        FROM ratings_full GROUP BY movie_id, title, year, age HAVING count(*) >= 5)
SELECT title, year, age, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY avg_rating DESC NULLS LAST,
                                 age ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

BEST_OCCUPATION_GENDER_PER_MOVIE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT movie_id, title, year, occupation, gender, {MEAN_SQL} AS avg_rating
        FROM ratings_full GROUP BY movie_id, title, year, occupation, gender HAVING count(*) >= 5)
SELECT title, year, occupation, gender, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY avg_rating DESC NULLS LAST,
                                 occupation ASC NULLS FIRST, gender ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

BEST_GENDER_AGE_PER_MOVIE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT movie_id, title, year, gender, age, {MEAN_SQL} AS avg_rating
        FROM ratings_full GROUP BY movie_id, title, year, gender, age HAVING count(*) >= 5)
SELECT title, year, gender, age, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY avg_rating DESC NULLS LAST,
                                 gender ASC NULLS FIRST, age ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

BEST_GENDER_PER_TITLE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT title, year, gender, {MEAN_SQL} AS avg_rating
        FROM ratings_full WHERE title IS NOT NULL AND year IS NOT NULL
        GROUP BY title, year, gender HAVING count(*) >= 5)
SELECT title, year, gender, avg_rating, diff FROM (
    SELECT *, avg_rating - min(avg_rating) OVER (PARTITION BY title, year) AS diff,
           row_number() OVER (PARTITION BY title, year ORDER BY avg_rating DESC NULLS LAST,
                              gender ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

BEST_AGE_PER_TITLE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT title, year, age, {MEAN_SQL} AS avg_rating
        FROM ratings_full GROUP BY title, year, age HAVING count(*) >= 5)
SELECT title, year, age, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY title, year ORDER BY avg_rating DESC NULLS LAST,
                                 age ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

BEST_OCCUPATION_GENDER_PER_TITLE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT title, year, occupation, gender, {MEAN_SQL} AS avg_rating
        FROM ratings_full GROUP BY title, year, occupation, gender HAVING count(*) >= 5)
SELECT title, year, occupation, gender, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY title, year ORDER BY avg_rating DESC NULLS LAST,
                                 occupation ASC NULLS FIRST, gender ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

AVG_RATING_BY_AGE_SQL = RELATIONS_SQL + f"""
SELECT age, {MEAN_SQL} AS avg_rating FROM ratings_users GROUP BY age
ORDER BY avg_rating DESC NULLS LAST
"""

TOP_MOVIE_BY_AGE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT age, movie_id, title, year, {MEAN_SQL} AS avg_rating
        FROM ratings_full WHERE age IS NOT NULL
        GROUP BY age, movie_id, title, year HAVING count(*) >= 5)
SELECT age, title, year, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY age ORDER BY avg_rating DESC NULLS LAST,
                                 title ASC NULLS FIRST, year ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

TOP_TITLE_BY_AGE_SQL = RELATIONS_SQL + f"""
, g AS (SELECT age, title, year, {MEAN_SQL} AS avg_rating
        FROM ratings_full GROUP BY age, title, year HAVING count(*) >= 5)
SELECT age, title, year, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY age ORDER BY avg_rating DESC NULLS LAST,
                                 title ASC NULLS FIRST, year ASC NULLS FIRST) AS rn FROM g)
WHERE rn = 1
"""

TOP5_TITLE_GENRES_BY_OCCUPATION_SQL = RELATIONS_SQL + f"""
, g AS (SELECT occupation, title, genre, {MEAN_SQL} AS avg_rating
        FROM ratings_genres GROUP BY occupation, title, genre HAVING count(*) >= 5)
SELECT occupation, title, genre, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY avg_rating DESC NULLS LAST,
                                 title ASC NULLS FIRST, genre ASC NULLS FIRST) AS rn FROM g)
WHERE rn <= 5
"""
