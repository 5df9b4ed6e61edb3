"""Chart tables: the rows behind each dashboard chart, labelled and formatted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.labels import age_label, concat_label, format_percent, gender_label, to_percent
from reelstats.operators.stats import count_by
from reelstats.plans.relations import RELATIONS_SQL, explode_genres, parse_movies
from reelstats.plans.shares import movie_votes, segment_total, segment_votes
from reelstats.tables import RatingTables, reads_tables

# Year and genre cells need this many movies to be charted.
MIN_CELL_MOVIES = 25
# Movies need this many votes to count as popular.
POPULAR_MIN_VOTES = 1500


def _with_percent(counts: DataFrame, measure: str) -> DataFrame:
    total = segment_total(measure)
    return counts.withColumn("percentage", to_percent(measure, total)).withColumn(
        "pct_label", format_percent("percentage")
    )


@reads_tables
def report_year_genre(t: RatingTables, min_movies: int = MIN_CELL_MOVIES) -> DataFrame:
    """Year and genre cells holding at least `min_movies` movies, labelled `year, genre`."""
    cells = count_by(explode_genres(parse_movies(t.movies), "year"), ["year", "genre"])
    return cells.where(F.col("count") >= min_movies).select(
        concat_label("year", "genre").alias("year_genre"), "count"
    )


@reads_tables
def report_movies_timeline(t: RatingTables) -> DataFrame:
    """Movies per release year in year order, the unknown year first."""
    return count_by(parse_movies(t.movies), ["year"]).orderBy(F.col("year").asc_nulls_first())


@reads_tables
def report_users_age(t: RatingTables) -> DataFrame:
    """Share of users per age code with its range label, in age order."""
    counts = _with_percent(count_by(t.users, ["age"]), "count")
    return counts.orderBy(F.col("age").asc_nulls_first()).select(
        age_label("age").alias("age_range"), "count", "percentage", "pct_label"
    )


@reads_tables
def report_users_gender(t: RatingTables) -> DataFrame:
    """Share of users per gender text, labelled `Female`, `Male` or null."""
    counts = _with_percent(count_by(t.users, ["gender"]), "count")
    return counts.select(gender_label("gender").alias("gender"), "count", "percentage", "pct_label")


@reads_tables
def report_users_occupation_gender(t: RatingTables) -> DataFrame:
    """Users per occupation code and gender, labelled `code, gender`."""
    counts = count_by(t.users, ["occupation_id", "gender"])
    return counts.select(concat_label("occupation_id", "gender").alias("occ_gender"), "count")


def _votes_report(t: RatingTables, keys: list[str], label) -> DataFrame:
    shares = _with_percent(segment_votes(t, keys), "votes")
    return shares.select(label, "percentage", "pct_label")


@reads_tables
def report_votes_age(t: RatingTables) -> DataFrame:
    """Share of supported votes per age code, with range labels."""
    return _votes_report(t, ["age"], age_label("age").alias("age_range"))


@reads_tables
def report_votes_gender(t: RatingTables) -> DataFrame:
    """Share of supported votes per gender text, with labels."""
    return _votes_report(t, ["gender"], gender_label("gender").alias("gender"))


@reads_tables
def report_votes_gender_age(t: RatingTables) -> DataFrame:
    """Share of supported votes per gender and age, labelled `gender, age range`."""
    label = concat_label(gender_label("gender"), age_label("age")).alias("gender_age")
    return _votes_report(t, ["gender", "age"], label)


@reads_tables
def report_votes_occupation(t: RatingTables) -> DataFrame:
    """Share of supported votes per occupation."""
    return _votes_report(t, ["occupation"], F.col("occupation"))


@reads_tables
def report_votes_occupation_gender(t: RatingTables) -> DataFrame:
    """Share of supported votes per occupation and gender, labelled `occupation, gender`."""
    label = concat_label("occupation", gender_label("gender")).alias("occ_gender")
    return _votes_report(t, ["occupation", "gender"], label)


@reads_tables
def report_popular_movies(t: RatingTables, min_votes: int = POPULAR_MIN_VOTES) -> DataFrame:
    """Catalogued movies with at least `min_votes` unfiltered votes, most voted first."""
    return (
        movie_votes(t)
        .where(F.col("votes") >= min_votes)
        .select("title", "year", "votes")
        .orderBy(F.desc("votes"))
    )


# DuckDB texts.  Labels are spelled out here on purpose, independently of
# the Python dictionaries.
_AGE_RANGE_SQL = """CASE {c} WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34'
    WHEN 35 THEN '35-44' WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' WHEN 56 THEN '56+' END"""
_GENDER_SQL = "CASE {c} WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' END"
_PCT_LABEL_SQL = "printf('%.1f%%', floor({p} * 10 + 0.5) / 10)"

REPORT_YEAR_GENRE_SQL = RELATIONS_SQL + """
SELECT CAST(year AS VARCHAR) || ', ' || genre AS year_genre, count(*) AS count
FROM movie_genres GROUP BY year, genre HAVING count(*) >= 25
"""

REPORT_MOVIES_TIMELINE_SQL = RELATIONS_SQL + """
SELECT year, count(*) AS count FROM movies_parsed GROUP BY year ORDER BY year ASC NULLS FIRST
"""

REPORT_USERS_AGE_SQL = f"""
WITH c AS (SELECT age, count(*) AS count, 100 * count(*) / (SELECT count(*) FROM users) AS percentage
           FROM users GROUP BY age)
SELECT {_AGE_RANGE_SQL.format(c="age")} AS age_range, count, percentage,
       {_PCT_LABEL_SQL.format(p="percentage")} AS pct_label
FROM c ORDER BY age ASC NULLS FIRST
"""

REPORT_USERS_GENDER_SQL = f"""
WITH c AS (SELECT gender, count(*) AS count, 100 * count(*) / (SELECT count(*) FROM users) AS percentage
           FROM users GROUP BY gender)
SELECT {_GENDER_SQL.format(c="gender")} AS gender, count, percentage,
       {_PCT_LABEL_SQL.format(p="percentage")} AS pct_label
FROM c
"""

REPORT_USERS_OCCUPATION_GENDER_SQL = """
SELECT CAST(occupation_id AS VARCHAR) || ', ' || gender AS occ_gender, count(*) AS count
FROM users GROUP BY occupation_id, gender
"""


def _votes_sql(keys: str, label: str) -> str:
    return RELATIONS_SQL + f"""
, c AS (SELECT {keys}, 100 * count(*) / (SELECT count(*) FROM ratings_users) AS percentage
        FROM ratings_users GROUP BY {keys})
SELECT {label}, percentage, {_PCT_LABEL_SQL.format(p="percentage")} AS pct_label FROM c
"""


REPORT_VOTES_AGE_SQL = _votes_sql("age", _AGE_RANGE_SQL.format(c="age") + " AS age_range")
REPORT_VOTES_GENDER_SQL = _votes_sql("gender", _GENDER_SQL.format(c="gender") + " AS gender")
REPORT_VOTES_GENDER_AGE_SQL = _votes_sql(
    "gender, age", f"{_GENDER_SQL.format(c='gender')} || ', ' || {_AGE_RANGE_SQL.format(c='age')} AS gender_age"
)
REPORT_VOTES_OCCUPATION_SQL = _votes_sql("occupation", "occupation")
REPORT_VOTES_OCCUPATION_GENDER_SQL = _votes_sql(
    "occupation, gender", f"occupation || ', ' || {_GENDER_SQL.format(c='gender')} AS occ_gender"
)

REPORT_POPULAR_MOVIES_SQL = RELATIONS_SQL + """
, v AS (SELECT movie_id, count(user_id) AS votes FROM ratings GROUP BY movie_id HAVING count(user_id) >= 1500)
SELECT m.title, m.year, v.votes FROM v JOIN movies_parsed m ON v.movie_id = m.movie_id ORDER BY v.votes DESC
"""
