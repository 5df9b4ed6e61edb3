"""Demographic and catalogue counts: users per segment, movies per year and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.stats import count_by
from reelstats.plans.relations import RELATIONS_SQL, explode_genres, parse_movies
from reelstats.tables import RatingTables, reads_tables


def _by_count(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("count"))


@reads_tables
def users_by_occupation(t: RatingTables) -> DataFrame:
    """Users per occupation label, most common first; unknown codes drop out.

    Counting per code before the join keeps the join at one row per code.
    """
    per_code = count_by(t.users, ["occupation_id"])
    return _by_count(per_code.join(t.occupations, "occupation_id").select("occupation", "count"))


@reads_tables
def users_by_age(t: RatingTables) -> DataFrame:
    """Users per age code, null included, most common first."""
    return _by_count(count_by(t.users, ["age"]))


@reads_tables
def users_by_gender(t: RatingTables) -> DataFrame:
    """Users per gender text, null included, most common first."""
    return _by_count(count_by(t.users, ["gender"]))


@reads_tables
def users_by_occupation_gender(t: RatingTables) -> DataFrame:
    """Users per occupation code and gender, most common first."""
    return _by_count(count_by(t.users, ["occupation_id", "gender"]))


@reads_tables
def movies_by_year(t: RatingTables) -> DataFrame:
    """Movies per release year, null included, most common first."""
    return _by_count(count_by(parse_movies(t.movies), ["year"]))


@reads_tables
def movies_by_genre(t: RatingTables) -> DataFrame:
    """Movies per genre piece (a movie counts once per piece), most common first."""
    return _by_count(count_by(explode_genres(parse_movies(t.movies), "movie_id"), ["genre"]))


@reads_tables
def movies_by_year_genre(t: RatingTables) -> DataFrame:
    """Movies per release year and genre piece, most common first."""
    return _by_count(count_by(explode_genres(parse_movies(t.movies), "year"), ["year", "genre"]))


# The seven published counts and the columns each is keyed by.
CATALOGUE_RESULTS = {
    "users_by_occupation": ["occupation"],
    "users_by_age": ["age"],
    "users_by_gender": ["gender"],
    "users_by_occupation_gender": ["occupation_id", "gender"],
    "movies_by_year": ["year"],
    "movies_by_genre": ["genre"],
    "movies_by_year_genre": ["year", "genre"],
}


def catalogue_counts(t: RatingTables) -> DataFrame:
    """All seven counts as one table: `result, key_1, key_2, count`.

    Keys are text; a missing second key is null.  Users are scanned once for
    their four counts and the genre pieces once for theirs, through grouping
    sets; `grouping_id()` tells a rolled-up column from a null key.
    """
    users = t.users.join(
        t.occupations.select("occupation_id", F.col("occupation").alias("_label")), "occupation_id", "left"
    )
    user_sets = users.groupingSets(
        [["_label"], ["age"], ["gender"], ["occupation_id", "gender"]],
        "_label", "age", "gender", "occupation_id",
    ).agg(
        F.count(F.lit(1)).alias("count"),
        F.count("_label").alias("_labelled"),
        F.grouping_id("_label", "age", "gender", "occupation_id").alias("_set"),
    )
    # grouping_id bit order: _label=8, age=4, gender=2, occupation_id=1 (a set bit means rolled up).
    user_rows = user_sets.select(
        F.when(F.col("_set") == 0b0111, "users_by_occupation")
        .when(F.col("_set") == 0b1011, "users_by_age")
        .when(F.col("_set") == 0b1101, "users_by_gender")
        .otherwise("users_by_occupation_gender")
        .alias("result"),
        F.when(F.col("_set") == 0b0111, F.col("_label"))
        .when(F.col("_set") == 0b1011, F.col("age").cast("string"))
        .when(F.col("_set") == 0b1101, F.col("gender"))
        .otherwise(F.col("occupation_id").cast("string"))
        .alias("key_1"),
        F.when(F.col("_set") == 0b1100, F.col("gender")).alias("key_2"),
        "count",
        "_set",
        "_labelled",
    )
    # Users whose code matches no occupation form no occupation group.
    user_rows = user_rows.where((F.col("_set") != 0b0111) | (F.col("_labelled") > 0)).drop("_set", "_labelled")

    parsed = parse_movies(t.movies)
    by_year = count_by(parsed, ["year"]).select(
        F.lit("movies_by_year").alias("result"),
        F.col("year").cast("string").alias("key_1"),
        F.lit(None).cast("string").alias("key_2"),
        "count",
    )
    genre_sets = (
        explode_genres(parsed, "year")
        .groupingSets([["genre"], ["year", "genre"]], "year", "genre")
        .agg(F.count(F.lit(1)).alias("count"), F.grouping_id("year", "genre").alias("_set"))
    )
    genre_rows = genre_sets.select(
        F.when(F.col("_set") == 0b10, "movies_by_genre").otherwise("movies_by_year_genre").alias("result"),
        F.when(F.col("_set") == 0b10, F.col("genre")).otherwise(F.col("year").cast("string")).alias("key_1"),
        F.when(F.col("_set") == 0, F.col("genre")).alias("key_2"),
        "count",
    )
    return user_rows.unionByName(by_year).unionByName(genre_rows)


USERS_BY_OCCUPATION_SQL = """
SELECT o.occupation, count(*) AS count FROM users u JOIN occupations o ON u.occupation_id = o.occupation_id
GROUP BY o.occupation ORDER BY count DESC
"""
USERS_BY_AGE_SQL = "SELECT age, count(*) AS count FROM users GROUP BY age ORDER BY count DESC"
USERS_BY_GENDER_SQL = "SELECT gender, count(*) AS count FROM users GROUP BY gender ORDER BY count DESC"
USERS_BY_OCCUPATION_GENDER_SQL = """
SELECT occupation_id, gender, count(*) AS count FROM users GROUP BY occupation_id, gender ORDER BY count DESC
"""
MOVIES_BY_YEAR_SQL = RELATIONS_SQL + "SELECT year, count(*) AS count FROM movies_parsed GROUP BY year ORDER BY count DESC"
MOVIES_BY_GENRE_SQL = RELATIONS_SQL + "SELECT genre, count(*) AS count FROM movie_genres GROUP BY genre ORDER BY count DESC"
MOVIES_BY_YEAR_GENRE_SQL = RELATIONS_SQL + """
SELECT year, genre, count(*) AS count FROM movie_genres GROUP BY year, genre ORDER BY count DESC
"""

CATALOGUE_COUNTS_SQL = RELATIONS_SQL + """
SELECT 'users_by_occupation' AS result, o.occupation AS key_1, NULL::VARCHAR AS key_2, count(*) AS count
FROM users u JOIN occupations o ON u.occupation_id = o.occupation_id GROUP BY o.occupation
UNION ALL
SELECT 'users_by_age', CAST(age AS VARCHAR), NULL, count(*) FROM users GROUP BY age
UNION ALL
SELECT 'users_by_gender', gender, NULL, count(*) FROM users GROUP BY gender
UNION ALL
SELECT 'users_by_occupation_gender', CAST(occupation_id AS VARCHAR), gender, count(*) FROM users
GROUP BY occupation_id, gender
UNION ALL
SELECT 'movies_by_year', CAST(year AS VARCHAR), NULL, count(*) FROM movies_parsed GROUP BY year
UNION ALL
SELECT 'movies_by_genre', genre, NULL, count(*) FROM movie_genres GROUP BY genre
UNION ALL
SELECT 'movies_by_year_genre', CAST(year AS VARCHAR), genre, count(*) FROM movie_genres GROUP BY year, genre
"""
