"""Small hand-made tables for edge-case tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from reelstats.tables import MOVIES_SCHEMA, OCCUPATIONS_SCHEMA, RATINGS_SCHEMA, USERS_SCHEMA, RatingTables

BASE_TIME = datetime.datetime(2003, 1, 1, 12, 0, 0)

# Made-up occupation lookup for the tests; two labels are the ones the contrasts name.
OCCUPATIONS = [(0, "other"), (1, "academic/educator"), (2, "artist"), (4, "college/grad student")]


def ratings_df(spark: SparkSession, rows) -> DataFrame:
    """`rows` of (user_id, movie_id, rating) or full five-column tuples."""
    full = []
    for i, row in enumerate(rows):
        if len(row) == 3:
            row = (*row, 1_041_379_200 + i, BASE_TIME + datetime.timedelta(seconds=i))
        full.append(row)
    return spark.createDataFrame(full, RATINGS_SCHEMA)


def make_tables(spark: SparkSession, ratings=(), users=(), movies=(), occupations=OCCUPATIONS) -> RatingTables:
    return RatingTables(
        ratings=ratings_df(spark, ratings),
        users=spark.createDataFrame(list(users), USERS_SCHEMA),
        movies=spark.createDataFrame(list(movies), MOVIES_SCHEMA),
        occupations=spark.createDataFrame(list(occupations), OCCUPATIONS_SCHEMA),
    )


def user(user_id, gender="M", age=25, occupation_id=0, zip_code="12345"):
    return (user_id, gender, age, occupation_id, zip_code)
