"""The four input tables and how to load them."""

from __future__ import annotations

import dataclasses
import functools
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation_id", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("raw_title", T.StringType()),
        T.StructField("raw_genres", T.StringType()),
    ]
)

OCCUPATIONS_SCHEMA = T.StructType(
    [
        T.StructField("occupation_id", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
    ]
)

RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RATING_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

REGISTRATIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("registered_at", T.LongType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "users": USERS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "occupations": OCCUPATIONS_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "rating_events": RATING_EVENTS_SCHEMA,
    "registrations": REGISTRATIONS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with the table's declared schema.

    Declaring the schema (instead of inferring it) keeps column types fixed
    whatever the files hold, and lets the scan prune columns and push filters.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class RatingTables:
    """The four inputs every analysis reads.

    `segments`, when set, is a stored table of rating statistics per
    (occupation, gender, age, movie_id) for supported movies (see
    `plans.relations.segment_stats`).  Jobs that publish many results set it
    once so every ranking and share is derived from it instead of joining
    and shuffling the ratings again.
    """

    ratings: DataFrame
    users: DataFrame
    movies: DataFrame
    occupations: DataFrame
    segments: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RatingTables":
        return cls(
            ratings=read_table(spark, data_dir, "ratings"),
            users=read_table(spark, data_dir, "users"),
            movies=read_table(spark, data_dir, "movies"),
            occupations=read_table(spark, data_dir, "occupations"),
        )

    def with_segments(self, segments: DataFrame) -> "RatingTables":
        return dataclasses.replace(self, segments=segments)

    @property
    def spark(self) -> SparkSession:
        return self.ratings.sparkSession


def reads_tables(query):
    """Give a query over `RatingTables` a `from_dir(spark, data_dir)` form.

    The query keeps its DataFrame signature for composition and tests; the
    attached function loads the four tables from a folder of parquet files
    and runs the query with its default parameters.
    """

    @functools.wraps(query)
    def from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
        return query(RatingTables.load(spark, data_dir))

    query.from_dir = from_dir
    return query
