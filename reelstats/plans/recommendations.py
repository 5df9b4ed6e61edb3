"""Movies to recommend to each user, learned from past ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.plans.prediction import numbered
from reelstats.tables import RatingTables, reads_tables

#: 2004-07-01 00:00 UTC: only ratings given before this are known.
KNOWN_BEFORE = 1_088_640_000


@reads_tables
def recommend_movies_per_user(t: RatingTables, k: int = 10, known_before: int = KNOWN_BEFORE) -> DataFrame:
    """Each known user's `k` most rated catalogued movies that the user has not rated.

    Ratings in these tables follow a movie's popularity, not personal taste:
    the factor model predicts no better than plain user and movie means.

    Movies get their place in the chart once.  Going through a user's rated
    movies by place, the i-th (from 0) has `place - i` unrated ones before it,
    so only those with fewer than `k` matter, and the user's list follows from
    their places.  No user is joined to movies that are not recommended.
    """
    known = t.ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & (F.col("rated_at") < known_before))
    votes = known.groupBy("movie_id").agg(F.count(F.lit(1)).alias("votes")).join(t.movies.select("movie_id"), "movie_id")
    chart = numbered(votes.orderBy(F.desc("votes"), "movie_id"), "place").select("movie_id", "place")
    rated = known.select("user_id", "movie_id").distinct().join(chart, "movie_id", "left")
    by_place = Window.partitionBy("user_id").orderBy(F.asc_nulls_last("place"))
    unrated_before = F.col("place") - (F.row_number().over(by_place) - 1)
    skipped = (
        rated.withColumn("unrated_before", unrated_before)
        .groupBy("user_id")
        .agg(F.collect_list(F.when(F.col("unrated_before") < k, F.col("place"))).alias("skipped"))
    )
    places = F.array_except(F.sequence(F.lit(0), F.size("skipped") + (k - 1)), F.col("skipped"))
    listed = skipped.select("user_id", F.posexplode(places).alias("at", "place"))
    return listed.join(chart, "place").select("user_id", (F.col("at") + 1).alias("rank"), "movie_id")
