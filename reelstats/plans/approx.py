"""Approximate statistics: distinct raters, rating quantiles and heavy hitters.

Distinct counts use Spark's mergeable HyperLogLog sketches, which are built per
task and merged after the shuffle, so memory per group stays fixed however many
rows it has.  The others need only counters, which are smaller still.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.stats import count_by
from reelstats.plans.relations import MIN_MOVIE_SUPPORT, users_named
from reelstats.tables import RatingTables, reads_tables

# Log2 of the sketch's slots: a relative standard deviation of 0.8% keeps 10% error beyond ten sigma.
DISTINCT_LOG_SLOTS = 14
# A heavy hitter holds at least this share of all rating rows.
HEAVY_SHARE = 0.01


@reads_tables
def approx_distinct_raters_per_movie(t: RatingTables, log_slots: int = DISTINCT_LOG_SLOTS) -> DataFrame:
    """Estimated number of distinct raters of every movie id in the ratings.

    The sketch of a movie with few raters stays as small as their list.
    """
    rated = t.ratings.where(F.col("movie_id").isNotNull())
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_slots)))
    return rated.groupBy("movie_id").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("raters_estimate"))


@reads_tables
def approx_rating_quantiles_by_age(t: RatingTables) -> DataFrame:
    """Median and 90th-percentile stars per age code over supported ratings.

    Ratings take few values, so rows are counted per age, movie and value in
    one pass, and the ranks follow from the counts.  No sketch is as small,
    and nothing is estimated.  Rows of unknown raters only count towards
    their movie's support.
    """
    raters = users_named(t).select("user_id", "age", F.lit(True).alias("_matched"))
    rated = t.ratings.where(F.col("user_id").isNotNull()).select("user_id", "movie_id", "rating")
    counts = rated.join(raters, "user_id", "left").groupBy("age", "movie_id", "rating", "_matched").agg(F.count(F.lit(1)).alias("n"))
    support = F.sum("n").over(Window.partitionBy("movie_id"))
    counted = counts.withColumn("_support", support).where(
        (F.col("_support") >= MIN_MOVIE_SUPPORT) & F.col("_matched") & F.col("rating").isNotNull()
    )
    of_age = Window.partitionBy("age")
    ranked = counted.groupBy("age", "rating").agg(F.sum("n").alias("n")).select(
        "age", "rating", (F.sum("n").over(of_age.orderBy("rating")) / F.sum("n").over(of_age)).alias("_rank")
    )
    return ranked.groupBy("age").agg(
        F.min(F.when(F.col("_rank") >= 0.5, F.col("rating"))).alias("median_rating"),
        F.min(F.when(F.col("_rank") >= 0.9, F.col("rating"))).alias("p90_rating"),
    )


@reads_tables
def approx_most_rated_movies(t: RatingTables, share: float = HEAVY_SHARE) -> DataFrame:
    """Movies holding at least `share` of all rating rows, with their row counts.

    The per-movie counts are exact: partial aggregation keeps one counter per
    movie and task, which is smaller than any sketch accurate enough here.
    The threshold comes from a row count of the table, which Spark answers
    from the parquet footers.
    """
    per_movie = count_by(t.ratings, ["movie_id"], name="votes")
    total = t.ratings.agg(F.count(F.lit(1))).scalar()
    return per_movie.where(F.col("movie_id").isNotNull() & (F.col("votes") >= F.lit(share) * total)).select(
        "movie_id", F.col("votes").cast("double").alias("votes_estimate")
    )
