"""Who the raters are: signup cohorts and segments of taste."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.titles import split_genres
from reelstats.plans.relations import MIN_GROUP_SUPPORT
from reelstats.tables import RatingTables, read_table, reads_tables

SECONDS_PER_DAY = 86_400
#: Days without a rating after which a user counts as gone.
QUIET_DAYS = 180


def _month(seconds: str) -> Column:
    """First day of the UTC month of a time in epoch seconds."""
    at = F.col(seconds)
    day = (at - F.pmod(at, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY
    return F.trunc(F.date_from_unix_date(day.cast("int")), "month")


def signup_cohort_activity(registrations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per signup month, how many of its users rate in each later month.

    Ratings are first reduced to a user's last rating time in each month: the
    month counts if that time is not before the signup.
    """
    signups = registrations.where(F.col("registered_at").isNotNull()).select(
        "user_id", "registered_at", _month("registered_at").alias("cohort_month")
    ).distinct()
    sizes = signups.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("users"))
    timed = ratings.where(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
    months = timed.groupBy("user_id", _month("rated_at").alias("month")).agg(F.max("rated_at").alias("last_rated_at"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        months.join(signups, "user_id")
        .where(F.col("last_rated_at") >= F.col("registered_at"))
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "users", "active_users", (F.col("active_users") / F.col("users")).alias("retention")
    )


def run_signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of the signup cohorts of `data_dir`."""
    return signup_cohort_activity(read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "ratings"))


def rater_survival(registrations: DataFrame, ratings: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Share of users who still rate n months of 30 days after registering (a Kaplan-Meier estimate).

    A user is followed from the registration to the last rating after it.
    Users whose last activity lies more than `quiet_days` before the newest
    rating have stopped.  The others may yet return: they count as at risk for
    as long as they were followed, and never as lost.

    Only a user's newest rating matters: if it isn't after the registration,
    none is.  What is summed up in order is one row per month.
    """
    newest = ratings.agg(F.max("rated_at")).scalar()
    last = ratings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("rated_at").alias("last_rated_at"))
    users = registrations.where(F.col("registered_at").isNotNull()).select("user_id", "registered_at").distinct().join(last, "user_id", "left")
    seen = F.greatest("registered_at", "last_rated_at")
    month = F.floor((seen - F.col("registered_at")) / (30 * SECONDS_PER_DAY))
    stopped = F.count_if(newest - seen > quiet_days * SECONDS_PER_DAY)
    months = users.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("users"), stopped.alias("stopped"))
    in_order = Window.orderBy("month")
    counted = months.withColumn("at_risk", F.sum("users").over(in_order.rowsBetween(0, Window.unboundedFollowing)))
    surviving = F.product(1 - F.col("stopped") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return counted.select("month", "at_risk", "stopped", surviving.alias("surviving"))


def run_rater_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival of the registered users of `data_dir` as raters."""
    return rater_survival(read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "ratings"))


def genre_profiles(t: RatingTables, min_count: int = MIN_GROUP_SUPPORT) -> DataFrame:
    """`user_id, profile`: each genre's share of the user's ratings, for users with at least `min_count` of them.

    The list of genres is collected: it is the catalogue's fixed vocabulary.
    """
    genres = t.movies.select("movie_id", F.explode(split_genres("raw_genres")).alias("genre")).where(F.col("genre") != "")
    names = [row.genre for row in genres.select("genre").distinct().orderBy("genre").collect()]
    pieces = genres.groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    rated = t.ratings.where(F.col("user_id").isNotNull()).select("user_id", "movie_id").join(pieces, "movie_id")
    counts = rated.select("user_id", F.explode("genres").alias("genre")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col("genre") == name).alias(f"g{i}") for i, name in enumerate(names)]
    )
    shares = F.array(*[F.col(f"g{i}") / F.col("total") for i in range(len(names))])
    return counts.where(F.col("total") >= min_count).select("user_id", shares.alias("profile"))


@reads_tables
def taste_segments(t: RatingTables, k: int = 8, seed: int = 42, attempts: int = 5) -> DataFrame:
    """Users in `k` segments of similar genre profiles, found by k-means.

    With no more than `k` distinct profiles, each is a segment.  A start that
    leaves a segment without members is tried again with another seed.
    """
    profiles = genre_profiles(t).checkpoint()
    distinct = profiles.select("profile").distinct().limit(k + 1).collect()
    if len(distinct) <= k:
        segment = F.array_position(F.lit([]).cast("array<array<double>>"), F.col("profile"))
        if distinct:
            known = F.array(*[F.array(*map(F.lit, row.profile)) for row in sorted(distinct)])
            segment = F.array_position(known, F.col("profile"))
        return profiles.select("user_id", (segment - 1).cast("int").alias("segment"))
    vectors = profiles.select("user_id", array_to_vector("profile").alias("features"))
    for attempt in range(attempts):
        model = KMeans(k=k, seed=seed + attempt, maxIter=100, tol=1e-5, predictionCol="segment").fit(vectors)
        if len(model.clusterCenters()) == k and min(model.summary.clusterSizes) > 0:
            return model.transform(vectors).select("user_id", "segment")
    raise RuntimeError(f"no start of {attempts} filled all {k} segments")


SIGNUP_COHORT_ACTIVITY_SQL = """
WITH s AS (SELECT DISTINCT user_id, registered_at, CAST(date_trunc('month', to_timestamp(registered_at) AT TIME ZONE 'UTC') AS DATE) AS cohort_month
           FROM registrations WHERE registered_at IS NOT NULL),
a AS (SELECT DISTINCT cohort_month, user_id,
             date_diff('month', cohort_month, CAST(to_timestamp(rated_at) AT TIME ZONE 'UTC' AS DATE)) AS months_since
      FROM s JOIN ratings USING (user_id) WHERE rated_at >= registered_at),
n AS (SELECT cohort_month, count(*) AS users FROM s GROUP BY cohort_month)
SELECT cohort_month, months_since, users, count(*) AS active_users, count(*)::DOUBLE / users AS retention
FROM a JOIN n USING (cohort_month) GROUP BY cohort_month, months_since, users
"""
