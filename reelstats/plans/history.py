"""Ratings in the order they were given: means known at the time, sittings, and lasting shifts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.tables import RatingTables, reads_tables

SECONDS_PER_DAY = 86_400
#: A pause longer than this ends a sitting.
SESSION_GAP_SECONDS = 30 * 60
#: Rating rows that one task puts in order, give or take a user.
ROWS_PER_TASK = 1_000_000
#: Ratings on each side of a change point, at least.
MIN_SIDE = 5
#: How many times the variance of the ratings a change must explain.
MIN_GAIN = 12.0


@reads_tables
def rating_with_prior_mean(t: RatingTables) -> DataFrame:
    """Every rating row with its movie's mean and number of ratings at all earlier times.

    Rows of the same second don't see each other, and later ratings never
    change earlier rows, so a model may be trained on the result.  Rows without
    a movie or a time see no ratings, and no row sees them.

    A movie's past is its earlier days, which are added up first, and the
    earlier seconds of the same day.  So no task sorts more than a movie's day,
    however popular the movie, and the rating rows are shuffled once.
    """
    day = F.floor(F.col("rated_at") / SECONDS_PER_DAY).alias("day")
    rows = t.ratings.select("*", day)
    known = rows.where(F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull())
    days = known.groupBy("movie_id", "day").agg(F.count("rating").alias("votes"), F.sum("rating").alias("stars"))
    earlier_days = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "movie_id", "day", F.sum("votes").over(earlier_days).alias("votes_before"), F.sum("stars").over(earlier_days).alias("stars_before")
    )
    same_day = Window.partitionBy("movie_id", "day").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    timed = rows.withColumn("votes", F.count("rating").over(same_day)).withColumn("stars", F.sum("rating").over(same_day))
    # Keys match nulls with nothing, so rows without a movie or time keep no history at all.
    joined = timed.join(days.withColumn("dated", F.lit(True)), ["movie_id", "day"], "left")
    total = lambda part: F.when(F.col("dated"), F.coalesce(part, F.lit(0)) + F.coalesce(f"{part}_before", F.lit(0))).otherwise(0)
    votes, stars = total("votes"), total("stars")
    return joined.select(
        *t.ratings.columns, votes.alias("prior_votes"), F.try_divide(stars.cast("double"), votes).alias("prior_mean")
    )


@reads_tables
def rating_sessions(t: RatingTables, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sittings in which a user rates with pauses of at most `gap_seconds`.

    Repeated rows count once; rows without a user or time are ignored.  All
    steps need a user's rows together, so these are shuffled once, into as many
    parts as keep a task's share of the rows the same in larger tables.
    """
    known = t.ratings.where(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
    rows = known.repartition(t.ratings.count() // ROWS_PER_TASK + 1, "user_id").distinct()
    in_order = Window.partitionBy("user_id").orderBy("rated_at")
    starts = F.coalesce(F.col("rated_at") - F.lag("rated_at").over(in_order) > gap_seconds, F.lit(True))
    session = F.count_if("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    sessions = rows.withColumn("starts", starts).withColumn("session", session).groupBy("user_id", "session").agg(
        F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at"),
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("movie_id").alias("movies"),
    )
    pace = F.try_divide(F.col("ended_at") - F.col("started_at"), F.col("ratings") - 1)
    return sessions.select("user_id", "started_at", "ended_at", "ratings", "movies", pace.alias("seconds_per_rating"))


def change_points(days: np.ndarray, votes: np.ndarray, stars: np.ndarray, squares: np.ndarray, min_gain: float = MIN_GAIN) -> list[tuple[int, float, float]]:
    """(day, mean before, mean after) for each lasting shift in a series of daily totals.

    A period is cut where that explains most of the spread of its ratings, and
    both parts are then searched alike.  Running totals give every possible cut
    of a period at once.
    """
    totals = [np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)]) for values in (votes, stars, squares)]
    cuts, periods = [0, len(days)], [(0, len(days))]
    while periods:
        start, end = periods.pop()
        n, total, square = (values[end] - values[start] for values in totals)
        before = totals[0][start + 1 : end] - totals[0][start]
        after = n - before
        possible = np.flatnonzero((before >= MIN_SIDE) & (after >= MIN_SIDE))
        if not len(possible):
            continue
        before, after = before[possible], after[possible]
        stars_before = totals[1][start + 1 : end][possible] - totals[1][start]
        gains = before * after / n * (stars_before / before - (total - stars_before) / after) ** 2
        # Equal gains differ by rounding only; the earliest day wins.
        best = int(np.argmax(gains >= gains.max() * (1 - 1e-9)))
        if gains[best] > 1e-9 and gains[best] >= min_gain * (square / n - (total / n) ** 2) * (1 - 1e-9):
            cut = start + 1 + int(possible[best])
            cuts.append(cut)
            periods += [(start, cut), (cut, end)]
    cuts.sort()
    means = [(totals[1][b] - totals[1][a]) / (totals[0][b] - totals[0][a]) for a, b in zip(cuts, cuts[1:])] if len(cuts) > 2 else []
    return [(int(days[cut]), float(a), float(b)) for cut, a, b in zip(cuts[1:-1], means, means[1:])]


def _find_changes(min_gain: float):
    shift = pa.struct([("day", pa.int32()), ("mean_before", pa.float64()), ("mean_after", pa.float64())])

    def find(series: pa.Array) -> pa.Array:
        found = []
        for movie in series:
            columns = (movie.values.field(name).to_numpy() for name in ("day", "votes", "stars", "squares"))
            found.append([dict(zip(("day", "mean_before", "mean_after"), change)) for change in change_points(*columns, min_gain)])
        return pa.array(found, pa.list_(shift))

    return F.arrow_udf(find, "array<struct<day: int, mean_before: double, mean_after: double>>")


@reads_tables
def reception_change_points(t: RatingTables, min_gain: float = MIN_GAIN) -> DataFrame:
    """Days on which a movie's mean rating shifts lastingly, with the means on both sides.

    Ratings are added up per movie and day first, so a movie's series is as
    long as its days, not its ratings.
    """
    known = t.ratings.dropna(subset=["movie_id", "rating", "rated_at"])
    day = F.floor(F.col("rated_at") / SECONDS_PER_DAY).cast("int")
    stars = F.col("rating").cast("long")
    days = known.groupBy("movie_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("votes"), F.sum(stars).alias("stars"), F.sum(stars * stars).alias("squares")
    )
    series = days.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "votes", "stars", "squares"))).alias("series"), F.sum("votes").alias("all_votes")
    )
    changes = series.where(F.col("all_votes") >= 2 * MIN_SIDE).select("movie_id", F.explode(_find_changes(min_gain)("series")).alias("change"))
    return changes.select("movie_id", F.date_from_unix_date("change.day").alias("changed_on"), "change.mean_before", "change.mean_after")


RATING_WITH_PRIOR_MEAN_SQL = """
SELECT r.*, CASE WHEN movie_id IS NULL OR rated_at IS NULL THEN 0 ELSE count(rating) OVER prior END AS prior_votes,
       CASE WHEN movie_id IS NULL OR rated_at IS NULL THEN NULL ELSE sum(rating) OVER prior / nullif(count(rating) OVER prior, 0)::DOUBLE END AS prior_mean
FROM ratings r
WINDOW prior AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RATING_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL),
g AS (SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 1800, true) AS starts FROM r),
s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM g)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS ratings, count(DISTINCT movie_id) AS movies,
       CASE WHEN count(*) > 1 THEN (max(rated_at) - min(rated_at)) / (count(*) - 1)::DOUBLE END AS seconds_per_rating
FROM s GROUP BY user_id, session
"""
