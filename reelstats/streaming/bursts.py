"""Alerts for movies that suddenly get many ratings.

A movie's state is one small row per day, kept for as long as a later day is
measured against it.  Ratings themselves are summed up before they meet this
state, so a movie with a large share of all ratings is no burden on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.streaming.publish import run_until_caught_up
from reelstats.tables import RATINGS_SCHEMA, RatingTables
from reelstats.versions import all_batches, current_snapshot, merge_into, write_version

USUAL_DAYS = 28
LEAST = 5
TIMES_USUAL = 3.0
#: How many seconds behind the newest rating a repeated row may arrive and still be told as one.
REPEATED_WITHIN = 3_600
ALERTS = "movie_id long, day date, raised_at timestamp, usual_per_day double"
_DAY, _MINUTE = 86_400, 60


def _merge_days(usual_days: int):
    """Merge delivered counts (movie_id, day, new) into the stored days of the same movies.

    A row holds the day's ratings in the last delivery (`new`) and before it
    (`old`), those of the `usual_days` before the day (`past`) and the movie's
    first day.  Days without news that no later day looks back to are left out.
    """

    def merge(stored: DataFrame | None, delivered: DataFrame) -> DataFrame:
        none = F.lit(0).cast("long")
        rows = delivered.select("movie_id", "day", "new", none.alias("old"), F.col("day").alias("first_day"))
        if stored is not None:
            rows = rows.unionByName(stored.select("movie_id", "day", none.alias("new"), (F.col("old") + F.col("new")).alias("old"), "first_day"))
        days = rows.groupBy("movie_id", "day").agg(F.sum("new").alias("new"), F.sum("old").alias("old"), F.min("first_day").alias("first_day"))
        movie = Window.partitionBy("movie_id")
        before = movie.orderBy("day").rangeBetween(-usual_days, -1)
        return days.select(
            "movie_id", "day", "new", "old", F.min("first_day").over(movie).alias("first_day"),
            F.coalesce(F.sum(F.col("new") + F.col("old")).over(before), none).alias("past"), F.max("day").over(movie).alias("last_day"),
        ).where((F.col("new") > 0) | (F.col("day") >= F.col("last_day") - usual_days)).drop("last_day")

    return merge


def _only_new(batch: DataFrame, recent_dir: str, batch_id: int) -> DataFrame:
    """The different rows of a batch that no earlier one brought.

    Rows arrive in order of time, so only the newest ones can come again.
    These are stored with each batch, and older rows of later batches are
    left out.  The rest of a delivery needs no state.
    """
    columns, at = RATINGS_SCHEMA.names, F.unix_micros("ingested_at")
    recent = current_snapshot(batch.sparkSession, recent_dir, batch_id)
    rows = batch.select(*columns, F.lit(False).alias("seen"))
    if recent is not None:
        start = recent.agg(F.max(at)).first()[0] - REPEATED_WITHIN * 1_000_000
        rows = rows.where(at >= start).unionByName(recent.select(*columns, F.lit(True).alias("seen")))
    newest = rows.agg(F.max(at)).first()[0]
    if newest is not None:
        last = rows.where(at >= newest - REPEATED_WITHIN * 1_000_000).select(*columns).distinct()
        write_version(last, recent_dir, batch_id)
    return rows.groupBy(*columns).agg(F.bool_or("seen").alias("seen")).where("not seen").drop("seen")


def _reached(counts: DataFrame, keys: list[str], at: str, place: str) -> DataFrame:
    """Per group, the first row in order of `at` by which `counts.n` adds up to `place`, which is left as what that row must give."""
    so_far = F.sum("n").over(Window.partitionBy(*keys).orderBy(at))
    left = F.col(place) - (F.col("so_far") - F.col("n"))
    return counts.withColumn("so_far", so_far).where(left.between(1, F.col("n"))).withColumn(place, left).drop("so_far", "n")


def rating_bursts_stream(
    stream: DataFrame, t: RatingTables, out_dir: str, checkpoint_dir: str,
    usual_days: int = USUAL_DAYS, least: int = LEAST, times_usual: float = TIMES_USUAL,
) -> DataFrame:
    """Days on which a movie gets far more ratings than usual: `movie_id, day, raised_at, usual_per_day`.

    An alert is raised by the rating with which a UTC day of arrival has at
    least `least` ratings of the movie and `times_usual` times its daily mean
    over the `usual_days` before.  A movie's first `usual_days` days raise none.
    Rows equal in all columns count once; rows without a movie or an arrival
    time don't count.

    Ratings must arrive in order of `ingested_at` from batch to batch.  Inside
    a batch any order will do, and how many ratings a batch brings changes
    nothing.  Each alert is published once, with the batch that raises it.  A
    batch that is run again finds the state before it and raises the same.
    """
    seconds = F.unix_seconds("ingested_at")
    known = stream.where(F.col("movie_id").isNotNull() & F.col("ingested_at").isNotNull())

    def publish(batch: DataFrame, batch_id: int) -> None:
        day, minute = F.floor(seconds / _DAY).cast("int"), F.floor(seconds / _MINUTE)
        arrived = _only_new(batch, f"{out_dir}/recent", batch_id).groupBy("movie_id", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
        arrived = arrived.select("movie_id", day.alias("day"), minute.alias("minute"), "ingested_at", "n").persist()
        if arrived.isEmpty():
            arrived.unpersist()
            return
        news = arrived.groupBy("movie_id", "day").agg(F.sum("n").alias("new"))
        days = merge_into(f"{out_dir}/days", news, _merge_days(usual_days), "movie_id", batch_id)

        usual = F.col("past") / usual_days
        needed = F.greatest(F.lit(least), F.ceil(F.col("past") * times_usual / usual_days))
        bursts = days.where(F.col("day") >= F.col("first_day") + usual_days).select(
            "movie_id", "day", usual.alias("usual_per_day"), (needed - F.col("old")).alias("place"), "new"
        ).where(F.col("place").between(1, F.col("new"))).drop("new")
        # The minute first, then the moment in it: no task orders all arrivals of a busy day.
        # Days of movies without news still show their last delivery; they find no arrivals here.
        minutes = arrived.groupBy("movie_id", "day", "minute").agg(F.sum("n").alias("n")).join(bursts, ["movie_id", "day"])
        minutes = _reached(minutes, ["movie_id", "day"], "minute", "place")
        moments = _reached(arrived.join(minutes, ["movie_id", "day", "minute"]), ["movie_id", "day"], "ingested_at", "place")
        alerts = moments.select("movie_id", F.date_from_unix_date("day").alias("day"), F.col("ingested_at").alias("raised_at"), "usual_per_day")
        write_version(alerts, f"{out_dir}/alerts", batch_id)
        arrived.unpersist()

    run_until_caught_up(known, publish, checkpoint_dir, "append")
    alerts = all_batches(t.spark, f"{out_dir}/alerts")
    return t.spark.createDataFrame([], ALERTS) if alerts is None else alerts
