"""Movies ranked by which of two the same user rates higher."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.plans.deliveries import merge_current
from reelstats.plans.relations import MIN_MOVIE_SUPPORT
from reelstats.tables import RatingTables, reads_tables
from reelstats.workspace import new_output_dir

#: How far a score may be from the exact solution.
ACCURACY = 1e-5
#: Parts into which the ratings are dealt by user.
PARTS = 64


def _by_user(pairs: DataFrame) -> DataFrame:
    """`pairs`, stored so that sums per user and joins on the user need no shuffle."""
    name = f"current_ratings_{uuid.uuid4().hex}"
    dealt = pairs.repartition(PARTS, "user_id").write.bucketBy(PARTS, "user_id").sortBy("user_id")
    dealt.option("path", new_output_dir(pairs.sparkSession, "current-ratings")).saveAsTable(name)
    return pairs.sparkSession.table(name)


def _product(pairs: DataFrame, vector: DataFrame, pull: float) -> DataFrame:
    """(movie_id, product): the score equations' left side for `vector` (movie_id, raters, direction).

    Comparisons of a user's n movies, each weighing 1/n, add up to the
    differences between the movies and the user's mean, so no pair is formed.
    `vector` has two numbers for each movie and goes to the ratings, which stay where they are.
    """
    known = pairs.join(F.broadcast(vector.select("movie_id", "direction")), "movie_id")
    means = known.groupBy("user_id").agg(F.avg("direction").alias("user_mean"))
    drawn = pairs.join(means, "user_id").groupBy("movie_id").agg(F.sum("user_mean").alias("drawn"))
    return vector.join(drawn, "movie_id").withColumn("product", (F.col("raters") + pull) * F.col("direction") - F.col("drawn"))


@reads_tables
def preference_ranking(t: RatingTables, pull: float = MIN_MOVIE_SUPPORT) -> DataFrame:
    """Every movie's `preference`, 0.5 being neutral, from comparisons within each user's current ratings.

    A comparison says 1, 0 or -1 for a higher, equal or lower rating, whatever
    the stars, so strict and generous raters count alike.  Scores are the
    least-squares fit of these differences; `pull` draws movies with few
    comparisons towards neutral.  They are found by conjugate gradients, whose
    steps need one sum per user and one per movie.  The remaining error of the
    equations, divided by `pull`, bounds that of the scores.
    """
    pairs = _by_user(merge_current(None, t.ratings).select("user_id", "movie_id", "rating"))
    levels = pairs.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("user_id")
    below = F.sum("n").over(own.orderBy("rating"))
    rated = F.sum("n").over(own)
    # Movies below minus movies above, of all that the user rated.
    wins = levels.select("user_id", "rating", ((2 * below - F.col("n") - rated) / rated).alias("wins"))
    zero = F.lit(0.0)
    state = pairs.join(wins, ["user_id", "rating"]).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"), F.sum("wins").alias("residual")
    ).select("movie_id", "raters", zero.alias("score"), "residual", (F.col("residual") / (F.col("raters") + pull)).alias("direction")).checkpoint()

    scaled = F.col("residual") * F.col("residual") / (F.col("raters") + pull)
    sums = [F.sum(F.col("residual") * F.col("residual")).alias("error"), F.sum(scaled).alias("scaled")]
    now = state.agg(*sums).first()
    while (now["error"] or 0.0) ** 0.5 > ACCURACY * pull:
        ahead = _product(pairs, state, pull).checkpoint()
        length = now["scaled"] / ahead.agg(F.sum(F.col("direction") * F.col("product"))).first()[0]
        moved = ahead.select(
            "movie_id", "raters", (F.col("score") + length * F.col("direction")).alias("score"),
            (F.col("residual") - length * F.col("product")).alias("residual"), "direction",
        )
        before, now = now, moved.agg(*sums).first()
        turned = F.col("residual") / (F.col("raters") + pull) + now["scaled"] / before["scaled"] * F.col("direction")
        state = moved.withColumn("direction", turned)
    return state.select("movie_id", "raters", ((1 + F.col("score")) / 2).alias("preference")).orderBy(F.desc("preference"), "movie_id")
