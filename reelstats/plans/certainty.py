"""How sure results are: places in a ranking, and gaps between audiences."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.plans.relations import MIN_GROUP_SUPPORT, dealt_by_segment, rating_parts, ratings_users
from reelstats.tables import RatingTables, reads_tables

#: Times that a ranking is repeated; probabilities are then off by 0.016 on average at most.
REPEATS = 1_000
#: Movies whose repeats a task holds at a time.
_BLOCK = 256
#: Share of the gaps called significant that may be due to chance.
FALSE_DISCOVERIES = 0.05

#: Contrast, and what tells its first and its second group.
CONTRASTS = {
    "gender": ("gender = 'F'", "gender = 'M'"),
    "age": ("age <= 18", "age > 18"),
    "study": ("occupation = 'college/grad student'", "occupation = 'academic/educator'"),
}


def redrawn_means(occupation: str, movie_id: int, stars: list, counts: list, repeats: int, least: int) -> np.ndarray:
    """A movie's mean rating in each repeat; NaN where it gets fewer than `least` votes, -inf where none has stars.

    How often a vote is drawn again follows a Poisson distribution.  The seed
    comes from the keys, so a repeated task draws the same.
    """
    drawn = np.random.default_rng([zlib.crc32(occupation.encode()), movie_id % 2**64]).poisson(np.array(counts)[:, None], (len(counts), repeats))
    rated = np.array([star is not None for star in stars])
    values = np.array([star or 0 for star in stars], float)
    n = drawn[rated].sum(axis=0)
    means = np.where(n > 0, values @ drawn / np.maximum(n, 1), -np.inf)
    return np.where(drawn.sum(axis=0) >= least, means, np.nan)


def _leaders(k: int, repeats: int, least: int):
    """For rows sorted by occupation and then by who wins a tie: each repeat's `k` best movies of the task."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occupation, best, ids = None, np.empty((0, repeats)), np.empty((0, repeats), np.int64)

        def result() -> pa.RecordBatch:
            place, repeat = np.nonzero(~np.isnan(best))
            return pa.RecordBatch.from_pydict(
                {"occupation": [occupation] * len(place), "repeat": repeat.astype(np.int32), "movie_id": ids[place, repeat], "mean": best[place, repeat]}
            )

        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                rows = batch.slice(at, _BLOCK).to_pylist()
                for name in dict.fromkeys(row["occupation"] for row in rows):
                    if name != occupation:
                        if occupation is not None:
                            yield result()
                        occupation, best, ids = name, best[:0], ids[:0]
                    own = [row for row in rows if row["occupation"] == name]
                    means = [redrawn_means(name, row["movie_id"], row["stars"], row["counts"], repeats, least) for row in own]
                    best = np.vstack([best, *means])
                    ids = np.vstack([ids, *(np.full(repeats, row["movie_id"]) for row in own)])
                    # A stable sort leaves ties in their order and puts NaN last.
                    order = np.argsort(-best, axis=0, kind="stable")[:k]
                    best, ids = np.take_along_axis(best, order, 0), np.take_along_axis(ids, order, 0)
        if occupation is not None:
            yield result()

    return lead


@reads_tables
def ranking_confidence(t: RatingTables, k: int = 10, repeats: int = REPEATS) -> DataFrame:
    """Each place of the occupations' top `k` movies, and how likely it is to hold on other votes.

    The ranking is repeated on votes drawn anew from the given ones.
    `in_top_ten` is the share of repeats in which the movie is among the first
    `k`, and `same_rank` that in which it has the same place.  A task keeps only
    the best of its movies for each repeat, so repeats of all others are never
    stored.  With only a handful of votes altogether, the number of votes
    drawn varies noticeably between repeats.
    """
    votes = ratings_users(t).groupBy("occupation", "movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    votes = votes.groupBy("occupation", "movie_id").agg(F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("votes"))
    total = F.col("rating").cast("double") * F.col("n")
    movies = votes.join(t.movies.select("movie_id", "raw_title"), "movie_id").select(
        "occupation", "raw_title", "movie_id", F.col("votes.rating").alias("stars"), F.col("votes.n").alias("counts")
    ).checkpoint()
    tie = [F.asc_nulls_first("raw_title"), F.asc("movie_id")]
    place = lambda keys, mean: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc_nulls_last(mean), *tie)).alias("rank")

    cells = movies.select("occupation", "raw_title", "movie_id", F.inline(F.arrays_zip("stars", "counts"))).toDF(
        "occupation", "raw_title", "movie_id", "rating", "n"
    )
    means = cells.groupBy("occupation", "raw_title", "movie_id").agg(
        F.sum("n").alias("n"), (F.sum(total) / F.sum(F.when(F.col("rating").isNotNull(), F.col("n")))).alias("avg_rating")
    )
    actual = means.where(F.col("n") >= MIN_GROUP_SUPPORT).select("occupation", "movie_id", "avg_rating", place(["occupation"], "avg_rating")).where(F.col("rank") <= k)

    dealt = movies.repartitionByRange("occupation", F.asc_nulls_first("raw_title"), "movie_id").sortWithinPartitions("occupation", *tie)
    leaders = dealt.select("occupation", "movie_id", "stars", "counts").mapInArrow(
        _leaders(k, repeats, MIN_GROUP_SUPPORT), "occupation string, repeat int, movie_id long, mean double"
    )
    named = leaders.join(t.movies.select("movie_id", "raw_title"), "movie_id")
    redrawn = named.select("occupation", "movie_id", place(["occupation", "repeat"], "mean")).where(F.col("rank") <= k)
    places = redrawn.groupBy("occupation", "movie_id", F.col("rank").alias("place")).agg(F.count(F.lit(1)).alias("times"))
    share = lambda times: F.coalesce(F.sum(times), F.lit(0)) / repeats
    return actual.join(places, ["occupation", "movie_id"], "left").groupBy("occupation", "rank", "movie_id", "avg_rating").agg(
        share(F.col("times")).alias("in_top_ten"), share(F.when(F.col("place") == F.col("rank"), F.col("times"))).alias("same_rank")
    )


def _chance(z: pa.Array) -> pa.Array:
    """Two-sided probability of a standard normal value at least as far from 0."""
    return pa.array([math.erfc(abs(value) / math.sqrt(2)) for value in z.to_pylist()], pa.float64())


def discovery_limits(tests: DataFrame, rate: float) -> dict[str, float]:
    """Per contrast of `tests` (contrast, p), the greatest p that counts as significant.

    Among m tests, p is significant up to rate * k / m if k tests have a p no
    greater than that (Benjamini and Hochberg).  The limit starts at `rate` and
    falls to what its own k allows until it stays, so nothing is sorted.
    """
    sizes = {row["contrast"]: row["count"] for row in tests.groupBy("contrast").count().collect()}
    limits, before = dict.fromkeys(sizes, rate), None
    while sizes and limits != before:
        below = [F.count_if((F.col("contrast") == name) & (F.col("p") <= limit)).alias(name) for name, limit in limits.items()]
        found = tests.agg(*below).first()
        before, limits = limits, {name: rate * found[name] / sizes[name] for name in sizes}
    return limits


@reads_tables
def audience_gap_tests(t: RatingTables, least: int = MIN_GROUP_SUPPORT) -> DataFrame:
    """Movies that two audiences rate differently, told from gaps that may be chance.

    Women are held against men, raters up to 18 against older ones, and students
    against educators, for movies with `least` votes from both.  The gap of
    the means is tested against the spread of all these votes.  Of the gaps
    marked `significant`, about one in twenty may be due to chance.
    """
    rating = F.col("rating").cast("double")
    keys = ["gender", "age", "occupation"]
    rated = ratings_users(t).where("rating is not null").select("movie_id", *keys, "rating")
    segments = dealt_by_segment(rated, keys, rating_parts(t)).groupBy("movie_id", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares")
    )
    segments = segments.join(t.movies.select("movie_id"), "movie_id")
    sides = [
        F.when(F.expr(condition), F.struct(F.lit(name).alias("contrast"), F.lit(side).alias("side")))
        for name, groups in CONTRASTS.items() for side, condition in enumerate(groups, 1)
    ]
    placed = segments.select("movie_id", "n", "total", "squares", F.explode(F.array_compact(F.array(*sides))).alias("of"))
    of = lambda side, column: F.sum(F.when(F.col("of.side") == side, F.col(column)))
    gaps = placed.groupBy("of.contrast", "movie_id").agg(
        *(of(side, column).alias(f"{column}_{side}") for side in (1, 2) for column in ("n", "total")), F.sum("squares").alias("squares")
    ).where((F.col("n_1") >= least) & (F.col("n_2") >= least))
    n, total = F.col("n_1") + F.col("n_2"), F.col("total_1") + F.col("total_2")
    variance = (n * F.col("squares") - total * total) / (n * (n - 1))
    gaps = gaps.select("contrast", "movie_id", "n_1", "n_2", (F.col("total_1") / F.col("n_1")).alias("mean_1"), (F.col("total_2") / F.col("n_2")).alias("mean_2"), variance.alias("v"))
    z = (F.col("mean_1") - F.col("mean_2")) / F.sqrt(F.col("v") / F.col("n_1") + F.col("v") / F.col("n_2"))
    chance = F.arrow_udf(_chance, "double")
    tests = gaps.withColumn("p", chance(F.when(F.col("v") > 0, z).otherwise(0.0))).checkpoint()
    limits = discovery_limits(tests, FALSE_DISCOVERIES)
    significant = F.lit(False)
    for name, limit in limits.items():
        significant = significant | ((F.col("contrast") == name) & (F.col("p") <= limit))
    return tests.select("contrast", "movie_id", "mean_1", "mean_2", significant.alias("significant"))
