"""Audience dashboards: one summary row per occupation, age code or movie.

Each profile joins a few small aggregates on their key (left joins from the
dimension, so every occupation, age or movie gets a row).  All rating
aggregates derive from the same per-segment statistics, which are stored
once per profile, so the ratings are joined to their raters only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.labels import float_ratio
from reelstats.operators.ranking import asc_first, desc_last, top_k_per_group
from reelstats.operators.stats import count_by, mean_rating, merge_stats, supported_mean
from reelstats.plans.jobs import with_shared_segments
from reelstats.plans.relations import (
    MIN_GROUP_SUPPORT,
    RELATIONS_SQL,
    genre_stats,
    parse_movies,
    segment_stats,
    titled_stats,
)
from reelstats.plans.shares import segment_total
from reelstats.tables import RatingTables, reads_tables


@reads_tables
def occupation_profile_report(t: RatingTables) -> DataFrame:
    """Per occupation: users, supported votes, vote share and best-rated genre."""
    t = with_shared_segments(t)
    users = count_by(t.users, ["occupation_id"], name="users")
    stats = segment_stats(t, ["occupation"])
    votes = stats.groupBy("occupation").agg(F.sum("n").alias("votes"))
    votes = votes.withColumn("vote_proportion", float_ratio("votes", segment_total("votes")))
    genres = supported_mean(genre_stats(stats, t, ["occupation", "genre"]), MIN_GROUP_SUPPORT)
    best = top_k_per_group(genres, ["occupation"], [desc_last("avg_rating"), asc_first("genre")], 1).select(
        "occupation", F.col("genre").alias("top_genre"), F.col("avg_rating").alias("top_genre_rating")
    )
    profile = (
        t.occupations.select("occupation_id", "occupation")
        .join(users, "occupation_id", "left")
        .join(votes, "occupation", "left")
        .join(best, "occupation", "left")
    )
    return profile.select(
        "occupation",
        F.coalesce("users", F.lit(0)).alias("users"),
        F.coalesce("votes", F.lit(0)).alias("votes"),
        F.coalesce("vote_proportion", F.lit(0.0).cast("float")).alias("vote_proportion"),
        "top_genre",
        "top_genre_rating",
    )


@reads_tables
def age_profile_report(t: RatingTables) -> DataFrame:
    """Per age code in users: users, supported votes, share, mean rating and best movie."""
    t = with_shared_segments(t)
    users = count_by(t.users, ["age"], name="users")
    stats = segment_stats(t, ["age"])
    per_age = merge_stats(stats, ["age"]).select(
        "age",
        F.col("n").alias("votes"),
        float_ratio("n", segment_total("n")).alias("vote_proportion"),
        mean_rating().alias("avg_rating"),
    )
    means = titled_stats(supported_mean(stats.where(F.col("age").isNotNull()), MIN_GROUP_SUPPORT), t)
    best = top_k_per_group(means, ["age"], [desc_last("avg_rating"), asc_first("title"), asc_first("year")], 1).select(
        "age", F.col("title").alias("top_title"), F.col("year").alias("top_year"), F.col("avg_rating").alias("top_rating")
    )
    # Null ages are a row of their own, so these joins match null to null.
    profile = users.join(per_age, users["age"].eqNullSafe(per_age["age"]), "left").select(
        users["age"], "users", "votes", "vote_proportion", "avg_rating"
    )
    profile = profile.join(best, "age", "left")
    return profile.select(
        "age",
        "users",
        F.coalesce("votes", F.lit(0)).alias("votes"),
        F.coalesce("vote_proportion", F.lit(0.0).cast("float")).alias("vote_proportion"),
        "avg_rating",
        "top_title",
        "top_year",
        "top_rating",
    )


@reads_tables
def movie_audience_summary(t: RatingTables) -> DataFrame:
    """Per catalogued movie: unfiltered votes and the gender and age that rate it highest."""
    t = with_shared_segments(t)
    votes = count_by(t.ratings, ["movie_id"], counted="user_id", name="votes")

    def best(segment: str, lead: bool) -> DataFrame:
        means = supported_mean(segment_stats(t, [segment]), MIN_GROUP_SUPPORT)
        if lead:
            lowest = means.groupBy("movie_id").agg(F.min("avg_rating").alias("_lowest"))
        top = top_k_per_group(means, ["movie_id"], [desc_last("avg_rating"), asc_first(segment)], 1)
        if lead:
            top = top.join(lowest, "movie_id").withColumn("gender_diff", F.col("avg_rating") - F.col("_lowest"))
            return top.select("movie_id", F.col(segment).alias(f"best_{segment}"), "gender_diff")
        return top.select("movie_id", F.col(segment).alias(f"best_{segment}"))

    movies = parse_movies(t.movies).select("movie_id", "title", "year")
    summary = (
        movies.join(votes, "movie_id", "left")
        .join(best("gender", lead=True), "movie_id", "left")
        .join(best("age", lead=False), "movie_id", "left")
    )
    return summary.select(
        "movie_id", "title", "year", F.coalesce("votes", F.lit(0)).alias("votes"), "best_gender", "gender_diff", "best_age"
    )


_MEAN = "sum(rating)::DOUBLE / count(rating)"

OCCUPATION_PROFILE_REPORT_SQL = RELATIONS_SQL + f"""
, u AS (SELECT occupation_id, count(*) AS users FROM users GROUP BY occupation_id),
v AS (SELECT occupation, count(*) AS votes FROM ratings_users GROUP BY occupation),
g AS (SELECT occupation, genre, {_MEAN} AS m FROM ratings_genres GROUP BY occupation, genre HAVING count(*) >= 5),
b AS (SELECT occupation, genre, m FROM (
        SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY m DESC NULLS LAST, genre ASC NULLS FIRST) AS rn
        FROM g) WHERE rn = 1)
SELECT o.occupation, coalesce(u.users, 0) AS users, coalesce(v.votes, 0) AS votes,
       coalesce(CAST(v.votes::DOUBLE / (SELECT count(*) FROM ratings_users) AS FLOAT), 0.0::FLOAT) AS vote_proportion,
       b.genre AS top_genre, b.m AS top_genre_rating
FROM occupations o LEFT JOIN u ON o.occupation_id = u.occupation_id
LEFT JOIN v ON o.occupation = v.occupation LEFT JOIN b ON o.occupation = b.occupation
"""

AGE_PROFILE_REPORT_SQL = RELATIONS_SQL + f"""
, u AS (SELECT age, count(*) AS users FROM users GROUP BY age),
v AS (SELECT age, count(*) AS votes, {_MEAN} AS avg_rating FROM ratings_users GROUP BY age),
g AS (SELECT age, movie_id, title, year, {_MEAN} AS m FROM ratings_full WHERE age IS NOT NULL
      GROUP BY age, movie_id, title, year HAVING count(*) >= 5),
b AS (SELECT age, title, year, m FROM (
        SELECT *, row_number() OVER (PARTITION BY age ORDER BY m DESC NULLS LAST, title ASC NULLS FIRST,
                                     year ASC NULLS FIRST) AS rn FROM g) WHERE rn = 1)
SELECT u.age, u.users, coalesce(v.votes, 0) AS votes,
       coalesce(CAST(v.votes::DOUBLE / (SELECT count(*) FROM ratings_users) AS FLOAT), 0.0::FLOAT) AS vote_proportion,
       v.avg_rating, b.title AS top_title, b.year AS top_year, b.m AS top_rating
FROM u LEFT JOIN v ON u.age IS NOT DISTINCT FROM v.age LEFT JOIN b ON u.age = b.age
"""

MOVIE_AUDIENCE_SUMMARY_SQL = RELATIONS_SQL + f"""
, votes AS (SELECT movie_id, count(user_id) AS votes FROM ratings GROUP BY movie_id),
gm AS (SELECT movie_id, gender, {_MEAN} AS m FROM ratings_full GROUP BY movie_id, gender HAVING count(*) >= 5),
gb AS (SELECT movie_id, gender, d FROM (
         SELECT *, m - min(m) OVER (PARTITION BY movie_id) AS d,
                row_number() OVER (PARTITION BY movie_id ORDER BY m DESC NULLS LAST, gender ASC NULLS FIRST) AS rn
         FROM gm) WHERE rn = 1),
am AS (SELECT movie_id, age, {_MEAN} AS m FROM ratings_full GROUP BY movie_id, age HAVING count(*) >= 5),
ab AS (SELECT movie_id, age FROM (
         SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY m DESC NULLS LAST, age ASC NULLS FIRST) AS rn
         FROM am) WHERE rn = 1)
SELECT p.movie_id, p.title, p.year, coalesce(votes.votes, 0) AS votes, gb.gender AS best_gender,
       gb.d AS gender_diff, ab.age AS best_age
FROM movies_parsed p LEFT JOIN votes ON p.movie_id = votes.movie_id
LEFT JOIN gb ON p.movie_id = gb.movie_id LEFT JOIN ab ON p.movie_id = ab.movie_id
"""
