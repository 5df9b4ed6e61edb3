"""Movie scores that stay fair to movies with few votes, lopsided audiences or repeated catalogue entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.stats import mean_rating, rating_stats
from reelstats.plans.relations import MIN_GROUP_SUPPORT, MIN_MOVIE_SUPPORT
from reelstats.tables import RatingTables, reads_tables
from reelstats.workspace import new_output_dir


@reads_tables
def weighted_movie_chart(t: RatingTables, prior_votes: int = MIN_MOVIE_SUPPORT) -> DataFrame:
    """Every rated movie by its mean pulled towards the overall mean, as if `prior_votes` more votes had given that.

    Ties in the score go to the smaller movie id.
    """
    votes = rating_stats(t.ratings.where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull()), ["movie_id"])
    movies = votes.join(t.movies.select("movie_id", "raw_title"), "movie_id")
    overall = movies.agg((F.sum("rating_sum").cast("double") / F.sum("n")).alias("overall"))
    score = (F.col("votes") * F.col("avg_rating") + prior_votes * F.col("overall")) / (F.col("votes") + prior_votes)
    rated = movies.select("movie_id", "raw_title", F.col("n").alias("votes"), mean_rating().alias("avg_rating"))
    scored = rated.crossJoin(F.broadcast(overall)).withColumn("score", score).drop("overall")
    return scored.orderBy(F.desc("score"), "movie_id")


@reads_tables
def balanced_movie_scores(t: RatingTables, min_rows: int = MIN_GROUP_SUPPORT) -> DataFrame:
    """Each movie's mean if its raters had the gender and age mix of all users.

    Segments with fewer than `min_rows` ratings of a movie are left out of its
    balanced mean; `covered_share` tells how much of the users the rest stand for.
    """
    users = t.users.dropna(subset=["gender", "age"])
    weights = users.groupBy("gender", "age").agg(F.count(F.lit(1)).alias("weight"))
    everyone = weights.agg(F.sum("weight").alias("everyone"))
    rated = t.ratings.where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
    stats = rating_stats(rated.join(users.select("user_id", "gender", "age"), "user_id"), ["movie_id", "gender", "age"])
    used = F.col("n") >= min_rows
    per_movie = (
        stats.join(weights, ["gender", "age"])
        .groupBy("movie_id")
        .agg(
            (F.sum("rating_sum").cast("double") / F.sum("n")).alias("avg_rating"),
            F.sum(F.when(used, F.col("weight") * mean_rating())).alias("_weighted"),
            F.sum(F.when(used, F.col("weight"))).alias("_covered"),
        )
        .where(F.col("_covered").isNotNull())
    )
    return per_movie.join(t.movies.select("movie_id", "raw_title"), "movie_id").crossJoin(F.broadcast(everyone)).select(
        "movie_id",
        "raw_title",
        "avg_rating",
        (F.col("_weighted") / F.col("_covered")).alias("balanced_rating"),
        (F.col("_covered") / F.col("everyone")).alias("covered_share"),
    )


_NAME_AND_YEAR = r"(?s)^(.*)\(([0-9]+)\)\z"


def _comparable_name(name: Column) -> Column:
    """Lower case, single spaces, and a trailing article in front: `Bridge, The` as `the bridge`."""
    spaced = F.trim(F.regexp_replace(F.lower(name), " +", " "))
    return F.regexp_replace(spaced, r"(?s)^(.*), (the|a|an)\z", "$2 $1")


def duplicate_map(movies: DataFrame) -> DataFrame:
    """`movie_id, merged_id`: the smallest id among the entries with the same name and year.

    Entries without a year stand for themselves.
    """
    title = F.trim("raw_title")
    parsed = movies.select(
        "movie_id",
        _comparable_name(F.regexp_extract(title, _NAME_AND_YEAR, 1)).alias("name"),
        F.nullif(F.regexp_extract(title, _NAME_AND_YEAR, 2), F.lit("")).alias("year"),
    )
    first = parsed.where(F.col("year").isNotNull()).groupBy("name", "year").agg(F.min("movie_id").alias("first_id"))
    merged = F.coalesce("first_id", "movie_id").alias("merged_id")
    return parsed.join(first, ["name", "year"], "left").select("movie_id", merged)


def merge_duplicate_movies(t: RatingTables, out_dir: str) -> DataFrame:
    """One row per movie after merging repeated catalogue entries, with their pooled ratings.

    Writes the map from every catalogued id to its merged id to `<out_dir>/movie_map`.
    """
    duplicate_map(t.movies).write.mode("errorifexists").parquet(f"{out_dir}/movie_map")
    merged = t.spark.read.parquet(f"{out_dir}/movie_map")
    votes = rating_stats(t.ratings.where(F.col("movie_id").isNotNull()), ["movie_id"])
    pooled = (
        merged.join(votes, "movie_id", "left")
        .groupBy(F.col("merged_id").alias("movie_id"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("votes"),
            F.sum("n_rated").alias("n_rated"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    return pooled.join(t.movies.select("movie_id", "raw_title"), "movie_id").select(
        "movie_id", "raw_title", "entries", "votes", mean_rating().alias("avg_rating")
    )


def run_merge_duplicate_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the repeated catalogue entries of `data_dir`, with the map in a fresh shared folder."""
    return merge_duplicate_movies(RatingTables.load(spark, data_dir), new_output_dir(spark, "merged_movies"))


WEIGHTED_MOVIE_CHART_SQL = """
WITH u AS (SELECT m.movie_id, m.raw_title, r.rating FROM ratings r JOIN movies m USING (movie_id) WHERE r.rating IS NOT NULL),
g AS (SELECT movie_id, raw_title, count(*) AS votes, sum(rating)::DOUBLE / count(*) AS avg_rating FROM u GROUP BY ALL)
SELECT *, (votes * avg_rating + 5 * (SELECT sum(rating)::DOUBLE / count(*) FROM u)) / (votes + 5) AS score
FROM g ORDER BY score DESC, movie_id
"""

BALANCED_MOVIE_SCORES_SQL = """
WITH s AS (SELECT gender, age, count(*) AS weight FROM users WHERE gender IS NOT NULL AND age IS NOT NULL GROUP BY ALL),
j AS (SELECT m.movie_id, m.raw_title, s.gender, s.age, s.weight, r.rating
      FROM ratings r JOIN users u USING (user_id) JOIN s ON u.gender = s.gender AND u.age = s.age
      JOIN movies m ON m.movie_id = r.movie_id WHERE r.rating IS NOT NULL),
g AS (SELECT movie_id, weight, avg(rating) AS mean FROM j GROUP BY movie_id, gender, age, weight HAVING count(*) >= 5),
b AS (SELECT movie_id, sum(weight * mean) / sum(weight) AS balanced_rating,
             sum(weight)::DOUBLE / (SELECT sum(weight) FROM s) AS covered_share FROM g GROUP BY movie_id),
a AS (SELECT movie_id, raw_title, avg(rating) AS avg_rating FROM j GROUP BY ALL)
SELECT movie_id, raw_title, avg_rating, balanced_rating, covered_share FROM a JOIN b USING (movie_id)
"""

MERGE_DUPLICATE_MOVIES_SQL = r"""
WITH p AS (SELECT movie_id, raw_title, nullif(regexp_extract(trim(raw_title), '\(([0-9]+)\)$', 1), '') AS year,
                  trim(regexp_replace(lower(regexp_replace(trim(raw_title), '\([0-9]+\)$', '')), ' +', ' ', 'g')) AS name FROM movies),
k AS (SELECT movie_id, raw_title, CASE WHEN year IS NULL THEN movie_id ELSE
             min(movie_id) OVER (PARTITION BY year, regexp_replace(name, '^(.*), (the|a|an)$', '\2 \1')) END AS merged FROM p),
v AS (SELECT movie_id, count(*) AS n, count(rating) AS n_rated, sum(rating) AS total FROM ratings GROUP BY movie_id)
SELECT merged AS movie_id, min(raw_title) FILTER (movie_id = merged) AS raw_title, count(*) AS entries,
       coalesce(sum(n), 0)::BIGINT AS votes, sum(total)::DOUBLE / nullif(sum(n_rated), 0) AS avg_rating
FROM k LEFT JOIN v USING (movie_id) GROUP BY merged
"""
