"""Vote shares per audience segment and votes per movie."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.labels import float_ratio, postal_region
from reelstats.operators.stats import count_by
from reelstats.plans.relations import RELATIONS_SQL, genre_stats, parse_movies, segment_stats, users_named
from reelstats.tables import RatingTables, reads_tables


def segment_votes(t: RatingTables, keys: Sequence[str]) -> DataFrame:
    """Supported, joined rating rows per segment `keys` as `votes`, nulls being values."""
    return segment_stats(t, keys).groupBy(*keys).agg(F.sum("n").alias("votes"))


def segment_total(measure: str, *sets: str):
    """Sum of `measure` over a grouped segment table (per grouping set if given).

    Segment tables hold one row per combination of demographic values, a
    number bounded by the code domains and not by the data, so the window
    runs over a few hundred rows; the grouped table is not computed twice,
    as it would be for a scalar subquery.
    """
    return F.sum(measure).over(Window.partitionBy(*sets))


def with_total_share(votes: DataFrame, name: str = "vote_proportion") -> DataFrame:
    """Add each segment's share of all `votes` as a 32-bit float."""
    return votes.withColumn(name, float_ratio("votes", segment_total("votes")))


def vote_share(t: RatingTables, keys: Sequence[str]) -> DataFrame:
    """`keys..., vote_proportion`: each segment's share of the supported votes."""
    return with_total_share(segment_votes(t, keys)).select(*keys, "vote_proportion")


@reads_tables
def vote_share_occupation(t: RatingTables) -> DataFrame:
    """Share of supported votes per occupation."""
    return vote_share(t, ["occupation"])


@reads_tables
def vote_share_gender(t: RatingTables) -> DataFrame:
    """Share of supported votes per gender text."""
    return vote_share(t, ["gender"])


@reads_tables
def vote_share_age(t: RatingTables) -> DataFrame:
    """Share of supported votes per age code."""
    return vote_share(t, ["age"])


@reads_tables
def vote_share_gender_age(t: RatingTables) -> DataFrame:
    """Share of supported votes per gender and age code."""
    return vote_share(t, ["gender", "age"])


@reads_tables
def vote_share_occupation_gender(t: RatingTables) -> DataFrame:
    """Share of supported votes per occupation and gender."""
    return vote_share(t, ["occupation", "gender"])


@reads_tables
def zip_region_vote_share(t: RatingTables) -> DataFrame:
    """Supported votes and their share per postal region of the rater.

    The region is the leading digit of a US postal code, `other` for codes
    of another shape and `unknown` for missing ones (`postal_region`).  The
    region is derived on the users table, so the ratings are aggregated per
    (region, movie) in the same single pass as every other segment.
    """
    raters = users_named(t).select("user_id", postal_region("zip_code").alias("region"))
    votes = segment_stats(t, ["region"], raters).groupBy("region").agg(F.sum("n").alias("votes"))
    return with_total_share(votes).select("region", "votes", "vote_proportion").orderBy("region")


@reads_tables
def occupation_genre_affinity(t: RatingTables) -> DataFrame:
    """How much more (or less) each occupation votes for each genre than everyone does.

    Over supported ratings of known occupations and catalogued movies, each
    counting once per genre piece (a movie without genre text as the null
    genre).  `occupation_share` is the genre's part of the occupation's
    genre votes, `overall_share` its part of all genre votes, and `lift`
    their ratio.  Sorted by occupation, then highest lift, then genre.

    The votes per (occupation, genre) come from the per-(occupation, movie)
    statistics spread over genre pieces; the totals are windows over those
    cells, whose number is bounded by occupations times genres.
    """
    cells = genre_stats(segment_stats(t, ["occupation"]), t, ["occupation", "genre"]).select(
        "occupation", "genre", F.col("n").alias("votes")
    )
    occupation_share = F.col("votes") / segment_total("votes", "occupation")
    overall_share = segment_total("votes", "genre") / segment_total("votes")
    return (
        cells.select(
            "occupation",
            "genre",
            "votes",
            occupation_share.alias("occupation_share"),
            overall_share.alias("overall_share"),
        )
        .withColumn("lift", F.col("occupation_share") / F.col("overall_share"))
        .orderBy("occupation", F.desc("lift"), F.col("genre").asc_nulls_first())
    )


def movie_votes(t: RatingTables) -> DataFrame:
    """`movie_id, title, year, votes` over all rating rows with a rater, no support filter.

    Counting happens before the catalogue join, so movie 1's hot rows are
    folded by partial aggregation and the join sees one row per movie.
    """
    votes = count_by(t.ratings, ["movie_id"], counted="user_id", name="votes")
    return votes.join(parse_movies(t.movies).select("movie_id", "title", "year"), "movie_id")


@reads_tables
def most_rated_movies(t: RatingTables) -> DataFrame:
    """Votes per catalogued movie over unfiltered ratings, most voted first."""
    return movie_votes(t).select("title", "year", F.col("votes").alias("count")).orderBy(F.desc("count"))


@reads_tables
def most_rated_movies_min5(t: RatingTables, min_votes: int = 5) -> DataFrame:
    """`most_rated_movies` for movies with at least `min_votes` votes."""
    return (
        movie_votes(t)
        .where(F.col("votes") >= min_votes)
        .select("title", "year", F.col("votes").alias("count"))
        .orderBy(F.desc("count"))
    )


# Segment results of the vote-share job and the columns each is keyed by.
SHARE_RESULTS = {
    "occupation": ["occupation"],
    "gender": ["gender"],
    "age": ["age"],
    "gender_age": ["gender", "age"],
    "occupation_gender": ["occupation", "gender"],
}

VOTE_SHARE_COLUMNS = ["result", "occupation", "gender", "age", "title", "year", "vote_proportion", "votes"]


def vote_shares(t: RatingTables) -> DataFrame:
    """All five segment shares and the per-movie votes in one table.

    The five shares come from one grouping-sets aggregation over the
    pre-aggregated statistics, so the ratings are joined and shuffled once.
    """
    stats = segment_stats(t, ["occupation", "gender", "age"])
    grouped = stats.groupingSets(
        [keys for keys in SHARE_RESULTS.values()], "occupation", "gender", "age"
    ).agg(F.sum("n").alias("votes"), F.grouping_id("occupation", "gender", "age").alias("_set"))
    # grouping_id bits: occupation=4, gender=2, age=1; a set bit means rolled up.
    result = (
        F.when(F.col("_set") == 0b011, "occupation")
        .when(F.col("_set") == 0b101, "gender")
        .when(F.col("_set") == 0b110, "age")
        .when(F.col("_set") == 0b100, "gender_age")
        .otherwise("occupation_gender")
    )
    # Every grouping set splits all votes, so each set's sum is the total.
    total = segment_total("votes", "_set")
    shares = grouped.select(
        result.alias("result"),
        "occupation",
        "gender",
        "age",
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("int").alias("year"),
        float_ratio("votes", total).alias("vote_proportion"),
        "votes",
    )
    movies = movie_votes(t).select(
        F.lit("movie_votes").alias("result"),
        F.lit(None).cast("string").alias("occupation"),
        F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("int").alias("age"),
        "title",
        "year",
        F.lit(None).cast("float").alias("vote_proportion"),
        "votes",
    )
    return shares.unionByName(movies)


def _share_sql(keys: str) -> str:
    return RELATIONS_SQL + f"""
SELECT {keys}, CAST(count(*)::DOUBLE / (SELECT count(*) FROM ratings_users) AS FLOAT) AS vote_proportion
FROM ratings_users GROUP BY {keys}
"""


VOTE_SHARE_OCCUPATION_SQL = _share_sql("occupation")
VOTE_SHARE_GENDER_SQL = _share_sql("gender")
VOTE_SHARE_AGE_SQL = _share_sql("age")
VOTE_SHARE_GENDER_AGE_SQL = _share_sql("gender, age")
VOTE_SHARE_OCCUPATION_GENDER_SQL = _share_sql("occupation, gender")

MOST_RATED_MOVIES_SQL = RELATIONS_SQL + """
, v AS (SELECT movie_id, count(user_id) AS count FROM ratings GROUP BY movie_id)
SELECT m.title, m.year, v.count FROM v JOIN movies_parsed m ON v.movie_id = m.movie_id ORDER BY v.count DESC
"""

MOST_RATED_MOVIES_MIN5_SQL = RELATIONS_SQL + """
, v AS (SELECT movie_id, count(user_id) AS count FROM ratings GROUP BY movie_id HAVING count(user_id) >= 5)
SELECT m.title, m.year, v.count FROM v JOIN movies_parsed m ON v.movie_id = m.movie_id ORDER BY v.count DESC
"""

VOTE_SHARES_SQL = RELATIONS_SQL + """
, total AS (SELECT count(*) AS n FROM ratings_users),
s AS (
    SELECT 'occupation' AS result, occupation, NULL::VARCHAR AS gender, NULL::INTEGER AS age, count(*) AS votes
    FROM ratings_users GROUP BY occupation
    UNION ALL SELECT 'gender', NULL, gender, NULL, count(*) FROM ratings_users GROUP BY gender
    UNION ALL SELECT 'age', NULL, NULL, age, count(*) FROM ratings_users GROUP BY age
    UNION ALL SELECT 'gender_age', NULL, gender, age, count(*) FROM ratings_users GROUP BY gender, age
    UNION ALL SELECT 'occupation_gender', occupation, gender, NULL, count(*) FROM ratings_users
    GROUP BY occupation, gender
)
SELECT result, occupation, gender, age, NULL::VARCHAR AS title, NULL::INTEGER AS year,
       CAST(votes::DOUBLE / (SELECT n FROM total) AS FLOAT) AS vote_proportion, votes
FROM s
UNION ALL
SELECT 'movie_votes', NULL, NULL, NULL, m.title, m.year, NULL::FLOAT, v.votes
FROM (SELECT movie_id, count(user_id) AS votes FROM ratings GROUP BY movie_id) v
JOIN movies_parsed m ON v.movie_id = m.movie_id
"""

ZIP_REGION_VOTE_SHARE_SQL = RELATIONS_SQL + """
, v AS (
    SELECT CASE WHEN zip_code IS NULL OR trim(zip_code) = '' THEN 'unknown'
                WHEN regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?') THEN left(zip_code, 1)
                ELSE 'other' END AS region,
           count(*) AS votes
    FROM ratings_users GROUP BY 1
)
SELECT region, votes, CAST(votes::DOUBLE / (SELECT count(*) FROM ratings_users) AS FLOAT) AS vote_proportion FROM v
"""

OCCUPATION_GENRE_AFFINITY_SQL = RELATIONS_SQL + """
, c AS (SELECT occupation, genre, count(*) AS votes FROM ratings_genres GROUP BY occupation, genre),
s AS (
    SELECT occupation, genre, votes,
           votes::DOUBLE / sum(votes) OVER (PARTITION BY occupation) AS occupation_share,
           sum(votes) OVER (PARTITION BY genre)::DOUBLE / sum(votes) OVER () AS overall_share
    FROM c
)
SELECT occupation, genre, votes, occupation_share, overall_share, occupation_share / overall_share AS lift FROM s
"""
