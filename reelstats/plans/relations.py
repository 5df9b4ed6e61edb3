"""Prepared relations shared by the analyses.

`users_named`, `movies_parsed` and `movie_genres` are dimension views.
`ratings_supported`, `ratings_users`, `ratings_full` and `ratings_genres`
are the row-level fact views.  The rankings do not build those row-level
views: they use `segment_stats`, which aggregates ratings per rater segment
and movie right after the users join and applies the per-movie support
filter to the aggregate.  Because the support filter keys on the movie, it
commutes with any grouping that keeps the movie, so the result is the same
while the big table is shuffled once and movie 1's hot rows are collapsed
by partial aggregation before any exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.titles import extract_year, genres_or_null_genre, split_genres, strip_year
from reelstats.operators.stats import merge_stats, rating_stats
from reelstats.operators.support import keep_supported, supported_keys
from reelstats.tables import RatingTables, reads_tables

# Movies need this many ratings (rows with a rater) before any analysis uses them.
MIN_MOVIE_SUPPORT = 5
# Each ranked group needs this many rating rows.
MIN_GROUP_SUPPORT = 5
# Ratings that one task joins to their raters.
ROWS_PER_TASK = 1_000_000


def rating_parts(t: RatingTables) -> int:
    """Into how many parts steps over all ratings are cut, so that a task's memory stays the same in larger tables."""
    return max(t.spark.sparkContext.defaultParallelism, t.ratings.count() // ROWS_PER_TASK + 1)


def join_raters(rated: DataFrame, raters: DataFrame, parts: int, how: str = "left") -> DataFrame:
    """Rating rows with the columns of `raters`, joined in `parts` tasks.

    Each task looks its share of the raters up by hash and needn't sort the
    far more numerous ratings.
    """
    return rated.repartition(parts, "user_id").join(raters.repartition(parts, "user_id").hint("shuffle_hash"), "user_id", how)


def dealt_by_segment(rated: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """Ratings with their raters, dealt into `parts` by segment and movie before they are counted.

    Most segments have few ratings of a movie, so counting before the shuffle
    would save little.  A popular movie's ratings are spread over its segments.
    """
    return rated.repartition(parts, *keys, "movie_id")


@reads_tables
def users_named(t: RatingTables) -> DataFrame:
    """Users with the occupation label instead of its code.

    An inner join: users whose code is null or unknown drop out.
    """
    occupations = t.occupations.select("occupation_id", "occupation")
    return t.users.join(occupations, "occupation_id").select("user_id", "gender", "age", "occupation", "zip_code")


def parse_movies(movies: DataFrame) -> DataFrame:
    """`movie_id, year, title, genres` from the raw catalogue columns."""
    return movies.select(
        "movie_id",
        extract_year("raw_title").alias("year"),
        strip_year("raw_title").alias("title"),
        split_genres("raw_genres").alias("genres"),
    )


@reads_tables
def movies_parsed(t: RatingTables) -> DataFrame:
    """Each catalogue entry split into title, release year and genre list."""
    return parse_movies(t.movies)


def explode_genres(parsed: DataFrame, *cols: str) -> DataFrame:
    """One row per genre piece of `parsed` (from `parse_movies`).

    A missing genre text gives one row with a null genre; an empty list gives
    no row; a repeated piece gives repeated rows.
    """
    return parsed.select(*cols, F.explode(genres_or_null_genre("genres")).alias("genre"))


@reads_tables
def movie_genres(t: RatingTables) -> DataFrame:
    """One row per movie and genre piece: `movie_id, title, year, genre`."""
    return explode_genres(parse_movies(t.movies), "movie_id", "title", "year")


def supported_movies(t: RatingTables) -> DataFrame:
    """Movie ids (null being one id) with at least five rated rows."""
    return supported_keys(t.ratings, "movie_id", "user_id", MIN_MOVIE_SUPPORT)


@reads_tables
def ratings_supported(t: RatingTables) -> DataFrame:
    """Every rating row of a movie with enough ratings, unchanged."""
    return keep_supported(t.ratings, supported_movies(t), "movie_id")


@reads_tables
def ratings_users(t: RatingTables) -> DataFrame:
    """Supported ratings with the rater's gender, age, occupation and postal code."""
    rated = ratings_supported(t).select("user_id", "movie_id", "rating", "rated_at")
    return join_raters(rated, users_named(t), rating_parts(t), "inner").select(
        "user_id", "movie_id", "rating", "rated_at", "gender", "age", "occupation", "zip_code"
    )


@reads_tables
def ratings_full(t: RatingTables) -> DataFrame:
    """Supported ratings with rater demographics and the movie's title, year and genres.

    A movie without genre text has null genres, one with an empty text has an
    empty list.
    """
    return ratings_users(t).join(parse_movies(t.movies), "movie_id").select(
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        "gender",
        "age",
        "occupation",
        "zip_code",
        "title",
        "year",
        "genres",
    )


@reads_tables
def ratings_genres(t: RatingTables) -> DataFrame:
    """One row per supported, fully joined rating and genre piece of its movie."""
    genres = explode_genres(parse_movies(t.movies), "movie_id", "title", "year")
    return (
        ratings_users(t)
        .select("occupation", "movie_id", "rating")
        .join(genres, "movie_id")
        .select("occupation", "movie_id", "title", "year", "rating", "genre")
    )


# The finest rater segment; every segment used by the analyses is a subset.
SEGMENT_KEYS = ["occupation", "gender", "age"]


def segment_stats(t: RatingTables, keys: Sequence[str], raters: DataFrame | None = None) -> DataFrame:
    """Rating statistics per rater segment `keys` and movie, supported movies only.

    `keys` are columns of `users_named` (gender, age, occupation).  One pass
    over the ratings serves both thresholds: rated rows are left-joined to
    the raters, so rows of unknown raters stay (in one unmatched group per
    movie) and count towards the movie's support, which is then a window
    sum per movie over the aggregated rows, never over raw ratings.  Only
    matched groups of supported movies are returned, as in `ratings_users`.
    When `t.segments` holds the finest statistics, they are summed instead.
    Raters are matched by their occupation's code, and labels are attached to
    the aggregate.
    `raters` replaces the users with another table of `user_id` and
    `keys` (for keys derived from user columns), one row per user.
    """
    if raters is None and t.segments is not None:
        return merge_stats(t.segments.repartition(rating_parts(t), "movie_id"), [*keys, "movie_id"])
    by_code = raters is None
    source, columns = (t.users, [k for k in keys if k != "occupation"] + ["occupation_id"]) if by_code else (raters, [*keys])
    raters = source.select("user_id", *columns, F.lit(True).alias("_matched"))
    rated, parts = t.ratings.where(F.col("user_id").isNotNull()).select("user_id", "movie_id", "rating"), rating_parts(t)
    dealt = dealt_by_segment(join_raters(rated, raters, parts), columns, parts)
    stats = rating_stats(dealt, [*columns, "movie_id", "_matched"]).repartition(parts, "movie_id")
    support = F.sum("n").over(Window.partitionBy("movie_id"))
    supported = (
        stats.withColumn("_support", support)
        .where((F.col("_support") >= MIN_MOVIE_SUPPORT) & F.col("_matched"))
        .drop("_support", "_matched")
    )
    if not by_code:
        return supported
    labelled = supported.join(t.occupations.select("occupation_id", "occupation"), "occupation_id")
    return merge_stats(labelled, [*keys, "movie_id"])


def titled_stats(stats: DataFrame, t: RatingTables) -> DataFrame:
    """`segment_stats` of catalogued movies, with their title and year."""
    movies = parse_movies(t.movies).select("movie_id", "title", "year")
    return stats.join(movies, "movie_id")


def genre_stats(stats: DataFrame, t: RatingTables, keys: Sequence[str]) -> DataFrame:
    """`segment_stats` spread over each movie's genre pieces and summed to `keys`.

    Every rating counts once per genre piece of its movie, exactly as if the
    rating rows had been exploded first.
    """
    genres = explode_genres(parse_movies(t.movies), "movie_id", "title", "year")
    return merge_stats(stats.join(genres, "movie_id"), keys)


# DuckDB text of the same relations, as common table expressions over the
# tables `ratings`, `users`, `movies` and `occupations`.  The query texts in
# the other modules start with this prefix and are checked against Spark in
# the tests.
RELATIONS_SQL = r"""
WITH movies_parsed AS (
    SELECT movie_id,
           TRY_CAST(NULLIF(regexp_extract(raw_title, '\(([0-9]+)\)$', 1), '') AS INTEGER) AS year,
           regexp_replace(raw_title, ' \([0-9]+\)$', '') AS title,
           list_filter(string_split(raw_genres, '|'), lambda g: g <> '') AS genres
    FROM movies
),
movie_genres AS (
    SELECT movie_id, title, year, unnest(coalesce(genres, [NULL::VARCHAR])) AS genre
    FROM movies_parsed
),
supported AS (
    SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(user_id) >= 5
),
ratings_supported AS (
    SELECT r.* FROM ratings r
    WHERE EXISTS (SELECT 1 FROM supported s WHERE s.movie_id IS NOT DISTINCT FROM r.movie_id)
),
users_named AS (
    SELECT u.user_id, u.gender, u.age, o.occupation, u.zip_code
    FROM users u JOIN occupations o ON u.occupation_id = o.occupation_id
),
ratings_users AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at, u.gender, u.age, u.occupation, u.zip_code
    FROM ratings_supported r JOIN users_named u ON r.user_id = u.user_id
),
ratings_full AS (
    SELECT ru.*, m.title, m.year, m.genres
    FROM ratings_users ru JOIN movies_parsed m ON ru.movie_id = m.movie_id
),
ratings_genres AS (
    SELECT occupation, movie_id, title, year, rating, gender, age, unnest(coalesce(genres, [NULL::VARCHAR])) AS genre
    FROM ratings_full
)
"""

USERS_NAMED_SQL = RELATIONS_SQL + "SELECT * FROM users_named"
MOVIES_PARSED_SQL = RELATIONS_SQL + "SELECT movie_id, year, title, genres FROM movies_parsed"
MOVIE_GENRES_SQL = RELATIONS_SQL + "SELECT movie_id, title, year, genre FROM movie_genres"
RATINGS_SUPPORTED_SQL = RELATIONS_SQL + "SELECT * FROM ratings_supported"
RATINGS_USERS_SQL = RELATIONS_SQL + "SELECT * FROM ratings_users"
RATINGS_FULL_SQL = RELATIONS_SQL + "SELECT * FROM ratings_full"
RATINGS_GENRES_SQL = RELATIONS_SQL + (
    "SELECT occupation, movie_id, title, year, rating, genre FROM ratings_genres"
)
