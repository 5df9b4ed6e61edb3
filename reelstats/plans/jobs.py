"""Publishing jobs: compute a family of results once and write each to its folder.

Every result is written as headerless tab-separated text (`sources.tsv`) to
`<out_dir>/<result>`.  A job first stores what its results share, with
`DataFrame.checkpoint()` in the cluster's shared checkpoint folder, so the
ratings are joined and shuffled once per job rather than once per result,
and lineage stays short if executors are lost.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans import contrasts, counts, rankings, shares
from reelstats.plans.relations import SEGMENT_KEYS, parse_movies, segment_stats
from reelstats.sources.tsv import reload_result, tsv_lines, write_tsv
from reelstats.tables import RatingTables
from reelstats.workspace import new_output_dir

# Results a job writes at the same time.  Each is a small aggregate read from
# stored inputs, so running a few Spark jobs side by side keeps executors busy
# that one small job at a time would leave idle.
PARALLEL_WRITES = 4

# The thirteen rating analyses and the folder each is published to.
RATING_ANALYSES = {
    "top10_movies_by_occupation": rankings.top10_movies_by_occupation,
    "top_genre_by_occupation": rankings.top_genre_by_occupation,
    "top5_movie_genres_by_occupation": rankings.top5_movie_genres_by_occupation,
    "top_movie_by_occupation_genre": rankings.top_movie_by_occupation_genre,
    "best_occupation_per_movie": rankings.best_occupation_per_movie,
    "best_gender_per_movie": rankings.best_gender_per_movie,
    "best_age_per_movie": rankings.best_age_per_movie,
    "best_occupation_gender_per_movie": rankings.best_occupation_gender_per_movie,
    "best_gender_age_per_movie": rankings.best_gender_age_per_movie,
    "age_contrast_top5": contrasts.age_contrast_top5,
    "student_educator_contrast_top5": contrasts.student_educator_contrast_top5,
    "avg_rating_by_age": rankings.avg_rating_by_age,
    "top_movie_by_age": rankings.top_movie_by_age,
}


def with_shared_segments(t: RatingTables) -> RatingTables:
    """`t` with its finest segment statistics computed once and stored."""
    if t.segments is not None:
        return t
    return t.with_segments(segment_stats(t, SEGMENT_KEYS).checkpoint())


# What a job has to write: results and their folders.
Writes = list[tuple[DataFrame, str]]


def write_all(results: Iterable[tuple[DataFrame, str]], parallel: int = PARALLEL_WRITES) -> None:
    """Write each `(DataFrame, folder)` as TSV, up to `parallel` Spark jobs at a time.

    The writes are independent (distinct folders, stored inputs), and Spark
    schedules jobs submitted from several threads side by side.  The first
    failure is raised after the other writes finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_tsv, df, path) for df, path in results]
    for future in futures:
        future.result()


def published_lines(spark: SparkSession, out_dir: str, results: Iterable[str]) -> DataFrame:
    """`result, line` for every line published under `out_dir`."""
    frames = [
        spark.read.option("lineSep", "\n")
        .text(f"{out_dir}/{name}")
        .select(F.lit(name).alias("result"), F.col("value").alias("line"))
        for name in results
    ]
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame)
    return combined


def _catalogue_counts(t: RatingTables, out_dir: str) -> tuple[DataFrame, Writes]:
    table = counts.catalogue_counts(t).checkpoint()
    results = []
    for name, keys in counts.CATALOGUE_RESULTS.items():
        cols = ["key_1", "key_2"][: len(keys)]
        result = table.where(F.col("result") == name).select(*[F.col(c).alias(k) for c, k in zip(cols, keys)], "count")
        results.append((result.orderBy(F.desc("count")), f"{out_dir}/{name}"))
    return table, results


def catalogue_counts_job(t: RatingTables, out_dir: str) -> DataFrame:
    """Publish the seven user and movie counts, each sorted by count descending.

    Returns the stored combined table `result, key_1, key_2, count`.
    """
    table, results = _catalogue_counts(t, out_dir)
    write_all(results)
    return table


def _vote_shares(t: RatingTables, out_dir: str) -> tuple[DataFrame, Writes]:
    table = shares.vote_shares(with_shared_segments(t)).select(*shares.VOTE_SHARE_COLUMNS).checkpoint()
    results = [
        (table.where(F.col("result") == name).select(*keys, "vote_proportion"), f"{out_dir}/{name}")
        for name, keys in shares.SHARE_RESULTS.items()
    ]
    movies = table.where(F.col("result") == "movie_votes").select("title", "year", "votes")
    results.append((movies.orderBy(F.desc("votes")), f"{out_dir}/movie_votes"))
    return table, results


def vote_share_job(t: RatingTables, out_dir: str) -> DataFrame:
    """Publish the five segment vote shares and the votes per movie (most voted first).

    Returns the stored combined table in `shares.VOTE_SHARE_COLUMNS` order.
    """
    table, results = _vote_shares(t, out_dir)
    write_all(results)
    return table


def age_contrast_title_job(t: RatingTables, out_dir: str) -> DataFrame:
    """Publish the five titles the young cohort rates most above older raters.

    Titles sharing title and year pool their ratings.  Returns the stored rows.
    """
    result = contrasts.age_contrast_by_title_top5(t).checkpoint()
    write_tsv(result, f"{out_dir}/age_contrast_by_title_top5", single_file=True)
    return result


def _rating_analyses(t: RatingTables, out_dir: str) -> Writes:
    base = with_shared_segments(t)
    return [(query(base), f"{out_dir}/{name}") for name, query in RATING_ANALYSES.items()]


def rating_analyses_job(t: RatingTables, out_dir: str) -> DataFrame:
    """Publish the thirteen rankings and contrasts; returns `result, line` as published."""
    write_all(_rating_analyses(t, out_dir))
    return published_lines(t.spark, out_dir, RATING_ANALYSES)


def publish_all_results(t: RatingTables, out_dir: str) -> DataFrame:
    """Run and publish every stored result from the four raw inputs in one go.

    Counts go to `<out_dir>/counts`, vote shares to `<out_dir>/shares`, the
    rating analyses to `<out_dir>/analyses` and the pooled age contrast to
    `<out_dir>/contrast`.  All rating results share one stored table of
    segment statistics, and all are written side by side.  Returns `result, lines` per published folder, zero
    for a result with no rows.
    """
    base = with_shared_segments(t)
    contrast = contrasts.age_contrast_by_title_top5(base).coalesce(1)
    write_all(
        [
            *_rating_analyses(base, f"{out_dir}/analyses"),
            (contrast, f"{out_dir}/contrast/age_contrast_by_title_top5"),
            *_vote_shares(base, f"{out_dir}/shares")[1],
            *_catalogue_counts(base, f"{out_dir}/counts")[1],
        ]
    )
    folders = (
        [f"counts/{n}" for n in counts.CATALOGUE_RESULTS]
        + [f"shares/{n}" for n in [*shares.SHARE_RESULTS, "movie_votes"]]
        + [f"analyses/{n}" for n in RATING_ANALYSES]
        + ["contrast/age_contrast_by_title_top5"]
    )
    lines = published_lines(t.spark, out_dir, folders).groupBy("result").agg(F.count(F.lit(1)).alias("lines"))
    names = t.spark.createDataFrame([(f,) for f in folders], "result string")
    return names.join(lines, "result", "left").select("result", F.coalesce("lines", F.lit(0)).alias("lines"))


def catalogue_lines(t: RatingTables) -> DataFrame:
    """The parsed catalogue as TSV lines: `movie_id, title, year, genres`."""
    return tsv_lines(parse_movies(t.movies).select("movie_id", "title", "year", "genres"))


def export_catalogue_tsv(t: RatingTables, out_dir: str) -> DataFrame:
    """Publish the parsed catalogue as TSV in the new folder `out_dir`.

    Fails without writing when the folder exists.  Returns the published lines.
    """
    catalogue_lines(t).write.mode("errorifexists").text(out_dir)
    return t.spark.read.option("lineSep", "\n").text(out_dir).select(F.col("value").alias("line"))


def reload_published_result(t: RatingTables, out_dir: str) -> DataFrame:
    """Publish votes per movie (at least five) and read the folder back for a report.

    Column names are given and types are inferred from the text, as a chart
    script reading a published result would.
    """
    path = f"{out_dir}/most_rated_movies_min5"
    write_tsv(shares.most_rated_movies_min5(t), path)
    return reload_result(t.spark, path, ["title", "year", "count"])


def _runner(job, name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return job(RatingTables.load(spark, data_dir), new_output_dir(spark, name))

    run.__name__ = f"run_{job.__name__}"
    run.__doc__ = f"Load the tables from `data_dir` and run `{job.__name__}` into a fresh shared folder."
    return run


run_catalogue_counts_job = _runner(catalogue_counts_job, "catalogue_counts")
run_vote_share_job = _runner(vote_share_job, "vote_shares")
run_age_contrast_title_job = _runner(age_contrast_title_job, "age_contrast_title")
run_rating_analyses_job = _runner(rating_analyses_job, "rating_analyses")
run_publish_all_results = _runner(publish_all_results, "all_results")
run_export_catalogue_tsv = _runner(export_catalogue_tsv, "catalogue_tsv")
run_reload_published_result = _runner(reload_published_result, "reload")

EXPORT_CATALOGUE_TSV_SQL = r"""
WITH p AS (
    SELECT movie_id,
           TRY_CAST(NULLIF(regexp_extract(raw_title, '\(([0-9]+)\)$', 1), '') AS INTEGER) AS year,
           regexp_replace(raw_title, ' \([0-9]+\)$', '') AS title,
           list_filter(string_split(raw_genres, '|'), lambda g: g <> '') AS genres
    FROM movies
)
SELECT CAST(movie_id AS VARCHAR) || chr(9) || coalesce(title, '') || chr(9) || coalesce(CAST(year AS VARCHAR), '')
       || chr(9) || coalesce(array_to_string(genres, '|'), '') AS line
FROM p
"""
