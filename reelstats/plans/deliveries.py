"""Jobs that bring delivered data into stored tables.

Each merges by key into a table kept in versions (`reelstats.versions`), so
deliveries may come in any order, and one that comes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.plans.jobs import rating_analyses_job
from reelstats.sources.rating_lines import accepted_ratings, rejected_lines, validate_lines
from reelstats.sources.tsv import read_tsv
from reelstats.tables import SCHEMAS, RatingTables, read_table
from reelstats.versions import merge_into
from reelstats.workspace import new_output_dir

CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
EVENT_VALUES = ["rating", "rated_at", "user_id", "movie_id"]

#: The columns of the tab-separated input files, by table.
INPUT_FILES = {
    "ratings": T.StructType([f for f in SCHEMAS["ratings"] if f.name != "ingested_at"]),
    "users": SCHEMAS["users"],
    "movies": SCHEMAS["movies"],
    "occupations": SCHEMAS["occupations"],
}


def merge_current(stored: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """One current rating per user and movie: the latest given, ties to more stars.

    Rows with a null user, movie or rating are ignored; a null time is the earliest.
    """
    rows = delivered.select(*CURRENT_COLUMNS)
    rows = rows if stored is None else stored.select(*CURRENT_COLUMNS).unionByName(rows)
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    merged = rows.dropna(subset=["user_id", "movie_id", "rating"]).groupBy("user_id", "movie_id").agg(latest)
    return merged.select("user_id", "movie_id", "latest.rating", "latest.rated_at")


def movie_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every movie's score in `after`, with its new raters and changed ratings since `before`."""
    old = before.select("user_id", "movie_id", F.col("rating").alias("old_rating"))
    return (
        after.join(old, ["user_id", "movie_id"], "left")
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("raters"),
            F.avg("rating").alias("avg_rating"),
            F.count_if(F.col("old_rating").isNull()).alias("new_raters"),
            F.count_if(F.col("old_rating") != F.col("rating")).alias("changed_ratings"),
        )
    )


def merge_rating_files(ratings: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge delivered rating lines into the stored ratings and show what they changed per movie.

    Writes the current ratings to `<out_dir>/ratings` and the rejected lines,
    with their reasons, to `<out_dir>/quarantine`.
    """
    before = merge_into(f"{out_dir}/ratings", ratings, merge_current, "user_id")
    checked = validate_lines(lines)
    rejected_lines(checked).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    after = merge_into(f"{out_dir}/ratings", accepted_ratings(checked), merge_current, "user_id")
    return movie_changes(before, after)


def merge_events(stored: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """One row per event with the values of its latest delivery.

    Deliveries of the same time are ordered by their values.  `corrected` tells
    whether any two deliveries of the event differ.  A stored event counts as
    one delivery with its values, which is enough: had earlier ones differed,
    it would be marked already.
    """
    at = F.col("delivered_at")
    rows = deliveries.select(
        "event_id", *EVENT_VALUES, at.alias("first_delivered_at"), at.alias("last_delivered_at"), F.lit(False).alias("corrected")
    )
    if stored is not None:
        rows = stored.select(*rows.columns).unionByName(rows)
    values = F.struct(*EVENT_VALUES)
    merged = rows.groupBy("event_id").agg(
        F.max(F.struct("last_delivered_at", *EVENT_VALUES)).alias("latest"),
        F.min("first_delivered_at").alias("first_delivered_at"),
        (F.max("corrected") | ~F.min(values).eqNullSafe(F.max(values))).alias("corrected"),
    )
    return merged.select(
        "event_id", "latest.user_id", "latest.movie_id", "latest.rating", "latest.rated_at",
        "first_delivered_at", "latest.last_delivered_at", "corrected",
    )


def store_rating_events(deliveries: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of event deliveries into the table at `table_dir` and return it as stored."""
    return merge_into(table_dir, deliveries, merge_events, "event_id")


def column_summary(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Rows, filled values and value range of each column, as text, in one pass."""
    parts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(c).alias("filled"),
            F.min(c).cast("string").alias("lowest"),
            F.max(c).cast("string").alias("highest"),
        )
        for c in columns
    ]
    return df.agg(F.array(*parts).alias("parts")).select(F.lit(name).alias("table_name"), F.inline("parts"))


def load_tsv_inputs(spark: SparkSession, tsv_dir: str, out_dir: str) -> DataFrame:
    """Load the four inputs from tab-separated files, run the rating analyses on them, and report what was loaded.

    Reads `<tsv_dir>/<table>.tsv` (a file or a folder of files) and writes
    `<out_dir>/tables/<table>.parquet`, which `RatingTables.load` and every
    query can read, and the analyses to `<out_dir>/analyses`.
    """
    for name, schema in INPUT_FILES.items():
        read_tsv(spark, f"{tsv_dir}/{name}.tsv", schema).write.mode("errorifexists").parquet(f"{out_dir}/tables/{name}.parquet")
    t = RatingTables.load(spark, f"{out_dir}/tables")
    rating_analyses_job(t, f"{out_dir}/analyses")
    report = None
    for name, schema in INPUT_FILES.items():
        summary = column_summary(getattr(t, name), name, schema.names)
        report = summary if report is None else report.unionByName(summary)
    return report


def run_merge_rating_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the `rating_lines` of `data_dir` into its ratings, in a new stored table."""
    ratings, lines = read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "rating_lines")
    return merge_rating_files(ratings, lines, new_output_dir(spark, "merged_files"))


def run_rating_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events of the `rating_events` feed in `data_dir`, each once."""
    return store_rating_events(read_table(spark, data_dir, "rating_events"), new_output_dir(spark, "rating_events"))


MERGE_RATING_FILES_SQL = r"""
WITH p AS (SELECT string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), chr(9)) AS p FROM rating_lines),
d AS (SELECT TRY_CAST(p[1] AS BIGINT) AS user_id, TRY_CAST(p[2] AS BIGINT) AS movie_id,
             TRY_CAST(p[3] AS BIGINT) AS rating, TRY_CAST(p[4] AS BIGINT) AS rated_at
      FROM p WHERE len(p) = 4 AND len(list_filter(p, lambda x: regexp_full_match(x, '[0-9]+'))) = 4),
a AS (SELECT user_id, movie_id, rating, rated_at, true AS stored FROM ratings
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      UNION ALL SELECT *, false FROM d WHERE user_id >= 1 AND movie_id >= 1 AND rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS place,
             row_number() OVER (PARTITION BY user_id, movie_id, stored ORDER BY rated_at DESC NULLS LAST, rating DESC) AS own_place
      FROM a),
g AS (SELECT user_id, movie_id, max(rating) FILTER (place = 1) AS now, max(rating) FILTER (stored AND own_place = 1) AS old
      FROM r GROUP BY user_id, movie_id)
SELECT movie_id, count(*) AS raters, sum(now)::DOUBLE / count(*) AS avg_rating,
       count(*) FILTER (old IS NULL) AS new_raters, count(*) FILTER (old <> now) AS changed_ratings
FROM g GROUP BY movie_id
"""

RATING_EVENTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY delivered_at DESC, rating DESC NULLS LAST,
                  rated_at DESC NULLS LAST, user_id DESC NULLS LAST, movie_id DESC NULLS LAST) AS place FROM rating_events),
s AS (SELECT event_id, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at FROM rating_events GROUP BY event_id),
v AS (SELECT event_id, count(*) > 1 AS corrected
      FROM (SELECT DISTINCT event_id, user_id, movie_id, rating, rated_at FROM rating_events) GROUP BY event_id)
SELECT event_id, user_id, movie_id, rating, rated_at, first_delivered_at, last_delivered_at, corrected
FROM r JOIN s USING (event_id) JOIN v USING (event_id) WHERE place = 1
"""
