"""Delivered rating files: raw tab-separated lines to typed ratings.

Two readers over the same lines (`file_name, line_no, line`):

* `parse_lenient` reads like the project's original loader: positional
  fields, padded or cut to four, anything that is not a number is null.
* `validate_lines` is the strict ingest: a line is accepted only when it is
  exactly four plain non-negative integers in range; every other line is
  rejected with a reason, so accepted plus rejected equals all lines.

Both are column expressions over one row, so they run in one pass with no
shuffle however many files are delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.tables import read_table
from reelstats.workspace import new_output_dir

BYTE_ORDER_MARK = "\ufeff"
FIELDS = [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "int"), ("rated_at", "bigint")]


def _cleaned(lines: DataFrame) -> DataFrame:
    bom = F.when(F.col("line").startswith(BYTE_ORDER_MARK), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    staged = lines.withColumn("_nobom", bom)
    text = F.when(F.col("_nobom").endswith("\r"), F.expr("substring(_nobom, 1, length(_nobom) - 1)")).otherwise(
        F.col("_nobom")
    )
    return staged.withColumn("_text", text).drop("_nobom")


def _lenient_number(field: Column, dtype: str) -> Column:
    trimmed = F.regexp_replace(field, r"^ +| +\z", "")
    return F.when(trimmed.rlike(r"^-?[0-9]+\z"), trimmed.try_cast(dtype))


def parse_lenient(lines: DataFrame) -> DataFrame:
    """`file_name, line_no, user_id, movie_id, rating, rated_at` for each non-empty line.

    Fields are split on tabs; missing ones are null and extra ones ignored.
    A field becomes a number when, after trimming spaces, it is an optional
    minus sign and digits that fit the column; otherwise it is null.
    """
    cleaned = _cleaned(lines).where(F.col("_text") != "")
    parts = F.split(F.col("_text"), "\t")
    return cleaned.select(
        "file_name",
        "line_no",
        *[_lenient_number(F.get(parts, i), dtype).alias(name) for i, (name, dtype) in enumerate(FIELDS)],
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and `reason` (null when accepted).

    Accepted: exactly four tab-separated fields of ASCII digits only, user and
    movie ids at least 1, rating 1 to 5, every value within a signed 64-bit
    integer.  Reasons, first failing check first: `blank`, `comment`,
    `field_count`, `not_a_number` (headers land here), `out_of_range`.
    """
    cleaned = _cleaned(lines)
    parts = F.split(F.col("_text"), "\t")
    fields = [F.get(parts, i) for i in range(4)]
    digits = [f.rlike(r"^[0-9]+\z") for f in fields]
    values = [f.try_cast("bigint") for f in fields]
    in_range = (values[0] >= 1) & (values[1] >= 1) & values[2].between(1, 5) & values[3].isNotNull()
    reason = (
        F.when(F.trim(F.col("_text")) == "", "blank")
        .when(F.col("_text").startswith("#"), "comment")
        .when(F.size(parts) != 4, "field_count")
        .when(~(digits[0] & digits[1] & digits[2] & digits[3]), "not_a_number")
        .when(~F.coalesce(in_range, F.lit(False)), "out_of_range")
    )
    return cleaned.select(
        "file_name",
        "line_no",
        "line",
        *[F.when(reason.isNull(), v.cast(dtype)).alias(name) for v, (name, dtype) in zip(values, FIELDS)],
        reason.alias("reason"),
    )


def accepted_ratings(validated: DataFrame) -> DataFrame:
    """Accepted lines as typed ratings with their file and line number."""
    return validated.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[name for name, _ in FIELDS]
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Rejected lines with their text and reason, for the quarantine."""
    return validated.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_counts(validated: DataFrame) -> DataFrame:
    """Accepted and rejected line counts per delivered file."""
    return validated.groupBy("file_name").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )


def ingest_rating_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate lines and publish `accepted`, `quarantine` and `file_counts` under `out_dir`.

    Validation is stored once (checkpoint) and the three tables are cut from
    it.  Returns the accepted ratings as written.
    """
    validated = validate_lines(lines).checkpoint()
    accepted_ratings(validated).write.mode("errorifexists").parquet(f"{out_dir}/accepted")
    rejected_lines(validated).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    file_counts(validated).write.mode("errorifexists").parquet(f"{out_dir}/file_counts")
    return lines.sparkSession.read.parquet(f"{out_dir}/accepted")


def run_parse_rating_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the `rating_lines` table in `data_dir` leniently."""
    return parse_lenient(read_table(spark, data_dir, "rating_lines"))


def run_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the `rating_lines` table in `data_dir` into a fresh shared folder."""
    return ingest_rating_lines(read_table(spark, data_dir, "rating_lines"), new_output_dir(spark, "ingest"))


PARSE_RATING_LINES_LENIENT_SQL = r"""
WITH c AS (
    SELECT file_name, line_no,
           CASE WHEN suffix(l1, chr(13)) THEN l1[1:length(l1) - 1] ELSE l1 END AS t
    FROM (SELECT *, CASE WHEN prefix(line, chr(65279)) THEN line[2:] ELSE line END AS l1 FROM rating_lines)
),
f AS (SELECT file_name, line_no, string_split(t, chr(9)) AS p FROM c WHERE t <> ''),
g AS (SELECT file_name, line_no,
             regexp_replace(p[1], '^ +| +$', '', 'g') AS a, regexp_replace(p[2], '^ +| +$', '', 'g') AS b,
             regexp_replace(p[3], '^ +| +$', '', 'g') AS c, regexp_replace(p[4], '^ +| +$', '', 'g') AS d
      FROM f)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS movie_id,
       CASE WHEN regexp_full_match(c, '-?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS rating,
       CASE WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS rated_at
FROM g
"""

INGEST_RATING_LINES_SQL = r"""
WITH c AS (
    SELECT file_name, line_no,
           CASE WHEN suffix(l1, chr(13)) THEN l1[1:length(l1) - 1] ELSE l1 END AS t
    FROM (SELECT *, CASE WHEN prefix(line, chr(65279)) THEN line[2:] ELSE line END AS l1 FROM rating_lines)
),
f AS (SELECT file_name, line_no, string_split(t, chr(9)) AS p FROM c),
v AS (SELECT file_name, line_no, p,
             TRY_CAST(p[1] AS BIGINT) AS u, TRY_CAST(p[2] AS BIGINT) AS m,
             TRY_CAST(p[3] AS BIGINT) AS r, TRY_CAST(p[4] AS BIGINT) AS ts
      FROM f
      WHERE len(p) = 4 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+')
        AND regexp_full_match(p[3], '[0-9]+') AND regexp_full_match(p[4], '[0-9]+'))
SELECT file_name, line_no, u AS user_id, m AS movie_id, CAST(r AS INTEGER) AS rating, ts AS rated_at
FROM v WHERE u >= 1 AND m >= 1 AND r BETWEEN 1 AND 5 AND ts IS NOT NULL
"""
