"""Tab-separated publishing and reading, rating-file lines and the publishing jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.plans import jobs
from reelstats.sources import rating_lines
from reelstats.sources.tsv import read_tsv, reload_result, tsv_lines, write_tsv
from reelstats.tables import RATING_LINES_SCHEMA, RatingTables
from tests.tables import make_tables, user


def test_tsv_lines_have_no_quotes_and_empty_nulls(spark):
    df = spark.createDataFrame(
        [(1, ' spaced "quoted" ', None, ["a", "b"]), (2, "", 2.5, None)],
        "id int, text string, value double, tags array<string>",
    )
    assert [r.line for r in tsv_lines(df).collect()] == ['1\t spaced "quoted" \t\ta|b', "2\t\t2.5\t"]


def test_write_tsv_round_trip_and_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, None)], "n int, s string").orderBy("n")
    path = os.path.join(scratch, "out")
    write_tsv(df, path)
    back = read_tsv(spark, path, T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType())]))
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(1, "a"), (2, None), (3, "c")], key=str)
    with pytest.raises(AnalysisException):
        write_tsv(df, path)


def test_lenient_reader_pads_cuts_and_nulls(spark, scratch):
    path = os.path.join(scratch, "in.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('1\t"2"\t3\n4\t5\n6\t7\t8\t9\nx\t10\t11\n')
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("a", "b", "c")])
    got = [tuple(r) for r in read_tsv(spark, path, schema).collect()]
    assert got == [(1, None, 3), (4, 5, None), (6, 7, 8), (None, 10, 11)]


def test_reload_result_infers_types(spark, scratch):
    path = os.path.join(scratch, "res")
    write_tsv(spark.createDataFrame([("Film", 1999, 7)], "title string, year int, count long"), path)
    back = reload_result(spark, path, ["title", "year", "count"])
    assert back.columns == ["title", "year", "count"]
    assert dict(back.dtypes)["year"] == "int"
    assert back.first().title == "Film"


# Made-up delivered lines covering each kind of damage.
LINES = [
    ("w1.tsv", 1, "﻿10\t20\t4\t1000"),
    ("w1.tsv", 2, "11\t21\t5\t1001\r"),
    ("w1.tsv", 3, "userID\tmovieID\trating\ttimestamp"),
    ("w1.tsv", 4, "# comment"),
    ("w1.tsv", 5, ""),
    ("w1.tsv", 6, "12\t22\t3"),
    ("w1.tsv", 7, "13\t23\t3\t1002\textra"),
    ("w1.tsv", 8, "14\t24\t4.0\t1003"),
    ("w1.tsv", 9, '15\t"25"\t2\t1004'),
    ("w1.tsv", 10, "16\t26\t 3 \t1005"),
    ("w2.tsv", 1, "-17\t27\t2\t1006"),
    ("w2.tsv", 2, "0\t28\t2\t1007"),
    ("w2.tsv", 3, "18\t29\t6\t1008"),
    ("w2.tsv", 4, "19\t30\t1\t99999999999999999999"),
    ("w2.tsv", 5, "19\t30\t1\t1009"),
    ("w2.tsv", 6, "19\t30\t1\t1009"),
    ("w2.tsv", 7, "   "),
]


def test_lenient_line_parsing(spark):
    lines = spark.createDataFrame(LINES, RATING_LINES_SCHEMA)
    got = {(r.file_name, r.line_no): (r.user_id, r.movie_id, r.rating, r.rated_at) for r in
           rating_lines.parse_lenient(lines).collect()}
    assert ("w1.tsv", 5) not in got
    assert got[("w1.tsv", 1)] == (10, 20, 4, 1000)
    assert got[("w1.tsv", 2)] == (11, 21, 5, 1001)
    assert got[("w1.tsv", 3)] == (None, None, None, None)
    assert got[("w1.tsv", 6)] == (12, 22, 3, None)
    assert got[("w1.tsv", 7)] == (13, 23, 3, 1002)
    assert got[("w1.tsv", 8)] == (14, 24, None, 1003)
    assert got[("w1.tsv", 9)] == (15, None, 2, 1004)
    assert got[("w1.tsv", 10)] == (16, 26, 3, 1005)
    assert got[("w2.tsv", 1)] == (-17, 27, 2, 1006)
    assert got[("w2.tsv", 4)] == (19, 30, 1, None)
    assert got[("w2.tsv", 7)] == (None, None, None, None)


def test_strict_ingest_accepts_only_clean_lines(spark, scratch):
    lines = spark.createDataFrame(LINES, RATING_LINES_SCHEMA)
    validated = rating_lines.validate_lines(lines)
    accepted = {(r.file_name, r.line_no) for r in rating_lines.accepted_ratings(validated).collect()}
    assert accepted == {("w1.tsv", 1), ("w1.tsv", 2), ("w2.tsv", 5), ("w2.tsv", 6)}
    reasons = {(r.file_name, r.line_no): r.reason for r in rating_lines.rejected_lines(validated).collect()}
    assert reasons[("w1.tsv", 3)] == "not_a_number"
    assert reasons[("w1.tsv", 4)] == "comment"
    assert reasons[("w1.tsv", 5)] == "blank"
    assert reasons[("w1.tsv", 6)] == "field_count"
    assert reasons[("w2.tsv", 2)] == "out_of_range"
    assert reasons[("w2.tsv", 4)] == "out_of_range"
    assert len(accepted) + len(reasons) == len(LINES)
    written = rating_lines.ingest_rating_lines(lines, os.path.join(scratch, "ingest"))
    assert written.count() == 4
    per_file = {r.file_name: (r.accepted, r.rejected) for r in spark.read.parquet(os.path.join(scratch, "ingest", "file_counts")).collect()}
    assert per_file == {"w1.tsv": (2, 8), "w2.tsv": (2, 5)}
    assert spark.read.parquet(os.path.join(scratch, "ingest", "quarantine")).count() == 13


def _small_tables(spark):
    ratings = [(u, m, (u + m) % 5 + 1) for m in range(1, 4) for u in range(1, 13)]
    users = [user(u, gender="F" if u % 2 else "M", age=18 if u < 7 else 35, occupation_id=1 if u < 5 else 4) for u in range(1, 13)]
    movies = [(1, "One (1990)", "Drama|Comedy"), (2, "Two (1991)", "Drama"), (3, "Three", None)]
    return make_tables(spark, ratings, users, movies)


def test_catalogue_counts_job_publishes_seven_sorted_folders(spark, scratch):
    t = _small_tables(spark)
    out = os.path.join(scratch, "counts")
    table = jobs.catalogue_counts_job(t, out)
    assert sorted(os.listdir(out)) == sorted(jobs.counts.CATALOGUE_RESULTS)
    lines = [r.value for r in spark.read.text(os.path.join(out, "users_by_age")).collect()]
    assert [int(line.split("\t")[1]) for line in lines] == sorted((int(x.split("\t")[1]) for x in lines), reverse=True)
    assert table.where(F.col("result") == "users_by_age").count() == 2


def test_vote_share_job_and_publish_all(spark, scratch):
    t = _small_tables(spark)
    table = jobs.vote_share_job(t, os.path.join(scratch, "shares"))
    assert table.columns == ["result", "occupation", "gender", "age", "title", "year", "vote_proportion", "votes"]
    summary = {r.result: r.lines for r in jobs.publish_all_results(t, os.path.join(scratch, "all")).collect()}
    assert len(summary) == 7 + 6 + 13 + 1
    assert summary["counts/users_by_gender"] == 2


def test_export_catalogue_fails_on_existing_folder(spark, scratch):
    t = make_tables(spark, movies=[(1, " Spaced  (1990)", "a||b"), (2, None, None)])
    out = os.path.join(scratch, "catalogue")
    lines = sorted(r.line for r in jobs.export_catalogue_tsv(t, out).collect())
    assert lines == ["1\t Spaced \t1990\ta|b", "2\t\t\t"]
    with pytest.raises(AnalysisException):
        jobs.export_catalogue_tsv(t, out)


def test_reload_published_result_reads_the_tables(spark, data_root, scratch):
    t = RatingTables.load(spark, os.path.join(data_root, "sf0.001"))
    back = jobs.reload_published_result(t, os.path.join(scratch, "reload"))
    assert back.columns == ["title", "year", "count"]
    assert back.count() > 0
