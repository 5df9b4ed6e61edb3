"""Streams over ratings delivered as files: final results, resumption and exactly-once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from reelstats.__main__ import main
from reelstats.streaming.sources import read_ratings_stream
from reelstats.tables import RatingTables

DELIVERIES = 4


def deliver(tables: RatingTables, landing: str, parts: range) -> None:
    """Write the chosen slices of the ratings (by ingestion time) as separate deliveries."""
    # A global window is fine for the few thousand rows of the smallest tables.
    ranked = tables.ratings.withColumn("_slice", F.ntile(DELIVERIES).over(Window.orderBy("ingested_at")) - 1)
    for i in parts:
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{landing}/delivery={i:03d}")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return RatingTables.load(spark, os.path.join(data_root, "sf0.001"))


def run_in_two_halves(spark, tables, scratch, query):
    landing, out, checkpoint = (os.path.join(scratch, d) for d in ("landing", "out", "checkpoint"))
    deliver(tables, landing, range(0, 2))
    query(read_ratings_stream(spark, landing, files_per_batch=1), tables, out, checkpoint)
    deliver(tables, landing, range(2, DELIVERIES))
    return query(read_ratings_stream(spark, landing, files_per_batch=1), tables, out, checkpoint)


def test_streams_run_from_the_command_line(data_root, tables, scratch):
    folder, landing = os.path.join(data_root, "sf0.001"), f"{scratch}/landing"
    run = ["movie_votes_stream", folder, "--landing", landing, "--state", f"{scratch}/state"]
    deliver(tables, landing, range(0, 2))
    assert main([*run, "--out", f"{scratch}/first"]) == 0
    deliver(tables, landing, range(2, DELIVERIES))
    assert main([*run, "--out", f"{scratch}/second"]) == 0
    votes = tables.spark.read.parquet(f"{scratch}/second")
    known = tables.ratings.where("user_id is not null").join(tables.movies, "movie_id", "left_semi")
    assert votes.agg(F.sum("votes")).first()[0] == known.count()
    with pytest.raises(SystemExit):
        main(["movie_votes_stream", folder])
