"""Command line: run one query or stream over a folder of parquet tables.

    python -m reelstats list
    python -m reelstats top10_movies_by_occupation /data/ratings-tables --show 20
    python -m reelstats vote_shares ... --out /shared/results/shares
    python -m reelstats movie_votes_stream /data/ratings-tables --landing /shared/landing --state /shared/votes

Jobs write under the session's `spark.checkpoint.dir`; `--out` writes the
returned rows as parquet to a new folder.  A stream takes in the rating files
that arrived in `--landing` since its last run with the same `--state`, where
it keeps its progress and its results.  Spark settings come from
`spark-submit` or the environment as usual.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelstats.catalog import runners, streams
from reelstats.streaming.sources import read_ratings_stream
from reelstats.tables import RatingTables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelstats")
    parser.add_argument("query", help="query or stream name, or `list`")
    parser.add_argument("data_dir", nargs="?", help="folder with ratings/users/movies/occupations parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--landing", help="streams: folder in which rating files arrive")
    parser.add_argument("--state", help="streams: folder for progress and results, the same in every run")
    args = parser.parse_args(argv)
    queries, streaming = runners(), streams()
    if args.query == "list":
        print("\n".join(sorted([*queries, *streaming])))
        return 0
    if args.query not in queries | streaming or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing data_dir; try `list`")
    if args.query in streaming and not (args.landing and args.state):
        parser.error("streams need --landing and --state")
    spark = SparkSession.builder.appName(f"reelstats-{args.query}").getOrCreate()
    if args.query in streaming:
        arriving, tables = read_ratings_stream(spark, args.landing), RatingTables.load(spark, args.data_dir)
        result = streaming[args.query](arriving, tables, f"{args.state}/result", f"{args.state}/checkpoint")
        if result is None:
            print("nothing has arrived yet")
            return 0
    else:
        result = queries[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
