"""Running a stream until it has caught up with its source.

Queries publish each micro-batch as a version of their result (see
`reelstats.versions`).  A batch that is run again after a failure replaces its
own earlier attempt, which together with the query's checkpoint gives
exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_until_caught_up(
    stream: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, publishing each, then stop.

    The checkpoint records which files and batches are done, so running the
    same query again later resumes where it stopped.  A long-running
    deployment would use a processing-time trigger instead.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
