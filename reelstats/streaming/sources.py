"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.tables import RATINGS_SCHEMA


def read_ratings_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Ratings delivered as parquet files into `landing_dir`, read as an unbounded stream.

    Files are taken oldest first, up to `files_per_batch` per micro-batch, so
    deliveries written in ingestion order are processed in that order.  Every
    micro-batch publishes a whole result, so few large ones cost least.
    """
    return (
        spark.readStream.schema(RATINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )
