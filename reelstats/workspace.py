"""Where jobs put what they write when the caller names no folder.

Jobs write under the shared folder the cluster names in
`spark.checkpoint.dir`, the same place `DataFrame.checkpoint()` uses, so
every executor and the driver see the same files.  Each run takes a fresh
sub-folder and never removes anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path that does not exist yet, for one run of job `name`."""
    return f"{shared_root(spark)}/reelstats/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared work folder and read it back.

    This ends the lineage, so a lost executor costs a re-read instead of a
    re-run.  Spark also learns the table's true size, and so picks broadcast
    or shuffled joins by measurement and can split a shuffled join's hot keys.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
