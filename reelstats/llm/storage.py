"""Reading the corpus tables and keeping intermediate results where every executor finds them."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.workspace import stored

__all__ = ["read_corpus", "set_text_batches", "stored", "text_udf"]


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Texts handed to a Python worker at a time; some are very long.
TEXTS_PER_BATCH = 500
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def set_text_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches, which are sized for short rows, unless they are as small already."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= TEXTS_PER_BATCH:
        spark.conf.set(_BATCH_SETTING, TEXTS_PER_BATCH)


def text_udf(spark: SparkSession, function: Callable[..., pa.Array], returns: str):
    """An Arrow function over texts, in batches that keep workers small."""
    set_text_batches(spark)
    return F.arrow_udf(function, returns)
