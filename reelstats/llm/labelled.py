"""Training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in this many is held out from training, by the CRC-32 of its id as text.
FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, *more: str) -> DataFrame:
    """Up to `per_class` labelled documents of each class that are not held out, as (text, label, `more` columns).

    They are chosen by a hash of their id.  At most twice `per_class` ids are
    broadcast, so the documents are read once and not shuffled.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = None
    for value in (0, 1):
        some = usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    return docs.select("doc_id", "text", *more).join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label", *more)
