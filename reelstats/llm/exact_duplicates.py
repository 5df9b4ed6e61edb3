"""Exact deduplication against a persistent index of text digests.

The index is a table of the digests seen so far, bucketed and sorted by
digest.  A new batch is reduced to one row per digest, the digests that the
index lacks are found with a sort-merge anti-join and appended, and every
document of the batch then learns from the index which row stands for its
text.  The index's own rows are never shuffled again.

A batch has a name.  Adding it again under the same name gives the same result,
so a run that failed after its digests were stored can simply be repeated.

Texts are equal when they are identical after lower-casing A-Z only.  A null
text counts as empty.  Of equal new texts the row with the largest `doc_id`
stays (null ids come last); of rows that repeat this id too, one stays.  Texts
already in the index keep the row that was kept first.  Only DataFrame and SQL
functions are used.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.storage import read_corpus, stored
from reelstats.workspace import new_output_dir

_NO_ID = -(2**63)


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lowered, 256))


class DigestIndex:
    """The stored digests, as table `name` with its files in `location`.

    Opening an index that exists continues it.  `buckets` counts only when the
    table is created and defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, buckets: int | None = None):
        self.spark, self.name = spark, name
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    @property
    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Add a batch; returns a row per document: doc_id, keep_id, group_size, kept, digest.

        `group_size` counts the batch's rows with the same text.  An empty
        batch gives an empty result and leaves the index as it was.  A batch
        without a name gets one of its own and can't be repeated.
        """
        batch = batch or uuid.uuid4().hex
        digests = stored(
            docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")),
            "digests",
        )
        groups = stored(
            digests.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"),
                F.max_by("row", F.coalesce("doc_id", F.lit(_NO_ID))).alias("keep_row"),
                F.count("*").alias("group_size"),
            ),
            "digest-groups",
        )
        new = groups.join(self.table.hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id", F.lit(batch).alias("batch")).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

        known = self.table.hint("merge").withColumnRenamed("keep_id", "stands_for")
        stays = (F.col("batch") == batch) & F.col("keep_id").eqNullSafe(F.col("stands_for"))
        standing = stored(
            groups.join(known, "digest").select(
                "digest", "group_size", F.col("stands_for").alias("keep_id"), F.when(stays, F.col("keep_row")).alias("keep_row")
            ),
            "digest-standing",
        )
        return digests.join(standing, "digest").select(
            "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"), "digest"
        )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a fresh folder of the shared work folder.

    Its table stays in the catalogue until the caller drops it, which leaves the files.
    """
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", new_output_dir(spark, "digest-index"))


def drop_exact_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """The documents of a batch that stay, with all their columns, in no particular order.

    Only ids and digests of the rows that go are matched with the documents.
    Where a row that stays is repeated with its id, one of the repeats is taken.
    """
    decisions = stored(index.add(docs, batch).select("digest", "doc_id", "kept"), "digest-decisions")
    rows = decisions.groupBy("digest", "doc_id").agg(F.count("*").alias("n"), F.bool_or("kept").alias("kept")).where("n > 1 or not kept")
    rows = stored(rows.select(F.col("digest").alias("same"), F.col("doc_id").alias("of"), "kept"), "digest-decided")
    marked = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), text_digest(F.col("text")).alias("digest"))
    same = (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("of"))
    staying = marked.join(rows.hint("merge"), same, "left_anti").select("doc.*")  # copies grow with the corpus
    repeated = rows.where("kept")
    if repeated.isEmpty():
        return staying
    return staying.unionByName(marked.join(repeated, same, "left_semi").dropDuplicates(["digest", "doc_id"]).select("doc.*"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stands for its text."""
    decisions = new_index(spark).add(read_corpus(spark, data_dir, "documents"))
    return decisions.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
