"""Repeated passages: seed documents with winnowed anchors, extend the matches and remove later copies.

A passage of at least `length` words that also stands in a document with a
smaller `doc_id` is removed word for word.  Everything is judged on the texts
as they came, not on what is left of them.

1. Every window of `length` words picks the group of `SEED` words with the
   smallest hash inside it.  Equal windows pick equal groups, so two documents
   that share a passage share its anchors.
2. Documents meet on their anchors.  An anchor that only one document has goes
   no further.
3. Around a shared anchor, a match is extended to both sides through the
   windows that picked it.  They are compared by digest among all occurrences
   at once, since pairs would grow with the square of a passage's copies.
4. The windows that a smaller document also has are joined to maximal passages.

Before documents meet, those that come in one batch settle equal stretches
among themselves, and only the smallest of them goes on for the rest.

Words are runs of characters other than ASCII white space and are compared
unchanged.  Null texts have no words.  A row without a `doc_id` counts as later
than all others.  Repeated rows count as one document, which isn't later than
itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.shingles import gram_hashes, word_hashes
from reelstats.llm.storage import read_corpus, set_text_batches, stored, text_udf

LENGTH = 13
SEED = 5
#: Bytes kept of a window's digest.  The anchor's eight bytes must agree as well.
_DIGEST = 6
_LAST = 2**63 - 1
_STRETCH = "anchor long, doc_id long, start int, digests binary, settled boolean"


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchors, starts, windows): stretch i holds the windows from starts[i] on that picked anchors[i]."""
    words = word_hashes(text.split())
    windows = gram_hashes(words, length)
    if not len(windows):
        return windows, np.empty(0, np.int64), windows
    seeds = gram_hashes(words, SEED)
    picked = np.lib.stride_tricks.sliding_window_view(seeds, length - SEED + 1).argmin(axis=1) + np.arange(len(windows))
    starts = np.flatnonzero(np.diff(picked, prepend=-1))
    return seeds[picked[starts]], starts, windows


def _settled(anchors: np.ndarray, windows: np.ndarray, first: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same stretch in this batch."""
    place = np.arange(len(windows)) - np.repeat(first, np.diff(first, append=len(windows)))
    content = anchors + np.add.reduceat(windows * (2 * place + 1).astype(np.uint64), first)
    _, same = np.unique(content, return_inverse=True)
    lowest = np.full(same.max() + 1, _LAST)
    np.minimum.at(lowest, same, ids)
    return lowest[same] < ids


def _find_stretches(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(text.as_py(), length) for text in batch["text"]]
            anchors, starts, windows = (np.concatenate(part) for part in zip(*found)) if found else ((),) * 3
            if not len(anchors):
                continue
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(part[0]) for part in found])
            before = np.cumsum([0, *(len(part[2]) for part in found)])[:-1]
            first = starts + np.repeat(before, [len(part[0]) for part in found])
            digests = windows.view(np.uint8).reshape(-1, 8)[:, :_DIGEST].tobytes()
            ends = np.append(first, len(windows)).astype(np.int32) * _DIGEST
            yield pa.RecordBatch.from_pydict({
                "anchor": anchors.view(np.int64),
                "doc_id": ids,
                "start": starts.astype(np.int32),
                "digests": pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(digests)]),
                "settled": _settled(anchors, windows, first, ids),
            })

    return find


def _passages(length: int):
    def join(starts: pa.Array) -> pa.Array:
        out = []
        for row in starts:
            at = np.unique(row.values.to_numpy())
            breaks = np.flatnonzero(np.diff(at) > length)
            out.append([{"start": int(a), "end": int(b) + length} for a, b in zip(at[[0, *(breaks + 1)]], at[[*breaks, -1]])])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return join


def _order(doc_id: Column) -> Column:
    return F.coalesce(doc_id, F.lit(_LAST))


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, passages) for documents with passages to remove: word positions `start` and `end` (exclusive).

    Passages that touch or overlap are one.  A missing id is given as the largest number.
    """
    if length < SEED:
        raise ValueError(f"passages must have at least {SEED} words")
    spark = docs.sparkSession
    set_text_batches(spark)
    texts = docs.where(F.col("text").isNotNull()).select(_order(F.col("doc_id")).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(_find_stretches(length), _STRETCH)

    # A settled stretch needs no comparison, so it is dealt by document instead of crowding its anchor.
    found = found.withColumn("apart", F.when(F.col("settled"), F.col("doc_id")))
    meeting = Window.partitionBy("anchor", "apart")
    shared = found.withColumn("lowest", F.min("doc_id").over(meeting)).withColumn("highest", F.max("doc_id").over(meeting))
    shared = shared.where("settled or lowest < highest")

    places = F.sequence(F.lit(0), (F.length("digests") / _DIGEST).cast("int") - 1)
    windows = shared.select("anchor", "apart", "doc_id", "start", "settled", "digests", F.explode(places).alias("place"))
    windows = windows.select(
        "anchor", "apart", "doc_id", "settled", (F.col("start") + F.col("place")).alias("start"),
        F.substring("digests", F.col("place") * _DIGEST + 1, F.lit(_DIGEST)).alias("digest"),
    )
    equal = Window.partitionBy("anchor", "apart", "digest")
    repeated = windows.withColumn("lowest", F.min("doc_id").over(equal)).where("settled or lowest < doc_id")
    join = text_udf(spark, _passages(length), "array<struct<start: int, end: int>>")
    return repeated.groupBy("doc_id").agg(F.collect_list("start").alias("starts")).select("doc_id", join("starts").alias("passages"))


def _remove(texts: pa.Array, passages: pa.Array) -> pa.Array:
    out = []
    for text, row in zip(texts, passages):
        words = (text.as_py() or b"").split()
        kept, at = [], 0
        for passage in row.as_py() or ():
            kept += words[at : passage["start"]]
            at = passage["end"]
        kept += words[at:]
        out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode()})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and its other words as `text`, joined by one space."""
    passages = stored(repeated_passages(docs, length), "repeated-passages").withColumnRenamed("doc_id", "later")
    remove = text_udf(docs.sparkSession, _remove, "struct<n_words: long, n_removed: long, text: string>")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    marked = texts.join(passages, _order(F.col("doc_id")) == F.col("later"), "left")
    return marked.select("doc_id", remove("text", "passages").alias("left")).select("doc_id", "left.*")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words repeat a passage of an earlier one, and a digest of the rest."""
    cleaned = without_repeats(read_corpus(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
