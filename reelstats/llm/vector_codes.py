"""Product quantisation with equal-average search.

Vectors become whole numbers, floor(scale * x), and are cut into `PARTS` equal
consecutive parts.  Each part position has a codebook of `ENTRIES` entries, and
a vector's code holds the number of the nearest entry for each of its parts.

The nearest entry is found by equal-average search.  By the Cauchy-Schwarz
inequality, two parts of d components whose sums differ by g are at least
g * g / d apart in squared distance.  So entries are sorted by sum, and the
search expands from a part's own sum outward until this bound strictly exceeds
the best distance.  Entries beyond can't be nearest, nor can they tie.

Codebooks start as the parts of the vectors with the smallest ids and are
refined by rounds of assigning parts and averaging them.  Each task adds up its
own parts, so what is gathered has the size of the codebooks, not of the data.

Vectors that are null or hold null or non-finite components take no part.
Shorter vectors count as filled up with zeros.  Scaled components beyond
`LARGEST` count as `LARGEST`, so that squared distances stay exact.  Rows
without an id are coded like all others and come last when codebooks start.
With fewer vectors than entries, codebooks are smaller.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.storage import read_corpus, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 2**26
#: Beyond every sum of components.
_FAR = 2**40


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `parts` the nearest row of `entries` (the first of equally near ones) and its squared distance."""
    by_sum = np.argsort(entries.sum(axis=1), kind="stable")
    sums = np.concatenate([[-_FAR], entries[by_sum].sum(axis=1), [_FAR]])
    own = parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))
    searching = np.arange(len(parts))
    while len(searching):
        up, down = sums[above[searching]] - own[searching], own[searching] - sums[below[searching]]
        gap = np.minimum(up, down)
        # gap * gap / width > best, in whole numbers; the outermost sums stand for no entry
        within = (gap < _FAR // 2) & (-(-np.minimum(gap, _FAR // 2**10) ** 2 // parts.shape[1]) <= best[searching])
        searching, upward = searching[within], (up <= down)[within]
        entry = by_sum[np.where(upward, above[searching], below[searching]) - 1]
        distance = ((parts[searching] - entries[entry]) ** 2).sum(axis=1)
        nearer = (distance < best[searching]) | ((distance == best[searching]) & (entry < found[searching]))
        best[searching[nearer]], found[searching[nearer]] = distance[nearer], entry[nearer]
        above[searching] += upward
        below[searching] -= ~upward
    return found, best


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """(vector, part, component), filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = vectors.flatten().to_numpy()
    return out.reshape(len(vectors), PARTS, -1)


def _add_up(codebooks: np.ndarray):
    """Per task: how many parts each entry is nearest to, and their sum."""
    n_parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((n_parts, n_entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], n_parts * width)
            for part in range(n_parts):
                entry, _ = nearest_entries(vectors[:, part], codebooks[part])
                np.add.at(sums[part], entry, vectors[:, part])
                counts[part] += np.bincount(entry, minlength=n_entries)
        used = np.argwhere(counts)
        yield pa.RecordBatch.from_pydict({
            "part": used[:, 0], "entry": used[:, 1], "n": counts[counts > 0],
            "total": pa.array(list(sums[counts > 0]), pa.list_(pa.int64())),
        })

    return add_up


def _encode(codebooks: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], codebooks.shape[0] * codebooks.shape[2])
            found = [nearest_entries(vectors[:, part], codebook) for part, codebook in enumerate(codebooks)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "label": batch["label"],
                "code": pa.array([code.tobytes() for code in codes], pa.binary()),
                "error": sum(distance for _, distance in found),
            })

    return encode


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with whole-number components, for vectors without gaps."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limited = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    return vectors.where(finite).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(limited(x)).cast("long")).alias("vector"))


def train_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for the output of `whole_vectors`, which is read once a round."""
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so codebooks have 1 to 256 entries")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // PARTS)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = [row["vector"] + [0] * (width * PARTS - len(row["vector"])) for row in first]
    codebooks = np.array(start, np.int64).reshape(len(first), PARTS, width).swapaxes(0, 1).copy()
    for _ in range(rounds if width else 0):
        added = vectors.select("vector").mapInArrow(_add_up(codebooks), "part long, entry long, n long, total array<long>")
        sums = added.select("part", "entry", "n", F.posexplode("total").alias("place", "total"))
        for row in sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            codebooks[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): a byte for each part, and the squared distance to what the code stands for."""
    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(_encode(codebooks), f"vec_id long, label {label}, code binary, error long")


def decode_vector(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The whole-number vector that a code stands for."""
    return codebooks[np.arange(len(codebooks)), np.frombuffer(code, np.uint8)].reshape(-1)


def vector_codes(vectors: DataFrame) -> DataFrame:
    """Codes and errors of all usable vectors, with the summed error of each label and a digest of the codebooks."""
    whole = stored(whole_vectors(vectors), "whole-vectors")
    codebooks = train_codebooks(whole)
    coded = stored(encode_vectors(whole, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes for all embeddings, and how much each label loses by them."""
    return vector_codes(read_corpus(spark, data_dir, "embeddings"))
