"""Text quality by a factorisation machine.

A text's features are its words, hashed into a fixed number of slots, and a
few numbers about its structure and length.  The machine adds a weight per
feature and an interaction per pair of features, which is the inner product of
two short vectors.  All pairs together cost no more than the features
themselves: the sum over pairs is half of (square of the sum - sum of squares).

The model is fitted on a bounded sample of labelled documents.  Source,
language, ids and labels are never features.  Null texts count as empty; texts
without words are scored by their structure alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.labelled import is_held_out, training_sample
from reelstats.llm.storage import read_corpus, stored, text_udf

#: Training documents of each class, at most.
TRAINING_PER_CLASS = 6_000
SLOTS = 1 << 14
FACTORS = 8
EPOCHS = 6
BATCH = 64
LEARNING_RATE = 0.02
PENALTY = 1e-4
THRESHOLD = 0.3

STRUCTURE = (
    "bias", "log words", "log characters", "letters", "upper case", "digits", "spaces", "line breaks", "symbols", "exclamation marks",
    "commas and full stops", "word length", "distinct words", "distinct lines", "distinct word pairs", "declared length",
)
FEATURES = "slots: binary, values: binary"


def features(text: str, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values: the structure first, then the distinct hashed words with a length of 1 together."""
    raw = text.encode("utf-8", "replace")
    codes = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    words = raw.lower().split()
    n = max(1, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    upper, lower = codes[65:91].sum(), codes[97:123].sum() + codes[128:].sum()
    marks = codes[33:48].sum() + codes[58:65].sum() + codes[91:97].sum() + codes[123:127].sum()
    stops = codes[44] + codes[46]
    structure = np.array([
        1.0, math.log1p(len(words)) / 10, math.log1p(len(text)) / 10, (upper + lower) / size, upper / max(1, upper + lower),
        min(1.0, 10 * codes[48:58].sum() / size), codes[32] / size, min(1.0, 20 * codes[10] / size), min(1.0, 5 * (marks - stops) / size),
        min(1.0, 10 * codes[33] / size), min(1.0, 10 * stops / size), min(3.0, len(raw) / n / 10), len(np.unique(hashes)) / n,
        len(set(lines)) / max(1, len(lines)), len(np.unique(pairs)) / max(1, len(pairs)),
        min(3.0, abs(math.log1p(max(0, n_chars or 0)) - math.log1p(len(text)))),
    ])
    slots, counts = np.unique(hashes % np.uint64(SLOTS), return_counts=True)
    weights = np.log1p(counts)
    weights /= max(1e-9, np.linalg.norm(weights))
    return np.concatenate([np.arange(len(structure)), slots.astype(np.int64) + len(structure)]).astype(np.int32), np.concatenate([structure, weights])


@dataclass(frozen=True)
class FactorisationMachine:
    weights: np.ndarray  # a weight per feature
    factors: np.ndarray  # a short vector per feature

    def margin(self, slots: np.ndarray, values: np.ndarray) -> float:
        scaled = self.factors[slots] * values[:, None]
        total = scaled.sum(axis=0)
        return float(self.weights[slots] @ values + 0.5 * (total @ total - (scaled * scaled).sum()))

    def probability(self, text: str, n_chars: int | None) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.margin(*features(text, n_chars))))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, row_weights: np.ndarray, seed: int = 0) -> FactorisationMachine:
    """Minimise the weighted logistic loss with AdaGrad over small batches."""
    random = np.random.default_rng(seed)
    size = SLOTS + len(STRUCTURE)
    weights, factors = np.zeros(size), random.normal(0, 0.05, (size, FACTORS))
    seen_weights, seen_factors = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            lengths = np.array([len(rows[i][0]) for i in chosen])
            slots = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            scaled = factors[slots] * values[:, None]
            total = np.add.reduceat(scaled, starts)
            margin = np.add.reduceat(weights[slots] * values, starts) + 0.5 * ((total**2).sum(axis=1) - np.add.reduceat((scaled**2).sum(axis=1), starts))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) * row_weights[chosen] / len(chosen)
            error_of = np.repeat(error, lengths) * values
            unique, where = np.unique(slots, return_inverse=True)
            steps_w, steps_f = np.zeros(len(unique)), np.zeros((len(unique), FACTORS))
            np.add.at(steps_w, where, error_of)
            np.add.at(steps_f, where, error_of[:, None] * (np.repeat(total, lengths, axis=0) - scaled))
            for table, seen, step in ((weights, seen_weights, steps_w), (factors, seen_factors, steps_f)):
                step += PENALTY * table[unique]
                seen[unique] += step**2
                table[unique] -= LEARNING_RATE * 5 * step / np.sqrt(seen[unique])
    return FactorisationMachine(weights, factors)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs if "n_chars" in docs.columns else docs.withColumn("n_chars", F.length("text").cast("long"))


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_PER_CLASS) -> FactorisationMachine:
    """Fit on a bounded sample of the labelled documents that are not held out.

    Rows of the classes are weighted back to their shares among all labels, so
    scores are probabilities.  Without labels every document scores 0.5.
    """
    sample = stored(training_sample(_with_length(docs), labels, "quality", per_class, "n_chars"), "quality-sample")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py(), n.as_py()) for text, n in zip(batch["text"], batch["n_chars"])]
            columns = {"slots": [s.tobytes() for s, _ in found], "values": [v.tobytes() for _, v in found], "label": batch["label"]}
            yield pa.RecordBatch.from_pydict(columns, pa.schema([("slots", pa.binary()), ("values", pa.binary()), ("label", pa.int32())]))

    found = sample.mapInArrow(extract, f"{FEATURES}, label int").toArrow().to_pylist()
    if not found:
        return FactorisationMachine(np.zeros(SLOTS + len(STRUCTURE)), np.zeros((SLOTS + len(STRUCTURE), FACTORS)))
    rows = [(np.frombuffer(r["slots"], np.int32), np.frombuffer(r["values"])) for r in found]
    classes = np.array([r["label"] for r in found])
    usable = labels.where(~is_held_out(F.col("doc_id"))).groupBy(F.col("quality").cast("int").alias("label")).count()
    everywhere = {r["label"]: r["count"] for r in usable.where("label in (0, 1)").collect()}
    share = {value: everywhere[value] / sum(everywhere.values()) / (classes == value).mean() for value in set(classes.tolist())}
    order = sorted(range(len(rows)), key=lambda i: (found[i]["label"], found[i]["slots"], found[i]["values"]))
    return fit([rows[i] for i in order], classes[order], np.array([share[value] for value in classes[order].tolist()]))


def quality_scorer(spark: SparkSession, model: FactorisationMachine):
    """A column function: (text, n_chars) to the probability of good quality."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array((shared.value.probability(t.as_py() or "", n.as_py()) for t, n in zip(texts, lengths)), pa.float64())

    return text_udf(spark, score, "double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and prediction."""
    docs = _with_length(read_corpus(spark, data_dir, "documents"))
    score = quality_scorer(spark, train_quality(docs, read_corpus(spark, data_dir, "labels")))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text", "n_chars").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
