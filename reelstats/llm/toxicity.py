"""Toxic passages: maximum-scoring segments over token log-odds.

Training counts, for every word and for the first letters of words, the toxic
and the clean documents that hold it; copies of a document count once.  Its
score is the log-odds ratio of the two under a Dirichlet prior shaped like the
words of both, kept where chance cannot explain it among so many words.  A
word without a score of its own takes that of its longest known beginning, so
that inflected forms share evidence.  Words that lean towards clean documents
have negative scores and so count against a passage.  All others cost a little.

A linear-time scan then finds all maximal segments of a text: stretches whose
scores add up to more than any part or extension of them.  Under a clean text
of n words the best sum follows an extreme-value distribution, which turns
each sum into the number of such passages to expect by chance.  Passages
expected less than `SIGNIFICANT` times are reported, and their evidence, added
up over the document, gives its probability by a logistic curve.

Null texts count as empty; texts without words have no passages and get the
score of a document without evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.labelled import is_held_out, training_sample
from reelstats.llm.shingles import band_keys, circulant_signature, shingle_set
from reelstats.llm.storage import read_corpus, stored, text_udf

#: Training documents of each class, at most.
TRAINING_PER_CLASS = 10_000
#: Words in fewer training documents get no score of their own.
MIN_DOCUMENTS = 5
#: How likely it may be that any scored word owes its score to chance.
CHANCE = 0.05
#: Weight of the prior against the counted words.
PRIOR_SHARE = 0.02
#: Lengths of the word beginnings that are counted, the longest first.
STEMS = (7, 6, 5, 4)
#: What a word without evidence costs.
DRIFT = 0.05
#: A passage counts if a clean text of this length holds fewer such passages than this on average.
SIGNIFICANT = 0.5
THRESHOLD = 0.5
#: MinHash values that two training documents must share to count as copies.
COPY_VALUES = 3

_WORD = re.compile(r"[^\W\d_]+")

PASSAGES = "array<struct<start: int, end: int, evidence: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    word_scores: dict[str, float]
    #: Decay of the best segment sum in clean texts, and the factor before the text's length.
    decay: float
    factor: float
    #: The logistic curve from a document's evidence to its probability.
    slope: float = 1.0
    intercept: float = 0.0

    def _word_score(self, word: str) -> float | None:
        get = self.word_scores.get
        if (score := get(word)) is None and len(word) >= STEMS[-1]:
            for length in STEMS:
                if (score := get(word[:length] + "*")) is not None:
                    break
        return score

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, evidence) of each significant passage; evidence is minus the log of the expected count."""
        hits, n = [], 0
        for n, word in enumerate(_WORD.finditer(text), 1):
            if score := self._word_score(word[0].lower()):
                hits.append((n - 1, score, word.start(), word.end()))
        found = []
        for first, last, total in maximal_segments(hits, DRIFT):
            expected = self.factor * n * math.exp(-self.decay * total)
            if expected < SIGNIFICANT:
                found.append((hits[first][2], hits[last][3], -math.log(max(expected, 1e-300))))
        return found

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * math.log1p(evidence) + self.intercept))))


def maximal_segments(hits: list[tuple], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first hit, last hit, sum), in linear time.

    `hits` are (word position, score, ...) in order; every other word scores
    `-drift`.  Segments start and end at positive hits.
    Each open segment keeps the running sum before it and after it.  A new one
    joins the nearest open segment that started lower, if it also ends higher.
    """
    open_segments: list[list] = []  # first, last, sum before, sum after, nearest open segment with a lower sum before
    running, next_word = 0.0, 0
    for i, hit in enumerate(hits):
        running -= drift * (hit[0] - next_word)
        if hit[1] <= 0:
            running, next_word = running + hit[1], hit[0] + 1
            continue
        segment = [i, i, running, running + hit[1], -1]
        running, next_word = running + hit[1], hit[0] + 1
        before = len(open_segments) - 1
        while True:
            while before >= 0 and open_segments[before][2] >= segment[2]:
                before = open_segments[before][4]
            if before < 0 or open_segments[before][3] >= segment[3]:
                segment[4] = before
                open_segments.append(segment)
                break
            joined = open_segments[before]
            segment[0], segment[2] = joined[0], joined[2]
            del open_segments[before:]
            before = joined[4]
    return [(first, last, after - before) for first, last, before, after, _ in open_segments]


def _units(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return words.union(*({word[:length] + "*" for word in words if len(word) >= length} for length in STEMS))


def _family(texts: pa.Array) -> pa.Array:
    """A number that copies of a text mostly share and other texts do not, from `COPY_VALUES` MinHash values."""
    sets = (shingle_set(text.as_py(), 3) for text in texts)
    return pa.array((int(band_keys(circulant_signature(s, COPY_VALUES), 1)[0]) if len(s) else None for s in sets), pa.int64())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"]):
            (toxic if label.as_py() else clean).update(_units(text.as_py()))
        words = sorted(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict(
            {"word": words, "toxic": pa.array([toxic[w] for w in words], pa.int64()), "clean": pa.array([clean[w] for w in words], pa.int64())},
        )


def _word_scores(counts: list, totals) -> tuple[dict[str, float], float]:
    """Log-odds of the words that stand out, and the decay of segment sums in clean texts."""
    n_toxic, n_clean = totals["toxic"] or 0, totals["clean"] or 0
    if not n_toxic or not n_clean:
        return {}, 1e-3
    prior_size = PRIOR_SHARE * (n_toxic + n_clean)
    scores, clean_rates = {}, []
    toxic_share = n_toxic / (n_toxic + n_clean)
    enough = math.log(max(1, len(counts)) / CHANCE)
    for word, toxic, clean in counts:
        n, prior = toxic + clean, PRIOR_SHARE * (toxic + clean)
        surprise = sum(seen * math.log(seen / (n * share)) for seen, share in ((toxic, toxic_share), (clean, 1 - toxic_share)) if seen)
        if surprise > enough:
            ratio = math.log((toxic + prior) / (n_toxic + prior_size - toxic - prior)) - math.log((clean + prior) / (n_clean + prior_size - clean - prior))
            scores[word] = ratio
            clean_rates.append((ratio, (clean + prior) / (n_clean + prior_size)))
    # The decay solves sum(rate * exp(decay * score)) = 1 over the words of clean texts.
    low, high = 0.0, 50.0
    rest = 1 - sum(rate for _, rate in clean_rates)
    for _ in range(60):
        middle = (low + high) / 2
        total = rest * math.exp(-middle * DRIFT) + sum(rate * math.exp(min(700.0, middle * score)) for score, rate in clean_rates)
        low, high = (middle, high) if total < 1 else (low, middle)
    return scores, max(low, 1e-3)


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a small penalty so that separable data stay finite."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 1e-2 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), gradient)
        weights -= step
        if abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def _evidence(model: ToxicityModel, text: str) -> float:
    return sum(evidence for _, _, evidence in model.passages(text))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_PER_CLASS) -> ToxicityModel:
    """Fit word scores and calibration on a bounded sample of the labelled documents that are not held out.

    Without any usable label every document gets the score 0.5 or less.
    """
    sample = stored(training_sample(docs, labels, "toxic", per_class), "toxicity-sample")
    families = sample.withColumn("family", text_udf(docs.sparkSession, _family, "long")("text")).dropDuplicates(["family", "label"])
    counts = stored(
        families.select("text", "label").mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "toxicity-words",
    )
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    # The sample's bound limits how many words there can be.
    scores, decay = _word_scores(counts.where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS).collect(), totals)
    # In a clean text of n words every start is a new chance; a drift this small leaves about this share independent.
    model = ToxicityModel(scores, decay, factor=DRIFT * decay)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [_evidence(model, text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"evidence": pa.array(evidence, pa.float64()), "label": batch["label"]})

    points = sample.mapInArrow(measure, "evidence double, label int").toPandas()
    if points["label"].nunique() < 2:
        return ToxicityModel(scores, decay, model.factor, 0.0, -1e-3)
    slope, intercept = _logistic_fit(np.log1p(points["evidence"].to_numpy()), points["label"].to_numpy())
    return ToxicityModel(scores, decay, model.factor, slope, intercept)


def toxicity_scorer(spark: SparkSession, model: ToxicityModel):
    """A column function: text to a struct of its score and its toxic passages (character offsets)."""
    shared = spark.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])
    result = pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))])

    def score(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = shared.value.passages(text.as_py() or "")
            passages = [{"start": a, "end": b, "evidence": e} for a, b, e in found]
            rows.append({"score": shared.value.probability(sum(e for _, _, e in found)), "passages": passages})
        return pa.array(rows, result)

    return text_udf(spark, score, f"struct<score: double, passages: {PASSAGES}>")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    score = toxicity_scorer(docs.sparkSession, train_toxicity(docs, labels))
    scored = docs.select(F.struct("*").alias("doc"), score("text").alias("toxicity"))
    return scored.where(F.col("toxicity.score") < THRESHOLD).select("doc.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, prediction and toxic passages."""
    docs = read_corpus(spark, data_dir, "documents")
    score = toxicity_scorer(spark, train_toxicity(docs, read_corpus(spark, data_dir, "labels")))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text").alias("toxicity"))
    value = F.col("toxicity.score")
    return scored.select("doc_id", "held_out", value.alias("score"), (value >= THRESHOLD).cast("int").alias("predicted"), "toxicity.passages")
