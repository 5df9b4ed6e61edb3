"""Personal data in texts: fixed formats, and identifiers found by bootstrapping their contexts.

E-mail addresses, IP addresses, card numbers and phone numbers have formats of
their own.  They are the seeds for what has none.  Every other word is an
instance too, and the two words before an instance are its pattern.
Seeds lend confidence to the patterns they occur in, patterns to their other
instances, and so on for a few rounds over the graph of all documents.
Instances in patterns of high confidence and support are reported as `other`,
with or without digits.

The graph has about as many edges as the texts have words.  It is built only if
bounds from the patterns with seeds leave open which of them are trusted.

Offsets count characters and ends are exclusive.  Null texts count as empty.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.storage import read_corpus, set_text_batches, stored, text_udf

KINDS = ("email", "ip", "card", "phone")
FOUND = "other"
ROUNDS = 3
#: A pattern is trusted from this confidence and this many different seeds on.
MIN_CONFIDENCE = 0.8
MIN_SEEDS = 5
#: Instances that every pattern is taken to have had besides, none of them personal.
DOUBT = 1
#: Words that are handed to Spark at a time, give or take one text.
_ROWS = 100_000
_ODD = np.uint64(0x9E3779B97F4A7C15)

# A match can only begin where a run of its first characters begins, which the look-behinds say outright.
# So no run is searched again from each of its characters, and long runs cost linear time.
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _NAME_CHARS:
            start -= 1
        domain = _EMAIL_DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def fixed_format_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start; matches that fail their kind's test are dropped."""
    spans = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def _hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


def _patterns(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key for each two words in a row, from their hashes."""
    return (first * _ODD + second).view(np.int64)


def seeds(text: str, spans: list[tuple[str, int, int]], words: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and instances of `spans`; the part of a word before a span counts as a word."""
    starts, found = [start for start, _ in words], []
    for _, start, end in spans:
        at = bisect_right(starts, start) - 1
        before = [text[a : min(b, start)] for a, b in words[max(0, at - 2) : at + 1] if a < start][-2:]
        if len(before) == 2:
            found.append([_hash(part.lower()) for part in (*before, text[start:end])])
    hashes = np.array(found, np.uint64).reshape(-1, 3)
    return _patterns(hashes[:, 0], hashes[:, 1]), hashes[:, 2].view(np.int64)


def others(text: str, spans: list[tuple[str, int, int]], words: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns, instances and places of the words that no span touches; `words` may be empty if `spans` is."""
    parts = text.lower().split()
    hashes = np.fromiter(map(_hash, parts), np.uint64, len(parts))
    free = np.ones(len(parts), bool)
    free[:2] = False
    starts, ends = [start for start, _ in words], [end for _, end in words]
    for _, start, end in spans:
        free[bisect_right(ends, start) : bisect_right(starts, end - 1)] = False
    places = np.flatnonzero(free)
    return _patterns(hashes[places - 2], hashes[places - 1]), hashes[places].view(np.int64), places


def _words(text: str) -> list[tuple[int, int]]:
    return [match.span() for match in _WORD.finditer(text)]


def _occurrences(docs: DataFrame, only_seeds: bool) -> DataFrame:
    """(pattern, instance, seed), all three by hash, for the seeds or for all words of the texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for text in batch["text"]:
                text = text.as_py() or ""
                spans = fixed_format_spans(text)
                words = _words(text) if spans else []
                if spans:
                    found.append((*seeds(text, spans, words), True))
                if not only_seeds:
                    found.append((*others(text, spans, words)[:2], False))
                    size += len(found[-1][0])
                if size > _ROWS:
                    yield _edge_batch(found)
                    found, size = [], 0
            if found:
                yield _edge_batch(found)

    return docs.select("text").mapInArrow(scan, "pattern long, instance long, seed boolean")


def _edge_batch(found: list[tuple[np.ndarray, np.ndarray, bool]]) -> pa.RecordBatch:
    pattern, instance = (np.concatenate([part[i] for part in found]) for i in (0, 1))
    seed = np.repeat([part[2] for part in found], [len(part[0]) for part in found])
    return pa.RecordBatch.from_pydict({"pattern": pattern, "instance": instance, "seed": seed})


def _edges(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))


def _confidences(scores: DataFrame) -> DataFrame:
    """(pattern, confidence, seeds) from scored edges (pattern, instance, seed, score)."""
    confidence = F.sum("score") / (F.count("*") + DOUBT)
    return stored(scores.groupBy("pattern").agg(confidence.alias("confidence"), F.count_if("seed").alias("seeds")), "identifier-patterns")


def _scores(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """`edges` with scores: 1 for seeds, else the best confidence among the instance's other patterns."""
    known = edges.where(~F.col("seed")).join(patterns.where("confidence > 0").select("pattern", "confidence"), "pattern")
    place = F.row_number().over(Window.partitionBy("instance").orderBy(F.desc("confidence"), "pattern"))
    at = lambda n, column: F.max(F.when(F.col("place") == n, F.col(column)))
    best = known.withColumn("place", place).where("place <= 2").groupBy("instance").agg(
        at(1, "pattern").alias("best_pattern"), at(1, "confidence").alias("best"), at(2, "confidence").alias("second")
    )
    other = F.when(F.col("pattern") == F.col("best_pattern"), F.col("second")).otherwise(F.col("best"))
    score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce(other, F.lit(0.0)))
    return edges.join(stored(best, "identifier-scores"), "instance", "left").select("pattern", "instance", "seed", score.alias("score"))


def _bounded(sizes: DataFrame) -> DataFrame:
    """`sizes` (pattern, n, seeds) with the least and the most confidence that the rounds can give.

    No instance scores more than the best pattern of the round before.  Patterns
    with seeds alone have no instance to lend their confidence to, and are left
    out of that: among many texts there is always one with several seeds.
    """
    most = lambda ceiling: (F.col("seeds") + (F.col("n") - F.col("seeds")) * F.lit(ceiling)) / (F.col("n") + DOUBT)
    lending, ceiling = sizes.where("n > seeds"), 0.0
    for _ in range(ROUNDS - 1):
        ceiling = max(ceiling, lending.agg(F.max(most(ceiling))).first()[0] or 0.0)
    return sizes.select("pattern", "seeds", most(0.0).alias("least"), most(ceiling).alias("most"))


def trusted_patterns(docs: DataFrame) -> DataFrame:
    """Patterns whose instances are personal data.

    Confidence goes back and forth over the edges: a pattern has the mean score
    of its instances, and an instance that is no seed has the best confidence
    of the other patterns it occurs in.  So no pattern vouches for itself.
    """
    seeded = stored(_occurrences(docs, only_seeds=True).select("pattern").distinct(), "identifier-seeded")
    near = _edges(_occurrences(docs, only_seeds=False).join(seeded, "pattern", "left_semi"))
    sizes = stored(near.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if("seed").alias("seeds")), "identifier-sizes")
    able = _bounded(sizes).where((F.col("seeds") >= MIN_SEEDS) & (F.col("most") >= MIN_CONFIDENCE))
    if able.where(F.col("least") < MIN_CONFIDENCE).isEmpty():
        return able.select("pattern")

    edges = stored(_edges(_occurrences(docs, only_seeds=False)), "identifier-edges")
    patterns = _confidences(edges.withColumn("score", F.col("seed").cast("double")))
    for _ in range(ROUNDS - 1):
        patterns = _confidences(_scores(edges, patterns))
    return patterns.where((F.col("confidence") >= MIN_CONFIDENCE) & (F.col("seeds") >= MIN_SEEDS)).select("pattern")


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([("spans", pa.list_(_SPAN)), ("found", pa.list_(_SPAN))])
_SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"


def _finder(spark: SparkSession, trusted: np.ndarray):
    named = lambda spans: [dict(zip(("kind", "start", "end"), span)) for span in spans]

    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            spans, found = fixed_format_spans(text), []
            if len(trusted):
                words = _words(text)
                patterns, _, places = others(text, spans, words)
                at = np.minimum(np.searchsorted(trusted, patterns), len(trusted) - 1)
                found = [(FOUND, *words[i]) for i in places[trusted[at] == patterns]]
            rows.append({"spans": named(spans), "found": named(found)})
        return pa.array(rows, _FOUND)

    return text_udf(spark, find, f"struct<spans: {_SPANS_DDL}, found: {_SPANS_DDL}>")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, spans (fixed formats) and found (spans that contexts gave away)."""
    set_text_batches(docs.sparkSession)
    # Eight bytes for each trusted pattern, which has several seeds of its own.
    trusted = np.sort(trusted_patterns(docs).toArrow()["pattern"].to_numpy())
    find = _finder(docs.sparkSession, trusted)
    return docs.select("doc_id", find("text").alias("s")).select("doc_id", "s.*")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number of spans of each fixed format, their digest, and all spans as kind:start:end."""
    found = personal_data(read_corpus(spark, data_dir, "documents"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("spans")), 256).alias("base_sha256"), _written(F.concat("spans", "found")).alias("spans"))
