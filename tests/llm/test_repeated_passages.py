"""Removal of repeated passages against a search through all windows."""

from __future__ import annotations

import random
import re

import pytest

from reelstats.llm.repeated_passages import repeated_passages, without_repeats

SCHEMA = "doc_id long, text string, anchor string, passages string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts: dict[int, str], length: int) -> dict[int, tuple]:
    words = {i: WORD.findall(text) for i, text in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][at : at + length]), i)
    out = {}
    for i, own in words.items():
        covered = [False] * len(own)
        for at in range(len(own) - length + 1):
            if first[tuple(own[at : at + length])] < i:
                covered[at : at + length] = [True] * length
        out[i] = (len(own), sum(covered), " ".join(w for w, gone in zip(own, covered) if not gone))
    return out


@pytest.mark.parametrize("length", [5, 13])
def test_equals_a_search_through_all_windows(spark, length):
    rng = random.Random(length)
    word = lambda: rng.choice("a b c d e f g h".split()) if rng.random() < 0.5 else f"w{rng.randrange(10_000)}"
    passages = [[word() for _ in range(rng.randrange(3, 40))] for _ in range(12)]
    texts = {}
    for i in rng.sample(range(-50, 1000), 300):
        pieces = [rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(20))] for _ in range(rng.randrange(6))]
        edited = [word() if rng.random() < 0.01 else w for piece in pieces for w in piece]
        texts[i] = rng.choice([" ", "\n", "\t\r\n"]).join(edited)
    frame = spark.createDataFrame([(i, text, "x", "x") for i, text in texts.items()], SCHEMA).repartition(7)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeats(frame, length).collect()}
    assert found == expected(texts, length)
    assert sum(removed for _, removed, _ in found.values()) > 100


def test_odd_rows(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [(2, passage), (2, passage), (None, f"new {passage}"), (3, None), (4, ""), (5, "  \x1c ok"), (1, passage.upper()), (6, "y" * 300_000)]
    frame = spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA)
    found = sorted(((r.doc_id, r.n_words, r.n_removed) for r in without_repeats(frame).collect()), key=str)
    assert found == sorted([(2, 20, 0), (2, 20, 0), (None, 21, 20), (3, 0, 0), (4, 0, 0), (5, 3, 0), (1, 20, 0), (6, 1, 0)], key=str)
    assert [tuple(p) for r in repeated_passages(frame).collect() for p in r.passages] == [(1, 21)]
    assert without_repeats(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeated_passages(frame, 4)
