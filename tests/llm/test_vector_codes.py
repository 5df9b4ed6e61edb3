"""Vector codes against codebooks trained by comparing every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelstats.llm.vector_codes import decode_vector, encode_vectors, nearest_entries, train_codebooks, vector_codes, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, code string, vector string"


def test_nearest_entry_is_the_first_of_the_nearest():
    rng = np.random.default_rng(1)
    for width, spread in ((1, 5), (4, 3), (4, 1000), (9, 2)):
        parts, entries = rng.integers(-spread, spread + 1, (500, width)), rng.integers(-spread, spread + 1, (40, width))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        found, best = nearest_entries(parts, entries)
        assert (found == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def trained(vectors: np.ndarray, entries: int, rounds: int) -> np.ndarray:
    parts = vectors.reshape(len(vectors), 16, -1)
    books = [parts[:entries, p].copy() for p in range(16)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            nearest = ((parts[:, p, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(nearest.tolist()):
                book[entry] = [math.floor(total / (nearest == entry).sum()) for total in parts[nearest == entry, p].sum(axis=0).tolist()]
    return np.stack(books)


def test_codebooks_and_codes(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(300, 32)).round(3)
    rows = [(i, v.tolist(), i % 3 or None, "x", "x") for i, v in enumerate(values)]
    whole = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).cache()
    books = train_codebooks(whole, entries=20)
    numbers = np.floor(values * 256).astype(int)
    assert (books == trained(numbers, 20, 2)).all()
    for row in encode_vectors(whole, books).collect():
        assert ((decode_vector(row.code, books) - numbers[row.vec_id]) ** 2).sum() == row.error


def test_odd_vectors(spark):
    usable = [(1, [1.0, -0.001], 7), (1, [1.0, -0.001], 7), (None, [0.5], None), (2, [], None), (3, [1e300], 7)]
    unusable = [(4, None, 7), (5, [None], 7), (6, [math.nan], 7), (7, [math.inf], 7)]
    frame = spark.createDataFrame([(*row, "x", "x") for row in usable + unusable], SCHEMA)
    rows = vector_codes(frame).collect()
    assert sorted(str(r.vec_id) for r in rows) == ["1", "1", "2", "3", "None"]
    assert {r.error for r in rows} == {0} and len({r.codebooks_sha256 for r in rows}) == 1 and {len(r.code) for r in rows} == {32}
    assert vector_codes(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        train_codebooks(frame, entries=257)
