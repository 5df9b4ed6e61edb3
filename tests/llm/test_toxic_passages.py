"""Toxic passages against a plain recursive search, and the effect of clean-leaning words.

All words and scores are made up for the tests.
"""

import random

from reelstats.llm.toxicity import ToxicityModel, maximal_segments


def best_then_rest(scores, start=0):
    """The stretch with the largest sum, then the same to the left and to the right of it."""
    sums = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not sums or max(sums)[0] <= 0:
        return []
    total, a, b = max(sums)
    return best_then_rest(scores[:a], start) + [(start + a, start + b - 1, total)] + best_then_rest(scores[b:], start + b)


def test_segments_equal_a_recursive_search():
    drawn = random.Random(5)
    for _ in range(300):
        scores = [drawn.choice([-0.3, drawn.uniform(-2, 2)]) for _ in range(drawn.randrange(14))]
        hits = [(i, score) for i, score in enumerate(scores) if score != -0.3]
        found = [(hits[a][0], hits[b][0], total) for a, b, total in maximal_segments(hits, 0.3)]
        expected = best_then_rest(scores)
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert all(abs(f[2] - e[2]) < 1e-9 for f, e in zip(found, expected))


def test_clean_leaning_words_count_against_a_passage():
    model = ToxicityModel({"grumf": 4.0, "garden": -3.0}, decay=1.0, factor=0.1)
    (alone,) = model.passages("grumf some grumf")
    among = model.passages("grumf garden grumf")
    assert all(passage[2] < alone[2] for passage in among)
