"""The trie of conversation prefixes against one built in dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from reelstats.llm import running
from reelstats.llm.prefix_trie import list_ranks, prefix_trie, prefixes, trie_report

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    children = Counter(prefix[:-1] for prefix in members if prefix)
    leaves, saved = Counter(), Counter()
    for prefix, inside in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(inside) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return {
        (inside[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(inside), children[prefix], leaves[prefix], saved[prefix],
         digest([c for c in inside if len(conversations[c]) == len(prefix)]))
        for prefix, inside in members.items()
    }


def test_equals_a_trie_in_dictionaries(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK", 50)
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["ja", "né", ""])) for _ in range(rng.randrange(7))] for c in range(-20, 180)}
    conversations[500] = [("user", "ja")] * 400
    # Turn numbers have gaps, and the rows come in no order.
    rows = [(c, 3 * i - 5, *turn, "x", "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    report = [tuple(r) for r in trie_report(turns, everyone).collect()]
    assert set(report) == expected(conversations) and len(report) == len(expected(conversations))
    small_blocks = prefix_trie(prefixes(turns, everyone), block=16).select("conv_id", "depth", "n_leaves", "saved_tokens").collect()
    assert {tuple(r) for r in small_blocks} == {(r[0], r[1], r[5], r[6]) for r in report}


def test_ranks_of_a_shuffled_list(spark):
    order = random.Random(4).sample(range(500), 500)
    arcs = spark.createDataFrame(list(zip(order, [*order[1:], -1])), "arc long, ahead long")
    assert {r.arc: r.left for r in list_ranks(arcs, block=32).collect()} == {arc: 500 - i for i, arc in enumerate(order)}


def test_odd_turns(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (1, 0, "user", None), (2, None, "", "a"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA)
    assert {tuple(r) for r in trie_report(turns).collect()} == expected({1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a")]})
    assert trie_report(turns.limit(0)).count() == 0


@pytest.mark.parametrize("role, text", [("user a", "b"), ("user", "a b")])
def test_roles_and_texts_are_told_apart(spark, role, text):
    turns = spark.createDataFrame([(1, 0, role, text, "x", "x"), (2, 0, "usera", " b", "x", "x")], SCHEMA)
    assert trie_report(turns).count() == 3
