"""Steps that must give the same result when repeated, and orders that must be those of their definition."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from reelstats.llm import exact_duplicates, mixing

SCHEMA = "doc_id long, text string, source string"


def test_a_batch_that_is_added_again_keeps_the_same_documents(spark, scratch):
    index = exact_duplicates.DigestIndex(spark, "digests_repeated", f"{scratch}/index", 4)
    batch = spark.createDataFrame([(1, "a", "s"), (2, "A", "s"), (3, "b", "s"), (3, "b", "s"), (None, "c", "s")], SCHEMA)
    kept = lambda frame, name: sorted(((r.doc_id, r.text) for r in exact_duplicates.drop_exact_copies(frame, index, name).collect()), key=str)
    first = kept(batch, "monday")
    assert first == [(2, "A"), (3, "b"), (None, "c")]
    assert kept(batch.repartition(3), "monday") == first and index.table.count() == 3
    assert kept(batch, "tuesday") == [] and kept(spark.createDataFrame([(9, "B", "s"), (4, "d", "s")], SCHEMA), "tuesday") == [(4, "d")]


def test_exact_copies_equal_a_dictionary(spark):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choice("aAbÉé ") for _ in range(rng.randrange(4))), "s") for i in rng.sample(range(10_000), 1500)]
    groups = defaultdict(list)
    lowered = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for doc_id, text, _ in rows:
        groups[lowered(text)].append(doc_id)
    found = exact_duplicates.new_index(spark).add(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    expected = {(i, max(groups[lowered(t)]), len(groups[lowered(t)]), i == max(groups[lowered(t)])) for i, t, _ in rows}
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == expected and len(found) == 1500


def test_mix_takes_documents_in_order_of_their_odds(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.choice([1, 5, 20, 400]), rng.choice("ab")) for i in range(1200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = {r.doc_id: r for r in mixing.mixing_plan(docs, weights=(1,), share=0.4).select("doc.doc_id", "size", "source_size", "target", "copies").collect()}
    keys = {r.doc_id: r.key for r in docs.selectExpr("doc_id", "xxhash64(doc_id, text, 0) AS key").collect()}
    lengths = defaultdict(lambda: [0, 0])
    for source in "ab":
        own = [(i, plan[i]["size"]) for i, _, s in rows if s == source]
        mean, chance = sum(size for _, size in own) / len(own), plan[own[0][0]].target / plan[own[0][0]].source_size

        def ratio(doc):
            number = ((keys[doc[0]] % 2**64 >> 12) + 0.5) / 2**52
            return number / (1 - number) / (chance / (1 - chance) * 2 * mean / (mean + doc[1]))

        taken = [plan[i].copies for i, _ in sorted(own, key=ratio)]
        cut = taken.index(0)
        assert sum(taken[cut:]) <= 1  # the document that fills the last gap
        by_number = [plan[i].copies for i, _ in sorted(own, key=lambda doc: keys[doc[0]] % 2**64)]
        assert sum(by_number[by_number.index(0) :]) > 1
        for i, size in own:
            lengths[size][0] += plan[i].copies
            lengths[size][1] += 1
    assert lengths[1][0] / lengths[1][1] > 1.5 * lengths[400][0] / lengths[400][1]


@pytest.mark.parametrize("text", [None, ""])
def test_a_mix_of_empty_texts(spark, text):
    assert mixing.mixing_plan(spark.createDataFrame([(1, text, "s")], SCHEMA)).count() == 1
