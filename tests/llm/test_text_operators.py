"""The text operators against brute force, exact round trips and planted cases, with odd rows throughout."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from reelstats.llm import byte_bpe, chat, exact_duplicates, mixing, near_duplicates, personal_data, quality, toxicity, vector_search, web_archive
from reelstats.llm.labelled import is_held_out
from reelstats.llm.shingles import shingle_set, similar

DOCS = "doc_id long, text string, source string, n_chars long, digest string, kept string"
WORDS = [a + b for a, b in itertools.product("ba ke li mo nu ra se ti vo wu".split(), repeat=2)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, source="s"):
    """Made-up documents; the last two columns have names that the operators use themselves."""
    rows = [(i, t, source, len(t or ""), "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_exact_duplicates_keep_the_largest_id_and_the_index_persists(spark, scratch):
    docs = documents(spark, ["Same", "sAME", "É", "é", None, "", "x" * 200_000])
    docs = docs.unionByName(docs.where("doc_id = 1"))
    index = exact_duplicates.DigestIndex(spark, "digests_test", f"{scratch}/index", 4)
    rows = index.add(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, rows)) == [
        (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True), (2, 2, 1, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True)
    ]
    later = documents(spark, ["other"] * 9 + ["SAME"]).where("doc_id > 7")
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in index.add(later).collect()) == [(8, 8, True), (9, 1, False)]
    assert index.table.count() == 6


def test_dropping_exact_copies_keeps_all_columns(spark):
    docs = documents(spark, ["a", "A", None, "b"])
    left = exact_duplicates.drop_exact_copies(docs.unionByName(docs), exact_duplicates.new_index(spark))
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.digest) for r in left.collect()) == [(1, "own"), (2, "own"), (3, "own")]
    assert exact_duplicates.drop_exact_copies(docs.limit(0), exact_duplicates.new_index(spark)).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = [None, "", "one two", "ONE two"]
    for seed in range(12):
        words = prose(seed, 80).split()
        for edits in range(6):
            copy = list(words)
            for place in random.Random(seed * 9 + edits).sample(range(80), edits):
                copy[place] = f"new{edits}"
            texts.append(" ".join(copy))
    sets = [shingle_set(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if len(sets[i]) and len(sets[j]) and similar(sets[i], sets[j], 85):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))
    ]


def test_a_bucket_of_many_blocks_finds_the_links_of_all_its_members(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = prose(1, 200)
    docs = documents(spark, [f"{base} end{i}" for i in range(60)] + [prose(2, 200)])
    groups = near_duplicates.near_duplicate_groups(docs)
    assert {(r.component_id, r["count"]) for r in groups.groupBy("component_id").count().collect()} == {(0, 60), (60, 1)}
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_links_of_a_long_chain_become_one_component(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in near_duplicates.connected(chain).collect()} == {0}


def test_links_that_are_stars_already_are_not_joined_again(spark, monkeypatch):
    written, keep = [], near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: written.append(name) or keep(df, name))
    stars = spark.createDataFrame([(1, 5), (1, 9), (2, 7)], "a long, b long")
    assert sorted(map(tuple, near_duplicates.connected(stars).collect())) == [(5, 1), (7, 2), (9, 1)]
    assert not written
    for links in ([(1, 5), (5, 9)], [(1, 9), (5, 9)], [(5, 1), (1, 9)]):
        assert sorted(map(tuple, near_duplicates.connected(spark.createDataFrame(links, "a long, b long")).collect())) == [(5, 1), (9, 1)]


def test_mix_meets_its_targets(spark):
    sizes = random.Random(3)
    rows = [(i, prose(i, sizes.randint(1, 60)), "a" if i % 3 else f"s{i % 7}", 0, "own", "own") for i in range(900)]
    rows += [(900, None, None, 0, "own", "own"), (901, "one word more", None, 0, "own", "own"), (902, "", "empty", 0, "own", "own")]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mixing_plan(docs).select("doc.*", "size", "source_size", "target", "copies", "taken").toPandas()
    assert (plan.taken <= 2 * plan["size"]).all() and (plan.taken == plan.copies * plan["size"]).all()
    assert plan.groupby("source", dropna=False).target.first().sum() == pytest.approx(1.5 * plan["size"].sum())
    for _, part in plan[plan.source_size > 300].groupby("source"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 0.01 * part.target.iloc[0]
    again = mixing.mixing_plan(docs.repartition(5)).select("doc.doc_id", "copies").toPandas()
    assert dict(zip(plan.doc_id, plan.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.mixed_documents(docs).count() == plan.copies.sum()
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    texts = [None, "", "it's 12 <|endoftext|>  é\n\n x", " " * 9000 + "a", "ab " * 60_000, "a" + "\n " * 5000, "好" * 3000]
    bpe: tiktoken.Encoding = byte_bpe.encoding(byte_bpe.load_ranks(path))
    for row in byte_bpe.encoded_documents(documents(spark, texts), path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == bpe.encode_ordinary(text)
        assert row.decoded.decode() == text and row.n_tokens == len(row.token_ids) // 4


def test_vector_search_equals_brute_force(spark):
    numbers = np.random.default_rng(5)
    vectors = numbers.normal(0, 0.2, (3000, 16)).round(3)
    vectors[1000:2500] = vectors[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3001, [None] * 16), (3002, [float("nan")] * 16), (3003, [float("inf")] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.top_matches(frame, F.col("vec_id") % 50 == 0).collect()
    whole, ids = np.floor(256 * vectors).astype(int), np.arange(3000)
    expected = []
    for q in range(0, 3000, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_matches(frame.limit(0), F.lit(True)).count() == 0


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [("user", r"\l<turn>\b"), ("assistant", "a</turn>\n"), ("assistant", "<next>\\"), (None, None), ("x<\n", "")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)]
    segments = chat.format_conversations(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string"))
    text = chat.formatted_text(F.col("segments"))
    row = segments.select(text.alias("text"), chat.parsed_turns(text).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).first()
    read = [(t.role, t.text) for t in row.turns]
    assert read[:4] == [(r or "", t or "") for r, t in turns[:4]] and len(read) == 5
    assert row.loss == "a</turn>\n<next>\\" and row.text.count("<turn>assistant") == 1


@pytest.mark.parametrize("split", ["128m", "700b"])
def test_archives_with_false_records_in_payloads(spark, scratch, split):
    # A made-up page that quotes a whole record, so its payload holds a false beginning with a plausible length.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nHTTP/\r\n\r\n"
    pages = [(1, "u", "plain"), (2, "a b\r\n", inner * 3 + "tail"), (3, None, "plain"), (4, "u", None), (5, "u", inner), (6, "u", "é" * 3000), (7, "u", "WARC/1.1\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    web_archive.write_archive(frame, f"{scratch}/archive")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = web_archive.read_archive(spark, f"{scratch}/archive").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    import base64

    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    expected = [(i, len((t or "").encode()), digest(t or ""), "revisit" if i == 3 else "response", 1 if i == 3 else None) for i, _, t in pages]
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected


def test_maximal_segments_equal_their_definition():
    numbers = random.Random(2)
    for _ in range(200):
        scores = [numbers.choice([-1.0, -1.0, -1.0, 1.5, 2.0, 4.0]) for _ in range(14)]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]

        def split(low, high):
            spans = [(sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            best = max(spans, default=(0,))
            return [] if best[0] <= 0 else split(low, best[2]) + [(best[2], best[3] - 1, best[0])] + split(best[3], high)

        found = [(hits[a][0], hits[b][0], total) for a, b, total in toxicity.maximal_segments(hits, 1.0)]
        assert sum(t for *_, t in found) == pytest.approx(sum(t for *_, t in split(0, 14)))


def test_classifiers_on_held_out_documents(spark):
    """Insults and shouting are made up; half of the documents have them."""
    texts = [prose(i, 60) + (" vileword you vileword" if i % 2 else "") for i in range(400)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    score = toxicity.toxicity_scorer(spark, toxicity.train_toxicity(docs, labels))
    held = docs.select("doc_id", score("text").alias("t"), is_held_out(F.col("doc_id")).alias("h")).where("h or text is null").collect()
    assert all((row.t.score >= 0.5) == (row.doc_id % 2 == 1 and row.doc_id < 400) for row in held)
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns and left.count() == 202

    loud = documents(spark, [t.upper() + "!!" if t and i % 2 else t for i, t in enumerate(texts)])
    good = labels.select("doc_id", (1 - F.col("toxic")).alias("quality"))
    rate = quality.quality_scorer(spark, quality.train_quality(loud, good))
    for row in loud.select("doc_id", rate("text", "n_chars").alias("s"), is_held_out(F.col("doc_id")).alias("h")).where("h and doc_id < 400").collect():
        assert (row.s >= 0.5) == (row.doc_id % 2 == 0)


def test_contexts_of_known_identifiers_reveal_others(spark):
    # Made-up personal data.
    texts = [f"{prose(i, 9)} reach me {name}{i}@mail.example.com now" for i, name in enumerate("abcdefghijkl" * 3)]
    texts += ["then reach me user#4471 now", "a 999.1.1.1 and 10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "a" * 300_000, "9" * 100_000, None]
    rows = {r.doc_id: r for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert [texts[36][s.start : s.end] for s in rows[36].found] == ["user#4471"]
    kinds = [[(s.kind, texts[i][s.start : s.end]) for s in rows[i].spans] for i in (37, 38, 39, 40, 41, 42)]
    assert kinds == [[("ip", "10.0.0.1")], [("card", "4111 1111 1111 1111")], [("phone", "+1 (555) 010-9999")], [], [], []]


def test_contexts_do_not_vouch_for_themselves(spark):
    # Made-up personal data.
    mails = lambda context, n: [f"{context} {context[0]}{i}@mail.example.com" for i in range(n)]
    texts = mails("reach me", 5) + [f"reach me 100{i}" for i in range(3)]
    assert not any(r.found for r in personal_data.personal_data(documents(spark, texts)).collect())
    # The same numbers count once another context gives them away.
    texts += mails("write to", 40) + [f"write to 100{i}" for i in range(3)]
    rows = personal_data.personal_data(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows if r.found) == [5, 6, 7, 48, 49, 50]


def test_contexts_count_all_words_and_reveal_identifiers_without_digits(spark):
    # Made-up personal data.
    mails = lambda context, n: [f"{context} {context[0]}{i}@mail.example.com" for i in range(n)]
    texts = mails("reach me", 40) + ["Reach  me jane_doe now", "reach me jane@localhost"]
    texts += mails("and the", 5) + [f"and the {word}" for word in WORDS] + ["and the 1984"]
    rows = personal_data.personal_data(documents(spark, texts)).collect()
    found = [(r.doc_id, texts[r.doc_id][s.start : s.end]) for r in rows for s in r.found]
    assert sorted(found) == [(40, "jane_doe"), (41, "jane@localhost")]


def test_bounds_on_contexts_decide_as_the_whole_graph_does(spark, monkeypatch):
    # Made-up personal data.
    texts = [f"reach me r{i}@mail.example.com" for i in range(8)] + ["reach me jane_doe"] + [prose(i, 50) for i in range(9)]
    for extra in ([], ["reach me 1", "reach me 2"]):
        docs = documents(spark, texts + extra)
        short = personal_data.trusted_patterns(docs).collect()
        with monkeypatch.context() as patch:
            patch.setattr(personal_data, "_bounded", lambda sizes: sizes.select("pattern", "seeds", F.lit(0.0).alias("least"), F.lit(1.0).alias("most")))
            assert personal_data.trusted_patterns(docs).collect() == short


def test_contexts_with_known_identifiers_alone_leave_nothing_open(spark, monkeypatch):
    # Made-up personal data.
    texts = [f"reach me r{i}@mail.example.com" for i in range(20)]
    texts += [f"and the a{i}@mail.example.com" for i in range(5)] + [f"and the {word}" for word in WORDS]
    monkeypatch.setattr(personal_data, "_scores", None)  # no need for the whole graph
    assert personal_data.trusted_patterns(documents(spark, texts)).count() == 1


def test_near_copies_without_or_with_the_same_id_leave_one_row(spark):
    copies = [prose(1, 200) + f" end{i}" for i in range(4)]
    rows = [(None, copies[0]), (None, copies[1]), (7, copies[2]), (7, copies[3]), (7, prose(2, 200)), (None, prose(3, 200)), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, text, "s", 0, "own", "own") for i, text in rows], DOCS)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in left.collect()]
    assert len(kept) == 5 and sum(text in copies for _, text in kept) == 1
    assert set(kept) >= {(7, rows[4][1]), (None, rows[5][1]), (None, None)} and any(i == 7 and text in copies for i, text in kept)
