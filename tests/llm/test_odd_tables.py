"""Every text operator and the pipeline on empty tables, null columns, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelstats.llm import byte_bpe, chat, exact_duplicates, mixing, near_duplicates, personal_data, quality, toxicity, vector_search, web_archive

#: Names that the operators use for columns of their own.
CLASHING = ("row", "digest", "size", "doc", "score", "toxicity", "kept", "component_id", "class_id", "rank", "piece", "copies", "source_size", "label", "s")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in CLASHING)


def odd_documents(spark):
    """A row of nulls, empty and blank texts, a repeated row and a long text without spaces."""
    texts = [None, "", " \n\t", "same words in both of these rows", "same words in both of these rows", "x" * 300_000, "\u2028 \x1c \U0001f600 ok"]
    rows = [(i, t, None, None, None, *CLASHING) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None,) * (5 + len(CLASHING))], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1, 0), (5, 0, 1), (6, None, None), (77, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("labelled", [True, False])
def test_classifiers_score_every_row(spark, docs, labels, labelled):
    labels = labels if labelled else labels.limit(0)
    toxic = toxicity.toxicity_scorer(spark, toxicity.train_toxicity(docs, labels))
    good = quality.quality_scorer(spark, quality.train_quality(docs, labels))
    for rows, count in ((docs, 9), (docs.limit(0), 0)):
        scores = rows.select(toxic("text").alias("t"), good("text", "n_chars").alias("q")).collect()
        assert len(scores) == count and all(0 <= r.t.score <= 1 and 0 <= r.q <= 1 for r in scores)
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 9


def test_exact_copies_of_odd_rows(spark, docs):
    rows = exact_duplicates.new_index(spark).add(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert len(rows) == 9 and sum(r.kept for r in rows) == 5
    assert {(r.keep_id, r.group_size) for r in rows} == {(1, 3), (2, 1), (4, 3), (5, 1), (6, 1)}


def test_near_copies_of_odd_rows(docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == 9
    assert {(r.doc_id, r.component_id) for r in rows} == {(None, None), *((i, 3 if i == 4 else i) for i in range(7))}
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 7


def test_mix_of_odd_rows(docs):
    plan = mixing.mixing_plan(docs).select("doc.doc_id", "size", "source_size", "taken").collect()
    assert len(plan) == 9 and {r.source_size for r in plan} == {26} and sum(r.taken for r in plan) == pytest.approx(39, abs=7)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_tokens_of_odd_rows(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    rows = byte_bpe.encoded_documents(docs, path).collect()
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    assert len(rows) == 9 and all(r.decoded.decode() == texts[r.doc_id] for r in rows)
    assert byte_bpe.token_digests(docs.limit(0), path).count() == 0


def test_white_space_that_only_python_knows_is_no_white_space_to_the_pattern():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    bpe = byte_bpe.encoding(byte_bpe.load_ranks(path))
    text = "a" + " " * 2500 + "\x1c" + " " * 2500 + "b"
    assert [i for part in byte_bpe.encode_text(text, bpe) for i in part] == bpe.encode_ordinary(text)


def test_personal_data_in_odd_rows(spark, docs):
    assert all(r.spans == [] and r.found == [] for r in personal_data.personal_data(docs).collect())
    assert personal_data.personal_data(docs.limit(0)).count() == 0
    assert personal_data.fixed_format_spans("0" * 6000 + ".1.2.3") == [("ip", 0, 6006)]


def test_vectors_of_odd_rows(spark):
    rows = [(1, [1.0], "r"), (1, [1.0], "r"), (2, [], "r"), (None, [1.0], "r"), (3, [2.0, 1.0], "r"), (4, None, "r")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string")
    found = vector_search.top_matches(frame, F.col("vec_id") == 1, k=2).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 2 * 65536), (1, 1, 3, 2 * 65536), (1, 2, 1, 65536), (1, 2, 1, 65536)]


def test_conversations_of_odd_rows(spark):
    rows = [(1, 2, "user", "b", "x"), (1, 2, "user", "b", "x"), (1, None, None, None, "x"), (None, None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    digests = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars) for r in chat.conversation_digests(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digests == {1: (3, sha("\n\nuser\nb\nuser\nb\n"), 0), None: (1, sha("\n\n"), 0)}
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_archives_of_odd_rows(spark, scratch):
    rows = [(1, None, "a", "x"), (1, None, "a", "x"), (None, None, None, None), (None, "u", "a", "x"), (2, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    for name, frame in (("odd", pages), ("empty", pages.limit(0))):
        web_archive.write_archive(frame, f"{scratch}/{name}")
    found = web_archive.read_archive(spark, f"{scratch}/odd").select("page_id", "record_type", "refers_to", "payload_bytes").collect()
    expected = [(1, "response", None, 1), (1, "response", None, 1), (None, "revisit", 2, 0), (None, "revisit", 1, 1), (2, "response", None, 0)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert web_archive.read_archive(spark, f"{scratch}/empty").count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_on_odd_and_empty_tables(spark, scratch, docs, labels, empty):
    (docs.limit(0) if empty else docs).write.parquet(f"{scratch}/documents.parquet")
    (labels.limit(0) if empty else labels.where("doc_id <> 5")).write.parquet(f"{scratch}/labels.parquet")
    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert all(r.verified and len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens for r in tokens)
    assert not tokens if empty else {r.doc_id for r in tokens} <= {None, *range(7)}
