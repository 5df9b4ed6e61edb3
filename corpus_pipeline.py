"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, data_dir) over all that its
predecessor kept.  Its result is written as Parquet and read again as the next
stage's documents, so a stage can be repeated on its own.  All stages but the
last return the columns of `documents`.

    toxicity          drops documents that score as toxic
    exact dedup       keeps one of the documents with equal texts
    near dedup        keeps one of each group of near copies
    source mixing     repeats and samples documents to the sources' target weights
    tokens            encodes the texts, and decodes the ids to verify them
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import byte_bpe, exact_duplicates, mixing, near_duplicates, toxicity
from reelstats.llm.storage import read_corpus, stored


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_corpus(spark, data_dir, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_duplicates.drop_exact_copies(docs, exact_duplicates.new_index(spark))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, n_tokens, token_ids (little-endian unsigned 32-bit) and whether they decode to the text."""
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    encode, decode = byte_bpe.encoder(spark, ranks), byte_bpe.decoder(spark, ranks)
    text = F.coalesce("text", F.lit(""))
    tokens = docs.select("doc_id", "source", F.sha1(text).alias("digest"), encode(text).alias("token_ids"))
    return tokens.select(
        "doc_id", "source", byte_bpe.token_count(F.col("token_ids")).alias("n_tokens"), "token_ids",
        (F.sha1(decode("token_ids")) == F.col("digest")).alias("verified"),
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in `data_dir`; returns what the last one wrote."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
