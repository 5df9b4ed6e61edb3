"""Byte-level BPE: texts to token ids and back, with a local rank file.

Ids are packed as little-endian unsigned 32-bit integers in one binary column,
the layout in which training jobs read token shards.  `unpacked` turns it into
an array.  A null text is encoded as the empty text, and null ids decode to
empty bytes.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.storage import read_corpus, text_udf

#: The pattern that cuts a text into the pieces which BPE merges separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 16
#: Longer runs of white space are encoded on their own: they exhaust the library's regex engine.
#: Python alone counts the separators U+001C to U+001F as white space.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{4096,}")
#: Before a space that follows another character the split pattern always starts a new piece.
_SAFE_CUT = re.compile(r"(?<=\S) ")


@functools.lru_cache(maxsize=2)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _safe_parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PART_CHARS:
        cut = _SAFE_CUT.search(text, at + PART_CHARS)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode_text(text: str, bpe: tiktoken.Encoding) -> Iterator[list[int]]:
    """The ids of `text`, part by part.

    Of a run of white space the split pattern takes all but the last
    character as one piece, or the whole run where the text ends.
    """
    at = 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 4096 else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        for part in _safe_parts(text[at : run.start()]):
            yield bpe.encode_ordinary(part)
        yield bpe._encode_single_piece(text[run.start() : end])
        at = end
    for part in _safe_parts(text[at:]):
        yield bpe.encode_ordinary(part)


def load_ranks(path: str) -> bytes:
    """The rank file's content, for the functions below; a vocabulary is under a megabyte."""
    with open(path, "rb") as file:
        return file.read()


def encoder(spark: SparkSession, rank_file: bytes):
    """A column function: text to packed ids."""
    ranks = spark.sparkContext.broadcast(rank_file)

    def encode(texts: pa.Array) -> pa.Array:
        bpe = encoding(ranks.value)
        return pa.array(
            (b"".join(_pack(ids) for ids in encode_text(text.as_py() or "", bpe)) for text in texts), pa.binary()
        )

    return text_udf(spark, encode, "binary")


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def decoder(spark: SparkSession, rank_file: bytes):
    """A column function: packed ids to the text's bytes."""
    ranks = spark.sparkContext.broadcast(rank_file)

    def decode(packed: pa.Array) -> pa.Array:
        bpe = encoding(ranks.value)
        return pa.array((bpe.decode_bytes(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in packed), pa.binary())

    return text_udf(spark, decode, "binary")


def token_count(packed: Column) -> Column:
    return (F.octet_length(packed) / 4).cast("long")


def encoded_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, n_tokens, token_ids (packed) and decoded (the bytes that the ids stand for)."""
    spark, ranks = docs.sparkSession, load_ranks(rank_path)
    encode, decode = encoder(spark, ranks), decoder(spark, ranks)
    tokens = docs.select("doc_id", encode("text").alias("token_ids"))
    return tokens.select("doc_id", token_count(F.col("token_ids")).alias("n_tokens"), "token_ids", decode("token_ids").alias("decoded"))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document the number of its ids and digests of the ids and of the bytes decoded from them."""
    return encoded_documents(docs, rank_path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, by the rank file in the folder that TOKENIZER_DIR names."""
    return token_digests(read_corpus(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
