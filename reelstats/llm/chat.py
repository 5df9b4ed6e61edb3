r"""Chat formatting with relational operations only.

A conversation's turns are collected as structs and sorted.  Turns of the same
role that follow each other share one block.  The blocks are concatenated to

    <turn>role
    first text<next>second text</turn>

Inside roles and texts a backslash is written as `\b` and `<` as `\l`.  So no
text can hold a control string, and every text can be read back.

A formatted conversation is a list of segments whose texts follow each other;
`loss` marks those that a model is trained to produce, which are the
assistant's texts.  Joined together they are the text to train on.

Turns are sorted by number (null first), role and text; repeated rows all
count.  Null roles and texts are empty.  Rows without a conversation id form
one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOSS_ROLE = "assistant"
OPEN, NEXT, CLOSE = "<turn>", "<next>", "</turn>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, segments) per conversation; `formatted_text` joins the segments."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    positions = F.sequence(F.lit(0), F.size("turns") - 1)
    role_at = lambda i: F.get(F.col("turns.role"), i)
    starts = F.filter(positions, lambda i: (i == 0) | (role_at(i) != role_at(i - 1)))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns")))
    block = lambda start, end: F.struct(
        role_at(start).alias("role"), F.slice(F.col("turns.text"), start + 1, end - start).alias("texts")
    )
    blocks = sorted_turns.withColumn("starts", starts).select("conv_id", F.zip_with("starts", ends, block).alias("blocks"))

    def segments(b: Column) -> Column:
        head = _segment(F.concat(F.lit(OPEN), escaped(b["role"]), F.lit("\n")), F.lit(False))
        texts = F.transform(
            b["texts"],
            lambda text, i: F.array(
                _segment(F.when(i > 0, NEXT).otherwise(""), F.lit(False)), _segment(escaped(text), b["role"] == LOSS_ROLE)
            ),
        )
        return F.concat(F.array(head), F.flatten(texts), F.array(_segment(F.lit(CLOSE), F.lit(False))))

    return blocks.select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """The text under the loss mask, as it was before escaping."""
    return unescaped(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, one for each text."""
    blocks = F.split(formatted, CLOSE)
    blocks = F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.substring(b, len(OPEN) + 1, F.length(b)))

    def texts(b: Column) -> Column:
        at = F.locate("\n", b)
        role = unescaped(F.substring(b, F.lit(1), at - 1))
        return F.transform(F.split(F.substring(b, at + 1, F.length(b)), NEXT), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, texts))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of each conversation's turns and loss text, read back from the formatted conversation."""
    formatted = format_conversations(turns).select("conv_id", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"))
    parsed = formatted.withColumn("turns", parsed_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

