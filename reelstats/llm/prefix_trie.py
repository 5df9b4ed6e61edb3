"""The trie of conversation prefixes, measured along its Euler tour.

Conversations that begin with the same turns share the nodes of these turns.
The trie tells what a prefix cache would save: a node's last text is processed
once instead of once for each conversation that passes through it.

1. Turns are numbered in their conversation.  A prefix is named by a 128-bit
   digest that each turn adds to, so prefixes need no texts.
2. Equal prefixes become nodes.
3. Each node gets an enter and an exit arc, and each arc points to the next one
   of the tour round the whole trie.
4. List ranking turns pointers into positions.  Blocks of arcs first follow
   the pointers inside themselves.  What is left are the arcs at which the tour
   comes in from another block, and these double their reach in each round.
5. Running sums along the tour, read where a node is entered and left, give the
   totals of its subtree.

Turns are sorted by number (null first), role and text; repeated rows all count.
Null roles and texts are empty.  Rows without a conversation id are left out.
No task holds a whole conversation, level or subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.running import numbered, running
from reelstats.llm.storage import stored

#: Arcs that one task follows at a time.
ARCS = 16_384
_END = -1
_KEY = ["depth", "key_1", "key_2"]
_PARENT = [f"parent_{name}" for name in _KEY]


def turn_places(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of each conversation in order, with places counted from 0."""
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    placed = numbered(turns, ["conv_id", "turn"], ["conv_id", "turn", "role", "text"], ["conv_id", "role", "text"], "turns")
    starts = placed.groupBy("conv_id").agg(F.min("position").alias("start"))
    return placed.join(starts, "conv_id").select("conv_id", (F.col("position") - F.col("start")).alias("place"), "role", "text")


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each conversation and depth: the prefix's key, its parent's key, its last text's bytes, and whether all turns are in it.

    `conversations` (conv_id) adds conversations that may have no turns.
    """
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256)
    depth = F.col("place") + 1
    own = turn_places(turns).select(
        "conv_id", depth.alias("depth"), F.octet_length("text").cast("long").alias("bytes"),
        *(F.xxhash64(F.lit(i), depth, digest).alias(f"own_{i}") for i in (1, 2)),
    )
    own = stored(own.select("*", F.col("own_1").alias("key_1"), F.col("own_2").alias("key_2")), "turn-digests")
    keyed = running(own, ["conv_id"], "depth", ["key_1", "key_2"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    lengths = own.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    keyed = keyed.join(lengths, "conv_id").select(
        "conv_id", *_KEY, (F.col("depth") - 1).alias(_PARENT[0]),
        *(F.col(f"key_{i}").bitwiseXOR(F.col(f"own_{i}")).alias(f"parent_key_{i}") for i in (1, 2)),
        "bytes", (F.col("depth") == F.col("turns")).alias("complete"),
    )
    everyone = lengths.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id").where("conv_id is not null")).distinct()
    nothing = F.lit(0).cast("long")
    roots = everyone.join(lengths, "conv_id", "left").select(
        "conv_id", *(nothing.alias(name) for name in _KEY), F.lit(-1).cast("long").alias(_PARENT[0]),
        *(nothing.alias(name) for name in _PARENT[1:]), nothing.alias("bytes"), F.col("turns").isNull().alias("complete"),
    )
    return stored(keyed.unionByName(roots), "prefixes")


def _follow(arcs: pa.Table) -> pa.Table:
    """For arcs of one block, where the tour leaves the block and after how many steps."""
    arc, ahead = arcs["arc"].to_numpy(), arcs["ahead"].to_numpy()
    order = np.argsort(arc)
    arc, ahead = arc[order], ahead[order].copy()
    steps = np.ones(len(arc), np.int64)
    while True:
        at = np.minimum(np.searchsorted(arc, ahead), len(arc) - 1)
        inside = arc[at] == ahead
        if not inside.any():
            return pa.table({"arc": arc, "ahead": ahead, "steps": steps})
        steps = steps + np.where(inside, steps[at], 0)
        ahead = np.where(inside, ahead[at], ahead)


def list_ranks(arcs: DataFrame, block: int = ARCS) -> DataFrame:
    """(arc, left): for a linked list of (arc, ahead), the number of arcs from each one to the end, itself included.

    The last arc points to -1.
    """
    blocks = arcs.groupBy(F.floor(F.col("arc") / block).alias("block"))
    followed = stored(blocks.applyInArrow(_follow, "arc long, ahead long, steps long"), "arcs-followed")
    entries = followed.select(F.col("ahead").alias("arc")).where(F.col("arc") != _END).distinct()
    reach = stored(followed.join(entries, "arc"), "tour-entries")
    while not reach.where(F.col("ahead") != _END).isEmpty():
        further = reach.select(F.col("arc").alias("ahead"), F.col("ahead").alias("beyond"), F.col("steps").alias("more"))
        reach = stored(
            reach.join(further, "ahead", "left").select(
                "arc", F.coalesce("beyond", "ahead").alias("ahead"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
            ),
            "tour-entries",
        )
    rest = reach.select(F.col("arc").alias("ahead"), F.col("steps").alias("more"))
    return followed.join(rest, "ahead", "left").select("arc", (F.col("steps") + F.coalesce("more", F.lit(0))).alias("left"))


def _tour(nodes: DataFrame) -> DataFrame:
    """(arc, ahead) for the tour round the trie of (node, parent); a node is entered by arc 2 * node and left by the next number."""
    children = nodes.where("parent is not null").select("parent", "node")
    children = stored(numbered(children, ["parent", "node"], ["parent", "node"], ["parent", "node"], "siblings"), "siblings-numbered")
    after = children.select((F.col("position") - 1).alias("position"), F.col("parent").alias("next_parent"), F.col("node").alias("next_node"))
    linked = children.join(after, "position", "left")
    sibling = F.when(F.col("parent") == F.col("next_parent"), F.col("next_node"))
    leaving = linked.select((2 * F.col("node") + 1).alias("arc"), F.coalesce(2 * sibling, 2 * F.col("parent") + 1).alias("ahead"))
    eldest = children.groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("child"))
    entering = nodes.select("node").join(eldest, "node", "left").select(
        (2 * F.col("node")).alias("arc"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("ahead")
    )
    root = nodes.where("parent is null").select((2 * F.col("node") + 1).alias("arc"), F.lit(_END).cast("long").alias("ahead"))
    return entering.unionByName(leaving).unionByName(root)


def prefix_trie(prefix_rows: DataFrame, block: int = ARCS) -> DataFrame:
    """A row for each node of the output of `prefixes`.

    `conv_id` is the smallest conversation in the node and, with `depth`, names
    it; `parent_conv_id` and one depth less name its parent.  `n_convs` counts
    its conversations, `n_children` the nodes right below, `n_leaves` the
    childless nodes of its subtree, and `saved_tokens` the bytes that the
    subtree's shared texts save.  Without conversations there are no nodes.
    """
    grouped = prefix_rows.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), *(F.max(c).alias(c) for c in _PARENT)
    )
    order = ["conv_id", "depth"]
    numbers = numbered(grouped, order, order, ["conv_id", "n_convs", "bytes", *_KEY, *_PARENT], "nodes").withColumnRenamed("position", "node")
    above = numbers.select(*(F.col(c).alias(p) for c, p in zip(_KEY, _PARENT)), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = numbers.join(above, _PARENT, "left")
    nodes = stored(nodes.select("node", "parent", "conv_id", "parent_conv_id", *_KEY, "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), "trie")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    weights = nodes.select("node", "saved").join(children, "node", "left").select(
        "node", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("n_children").isNull().cast("long").alias("leaves"), "saved"
    )
    weights = stored(weights, "trie-weights")
    entered = F.col("arc") % 2 == 0
    places = list_ranks(_tour(nodes), block).select(F.shiftright("arc", 1).alias("node"), entered.alias("entered"), (-F.col("left")).alias("position"))
    once = lambda column: F.when(F.col("entered"), F.col(column)).otherwise(0).alias(column)
    steps = stored(places.join(weights, "node").select("node", "entered", "position", once("leaves"), once("saved")), "tour")
    totals = running(steps, [], "position", ["leaves", "saved"])
    # Entering a node counts it already, so its own share is added back to the difference.
    inside = lambda column: F.sum(F.when(F.col("entered"), -F.col(column)).otherwise(F.col(column))).alias(f"{column}_inside")
    subtrees = totals.groupBy("node").agg(inside("leaves"), inside("saved"))
    return nodes.drop("saved").join(weights, "node").join(subtrees, "node").select(
        "conv_id", *_KEY, "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves_inside") + F.col("leaves")).alias("n_leaves"), (F.col("saved_inside") + F.col("saved")).alias("saved_tokens"),
    )


def _digest_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by node and conversation; only the current node's digest is held."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pylist([dict(zip(_KEY, node), ends_sha256=digest.hexdigest())])
    for batch in batches:
        for *key, conv_id in zip(*(batch[name].to_pylist() for name in (*_KEY, "conv_id"))):
            if key == node:
                digest.update(b",%d" % conv_id)
                continue
            if node:
                yield row()
            node, digest = key, hashlib.sha256(b"%d" % conv_id)
    if node:
        yield row()


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of `prefix_trie`, each with a digest of the ids of conversations that end there."""
    rows = prefixes(turns, conversations)
    endings = rows.where("complete").select(*_KEY, "conv_id").repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
    endings = endings.mapInArrow(_digest_endings, "depth long, key_1 long, key_2 long, ends_sha256 string")
    found = prefix_trie(rows).join(endings, _KEY, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
