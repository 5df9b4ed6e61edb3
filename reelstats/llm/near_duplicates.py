"""Near-duplicate documents: circulant MinHash, banding and exact confirmation.

Two documents are linked when the intersection of their shingle sets is at
least `PERCENT` hundredths of the union, and groups are what links connect.

1. One pass over the texts gives each document's set size, a digest of the set
   and one key per band of its MinHash signature.
2. Documents with equal sets form a class, which goes on as its smallest id.
3. Classes that share a band key are candidates.  Documents of large buckets
   are first held against what most of them have in common, their core.  That
   links those close to it and leaves the others only partners with which they
   share a rare difference from the core (see `around_cores`).  So a large
   family takes linear work, whether its members are just above or just below
   the threshold.
4. Buckets of equal members are taken once.  A bucket of more than two blocks is
   cut into them, which are pieces of work of bounded size, so no bucket is
   capped or held by one task.  Only documents outside the group of the
   bucket's first one are compared with those of all other blocks.
5. Each piece compares the full sets of its documents and returns the links
   that connect them, never all its pairs.
6. Repeated joins contract the links to groups, each named by its smallest id.

With 16 bands of 4 values, a pair at the threshold is missed about once in
130,000 times.

Texts without words have an empty set and are linked with nothing.  Groups are
told by `doc_id`: rows that share one count as one document, and rows without
one are linked with nothing.  `drop_near_duplicates` compares those rows too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.shingles import band_keys, circulant_signature, shingle_set
from reelstats.llm.storage import read_corpus, stored, text_udf

WIDTH = 3
PERCENT = 85
BANDS = 16
ROWS = 4
#: Documents of a bucket that are compared with each other, or with as many others, in one piece of work.
BLOCK = 256
#: Links that one task writes while groups are formed.
LINKS_PER_FILE = 250_000
#: Columns of the shared-shingle matrix that are held at a time.
_COLUMNS = 8192


def _signer(spark: SparkSession, width: int, bands: int, rows: int):
    schema = pa.struct([("n_shingles", pa.int64()), ("set_digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            shingles = shingle_set(text.as_py(), width)
            if len(shingles):
                keys = band_keys(circulant_signature(shingles, bands * rows), bands)
                out.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), keys))
            else:
                out.append((0, None, None))
        return pa.array([dict(zip(("n_shingles", "set_digest", "bands"), row)) for row in out], schema)

    return text_udf(spark, sign, "struct<n_shingles: long, set_digest: binary, bands: array<long>>")


def _shingler(spark: SparkSession, width: int, returns: str = "binary"):
    """Shingle sets as packed bytes, or as arrays for Spark's own functions."""
    packed = returns == "binary"
    sets = lambda texts: [shingles.tobytes() if packed else shingles.view(np.int64) for shingles in (shingle_set(t.as_py(), width) for t in texts)]
    return text_udf(spark, lambda texts: pa.array(sets(texts), pa.binary() if packed else pa.list_(pa.int64())), returns)


def linked_documents(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents as all their links would: (smallest id reachable here, id)."""
    lengths = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # a shingle of one document adds nothing to an intersection
    column_of = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], column_of[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32 if lengths.max() < 2**24 else np.float64)
    width = int(shared.sum())
    for at in range(0, width, _COLUMNS):
        a, b = np.searchsorted(column, (at, at + _COLUMNS))
        present = np.zeros((len(sets), min(_COLUMNS, width - at)), common.dtype)
        present[owner[a:b], column[a:b] - at] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (lengths[:, None] + lengths[None, :] - common)
    linked &= lengths[:, None] > 0
    linked |= ids[:, None] == ids[None, :]
    links, waiting = [], np.ones(len(ids), bool)
    for start in np.argsort(ids, kind="stable"):
        if waiting[start]:
            reached = np.zeros(len(ids), bool)
            reached[start] = True
            edge = reached
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached |= edge
            waiting &= ~reached
            links += [(int(ids[start]), int(other)) for other in np.unique(ids[reached]) if other != ids[start]]
    return links


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by piece; only one piece is held at a time."""
        piece, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = linked_documents(np.array(ids), sets, percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

        for batch in batches:
            for key, doc_id, shingles in zip(batch["piece"], batch["doc_id"], batch["shingles"]):
                if (key := key.as_py()) != piece:
                    if piece is not None:
                        yield links()
                    piece, ids, sets = key, [], []
                ids.append(doc_id.as_py())
                sets.append(np.frombuffer(shingles.as_py(), np.uint64))
        if piece is not None:
            yield links()

    return compare


def _links(docs: DataFrame, pieces: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) inside each piece of `pieces` (doc_id, piece), enough of them to connect its groups."""
    pieces = stored(pieces, "near-pieces")
    needed = stored(pieces.select("doc_id").distinct(), "near-candidates")
    sets = docs.select("doc_id", "text").join(needed, "doc_id").select("doc_id", _shingler(docs.sparkSession, width)("text").alias("shingles"))
    work = pieces.join(sets, "doc_id").repartition("piece").sortWithinPartitions("piece")
    return stored(work.select("piece", "doc_id", "shingles").mapInArrow(_compare(percent), "a long, b long").distinct(), "near-links")


def _each(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _blocks(count: Column) -> Column:
    return F.ceil(count / BLOCK).cast("int")


def around_cores(docs: DataFrame, members: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Replace large buckets of `members` (doc_id, key) by small ones; returns the new members and links (a, b) found on the way.

    Large buckets that share documents form a family.  Its core C holds the
    shingles that more than half of its documents have.  Documents x and y are
    linked if and only if

        (100 + percent) * |x ^ y| <= (100 - percent) * (|x| + |y|)

    where ^ is the symmetric difference.  With the differences Dx = x ^ C and
    Dy = y ^ C, |x ^ y| is |Dx| + |Dy| - 2 |Dx & Dy|.  So with
    excess(x) = (100 + percent) * |Dx| - (100 - percent) * |x|:

    - If excess(x) + excess(y) <= 0, the two are linked.  The document with the
      least excess is then linked with both, so its links stand for all these.
    - Otherwise a link takes at least (excess(x) + excess(y)) / (2 * (100 + percent))
      common differences.  If k differences out of n must be common, one of the
      rarest n - k + 1 is.  Differences of only one document can't be.
    """
    counts = members.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("a"))
    shared_keys = stored(counts.where("n > 1"), "near-shared-keys")
    large = shared_keys.where(F.col("n") > BLOCK).select("key", "a")
    if large.isEmpty():
        return members, docs.sparkSession.createDataFrame([], "a long, b long")
    together = members.join(large, "key").select("a", F.col("doc_id").alias("b")).where("a <> b").distinct()
    families = stored(connected(stored(together, "near-family-edges")), "near-families")
    families = families.unionByName(families.select("component").distinct().select(F.col("component").alias("node"), "component"))
    families = stored(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "near-families")

    texts = docs.select("doc_id", "text").join(families, "doc_id")
    sets = stored(texts.select("family", "doc_id", _shingler(docs.sparkSession, width, "array<long>")("text").alias("shingles"), F.monotonically_increasing_id().alias("row")), "near-family-sets")
    sizes = sets.groupBy("family").agg(F.count("*").alias("documents"))
    having = sets.select("family", F.explode("shingles").alias("shingle")).groupBy("family", "shingle").agg(F.count("*").alias("n"))
    core = having.join(sizes, "family").where("2 * n > documents").groupBy("family").agg(F.collect_list("shingle").alias("core"))
    unlike = F.concat(F.array_except("shingles", "core"), F.array_except("core", "shingles"))
    compared = sets.join(stored(core, "near-cores"), "family", "left").withColumn("core", F.coalesce("core", F.array().cast("array<long>")))
    compared = compared.select("family", "doc_id", "row", F.size("shingles").cast("long").alias("size"), unlike.alias("differences"))
    whole, rest = 100 + percent, 100 - percent
    excess = whole * F.size("differences") - rest * F.col("size")
    compared = stored(compared.withColumn("excess", excess), "near-differences")

    nearest = compared.groupBy("family").agg(F.min(F.struct("excess", "doc_id")).alias("nearest"))
    nearest = stored(nearest.select("family", F.col("nearest.excess").alias("least"), F.col("nearest.doc_id").alias("centre")), "near-centres")
    placed = compared.join(nearest, "family").withColumn("outside", F.col("excess") + F.col("least") > 0)
    links = placed.where("not outside and doc_id <> centre").select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b"))

    # Partners of a document inside are outside; those of one outside may be anywhere.
    outer = stored(placed.where("outside").groupBy("family").agg(F.min("excess").alias("least_outside")), "near-outer")
    placed = placed.join(outer, "family")
    common = lambda other: F.greatest(F.lit(1), F.ceil((F.col("excess") + F.col(other)) / (2 * whole)))
    reach = lambda other: F.size("differences") - common(other) + 1
    placed = placed.select(
        "family", "doc_id", "row", "outside", F.size("differences").alias("n"), reach("least_outside").alias("near"),
        F.when(F.col("outside"), reach("least")).otherwise(reach("least_outside")).alias("far"), F.explode("differences").alias("difference"),
    ).where("far > 0")
    holders = placed.groupBy("family", "difference").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = stored(placed.join(holders, ["family", "difference"]), "near-shared-differences")
    own = Window.partitionBy("row")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "difference"))
    reached = shared.withColumn("place", place).where("place <= far")
    key = F.xxhash64(F.lit("difference"), "family", "difference").alias("key")
    reached = stored(reached.select("doc_id", key, "outside", (F.col("place") <= F.col("near")).alias("near")), "near-reached")
    useful = reached.groupBy("key").agg(F.count("*").alias("n"), F.bool_or("outside").alias("outside"), F.bool_or("near").alias("near"))
    closer = reached.join(useful.where("n > 1 and outside and near").select("key"), "key").select("doc_id", "key")
    # Keys of a single document, which are most, lead to nobody.
    small = members.join(shared_keys.where(F.col("n") <= BLOCK), "key", "left_semi").select("doc_id", "key")
    return small.unionByName(closer), links


def near_links(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between classes (doc_id, bands), enough of them to connect each group."""
    members, central = around_cores(docs, classes.select("doc_id", F.explode("bands").alias("key")), width, percent)
    central = stored(central, "near-central-links")
    mark = F.xxhash64("doc_id")
    buckets = (
        members.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.bit_xor(mark).alias("mark"))
        .where("n > 1")
        .groupBy("n", "first", "mark").agg(F.min("key").alias("key"))
        .select("key", "first", F.when(F.col("n") > 2 * BLOCK, _blocks(F.col("n"))).otherwise(1).alias("blocks"))
    )
    buckets = stored(buckets, "near-buckets")
    block = F.pmod(F.xxhash64("doc_id", "key"), F.col("blocks")).cast("int")
    placed = stored(members.join(buckets, "key").select("doc_id", "key", "first", "blocks", block.alias("block")), "near-placed")

    # Each block by itself, together with the bucket's first document.
    leaders = buckets.where("blocks > 1").select(F.col("first").alias("doc_id"), "key", _each("blocks").alias("block"))
    inside = placed.select("doc_id", "key", "block").unionByName(leaders)
    links = _links(docs, inside.select("doc_id", F.xxhash64("key", "block").alias("piece")), width, percent)
    groups = stored(connected(links), "near-first-groups")

    # Documents that are not in the first one's group by now meet all others of their bucket: each other, and those inside.
    group_of = lambda column: groups.select(F.col("node").alias(column), F.col("component").alias(f"{column}_group"))
    apart = F.coalesce("doc_id_group", "doc_id") != F.coalesce("first_group", "first")
    rest = placed.where("blocks > 1").join(group_of("doc_id"), "doc_id", "left").join(group_of("first"), "first", "left")
    rest = stored(rest.select("doc_id", "key", apart.alias("apart")), "near-rest")
    sizes = rest.groupBy("key").agg(_blocks(F.count_if("apart")).alias("apart_blocks"), _blocks(F.count_if(~F.col("apart"))).alias("inside_blocks"))
    rest = rest.join(stored(sizes.where("apart_blocks > 0"), "near-rest-sizes"), "key")
    own = F.pmod(F.xxhash64("doc_id", "key"), F.when(F.col("apart"), F.col("apart_blocks")).otherwise(F.col("inside_blocks"))).cast("int")
    rest = rest.withColumn("own", own)
    each_other = rest.where("apart").select("doc_id", "key", "apart_blocks", "own", _each("apart_blocks").alias("other")).where("own <> other or apart_blocks = 1")
    with_inside = rest.where("inside_blocks > 0")
    across = (
        each_other.select("doc_id", "key", F.lit(True).alias("apart"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .unionByName(with_inside.where("apart").select("doc_id", "key", F.lit(False).alias("apart"), F.col("own").alias("i"), _each("inside_blocks").alias("j")))
        .unionByName(with_inside.where("not apart").select("doc_id", "key", F.lit(False).alias("apart"), _each("apart_blocks").alias("i"), F.col("own").alias("j")))
    )
    more = _links(docs, across.select("doc_id", F.xxhash64("key", "apart", "i", "j").alias("piece")), width, percent)
    return groups.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(more).unionByName(central)


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest id that links lead to.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them.  Groups shrink to stars in a number of rounds that grows
    with the logarithm of their size.  Links that are stars already take none.
    A round's results are written to few files, since most sets of links are small.
    """
    def hang(edges: DataFrame, larger: bool, files: int) -> DataFrame:
        ways = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        ways = ways.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        lowest = stored(ways.groupBy("node").agg(F.least("node", F.min("other")).alias("low")).repartition(files), "near-lowest")
        side = F.col("other") > F.col("node") if larger else F.col("other") < F.col("node")
        moved = ways.where(side).join(lowest, "node").select(F.col("low").alias("a"), F.col("other").alias("b"))
        if not larger:
            moved = moved.unionByName(lowest.select(F.col("low").alias("a"), F.col("node").alias("b")))
        return stored(moved.where("a <> b").distinct().repartition(files), "near-stars")

    def state(edges: DataFrame) -> tuple[int, int]:
        """The number of links, and of nodes that keep them from being stars around their smallest nodes."""
        ends = edges.select(F.col("b").alias("node"), F.lit(1).alias("below"), (F.col("a") >= F.col("b")).alias("centre"))
        ends = ends.unionByName(edges.select(F.col("a").alias("node"), F.lit(0).alias("below"), F.lit(True).alias("centre")))
        nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.bool_or("centre").alias("centre"))
        astray = (F.col("below") > 1) | (F.col("below") == 1) & F.col("centre")
        return tuple(nodes.agg(F.coalesce(F.sum("below"), F.lit(0)), F.count_if(astray)).first())

    edges, cores = links, links.sparkSession.sparkContext.defaultParallelism
    while (now := state(edges))[1]:
        files = max(cores, now[0] // LINKS_PER_FILE)
        edges = hang(hang(edges, True, files), False, files)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))


def near_duplicate_groups(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Per document: doc_id, n_shingles (size of its set), component_id (smallest id of its group) and kept."""
    signed = docs.select("doc_id", _signer(docs.sparkSession, width, bands, rows)("text").alias("s")).select("doc_id", "s.*")
    signed = stored(signed, "near-signatures")
    with_set = signed.where(F.col("set_digest").isNotNull() & F.col("doc_id").isNotNull())
    classes = stored(with_set.groupBy("set_digest").agg(F.min("doc_id").alias("class_id")), "near-classes")
    members = with_set.select("doc_id", "set_digest").join(classes, "set_digest").select("doc_id", "class_id")
    heads = with_set.join(classes, "set_digest").where("doc_id = class_id").dropDuplicates(["doc_id", "set_digest"])

    links = near_links(docs, heads.select("doc_id", "bands"), width, percent)
    # Rows that share an id join the classes of their texts.
    repeated = members.groupBy("doc_id").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    also = members.join(repeated.select("doc_id"), "doc_id", "left_semi").where("doc_id <> class_id").select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))
    components = stored(connected(stored(links.unionByName(also).distinct(), "near-edges")), "near-components")

    classes = stored(
        classes.join(components, classes["class_id"] == components["node"], "left")
        .select("set_digest", F.coalesce("component", "class_id").alias("component_id")),
        "near-groups",
    )
    found = signed.join(classes, "set_digest", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 24) -> DataFrame:
    """One document of each near-duplicate group, with all columns: the one with the smallest `doc_id`.

    Rows are told apart by stored numbers of their own, so rows without an id
    and rows that share one are compared like all others.

    Unless told otherwise, shingles have five words and similar means 0.8 or
    more.  The lower threshold takes more bands to find as many pairs.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "near-numbered")
    texts = numbered.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))
    groups = near_duplicate_groups(texts, width, percent, bands).select(F.col("doc_id").alias("row"), "component_id")
    members = stored(groups.join(numbered.select("row", F.col("doc.doc_id").alias("id")), "row"), "near-members")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))["row"]
    stays = members.groupBy("component_id").agg(first.alias("stays"), F.count("*").alias("n")).where("n > 1")
    dropped = members.join(stored(stays, "near-stays"), "component_id").where("row <> stays").select("row")
    return numbered.join(stored(dropped, "near-dropped"), "row", "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its near-duplicate group and whether it stands for it."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
