"""Exact top-k search by inner product with M-trees.

Vectors are dealt over trees of bounded size.  Each tree is a metric index of
pages: a page knows its centre, the radius that covers all below it and the
distance between its centre and that of the page above.  A query goes through
the pages of a tree best first and leaves out what cannot be near enough.  The
triangle inequality and the stored distances often tell so without computing
a distance.  The trees' best results together hold the best of all.

The vector of largest inner product is the nearest one once each vector gets
one more component that brings all to the same length, so distances order the
search.  They only steer it: scores are whole numbers and exact, and bounds
leave room for rounding, so ties are complete.

Components are quantised to floor(scale * x).  Vectors that are null or hold
null or non-finite components take no part.  Shorter vectors count as filled
up with zeros.  A query never finds its own row; other rows count even if they
repeat its id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.storage import read_corpus, stored

TOP = 5
SCALE = 256
QUERY_STEP = 50
#: Vectors of a tree at most, and at least as long as there are fewer trees than cores.
TREE_SIZE, SMALL_TREE = 65_536, 2_048
PAGE = 1024
FANOUT = 16

_RESULT = "query_row long, query_id long, vec_id long, score long"


class MTree:
    """A bulk-loaded M-tree over whole-number vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        largest = float(np.abs(vectors).max(initial=0))
        # Inner products below 2**53 are exact in floating point, which is much faster.
        self.vectors = vectors.astype(np.float64) if largest**2 * vectors.shape[1] < 2**53 else vectors
        floats = vectors.astype(np.float64)
        lengths = (floats**2).sum(axis=1)
        self.reach = lengths.max(initial=0.0)
        self.points = np.column_stack([floats, np.sqrt(self.reach - lengths)])
        everything = np.arange(len(ids))
        self.root_centre = self.points.mean(axis=0)
        self.in_order: list[np.ndarray] = []
        self.filled = 0
        self.root = self._page(everything, self._distances(everything, self.root_centre), self.root_centre)
        # A leaf's vectors lie side by side, by distance to its centre, so what a bound leaves over is one slice.
        order = np.concatenate(self.in_order) if len(ids) else everything
        self.ids, self.rows, self.vectors = ids[order], rows[order], self.vectors[order]
        del self.points, self.in_order

    def _distances(self, members: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[members] - centre) ** 2).sum(axis=1))

    def _page(self, members: np.ndarray, to_centre: np.ndarray, centre: np.ndarray):
        """A leaf (position of its first vector, distances to centre) or an inner page (centres, radii, distances to the centre above, pages)."""
        if len(members) <= PAGE:
            nearest_first = np.argsort(to_centre, kind="stable")
            self.in_order.append(members[nearest_first])
            self.filled += len(members)
            return self.filled - len(members), to_centre[nearest_first]
        chosen = members[np.linspace(0, len(members) - 1, FANOUT).astype(int)]
        nearest = np.stack([self._distances(members, self.points[c]) for c in chosen])
        group = nearest.argmin(axis=0)
        if np.bincount(group).max() == len(members):  # equal vectors, which no distance tells apart
            group = np.arange(len(members)) * FANOUT // len(members)
        centres, radii, pages = [], [], []
        for g in np.unique(group):
            inside = group == g
            distances = nearest[g, inside]
            centres.append(self.points[chosen[g]])
            radii.append(distances.max())
            pages.append(self._page(members[inside], distances, centres[-1]))
        centres = np.stack(centres)
        return centres, np.array(radii), np.sqrt(((centres - centre) ** 2).sum(axis=1)), pages

    def search(self, query: np.ndarray, row: int, k: int) -> list[tuple[int, int]]:
        """The k highest (score, id) of rows other than `row`; equal scores go to smaller ids."""
        exact = query.astype(self.vectors.dtype)
        point = np.append(query.astype(np.float64), 0.0)
        constant = point @ point + self.reach  # squared distance = constant - 2 * inner product
        slack = 1e-6 * (1.0 + np.sqrt(constant))
        best: list[tuple[int, int]] = []  # heap of (score, -id), the worst first
        limit = np.inf
        waiting = [(0.0, 0, self.root, float(np.sqrt(((point - self.root_centre) ** 2).sum())))]
        opened = 1
        while waiting:
            bound, _, page, distance = heapq.heappop(waiting)
            if bound > limit:
                break
            if len(page) == 2:
                first, to_centre = page
                low = first + np.searchsorted(to_centre, distance - limit, side="left")
                high = first + np.searchsorted(to_centre, distance + limit, side="right")
                scores = self.vectors[low:high] @ exact
                fits = np.flatnonzero(scores >= best[0][0]) if len(best) == k else np.arange(len(scores))
                if not len(fits):
                    continue
                ids, rows = self.ids[low:high], self.rows[low:high]
                for i in fits[np.lexsort((ids[fits], -scores[fits]))]:
                    found = (int(scores[i]), -int(ids[i]))
                    if rows[i] == row:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
                    else:
                        break
                if len(best) == k:
                    limit = np.sqrt(max(0.0, constant - 2.0 * best[0][0])) + slack
                continue
            centres, radii, to_above, pages = page
            near = np.flatnonzero(np.abs(to_above - distance) - radii <= limit)
            there = np.sqrt(((centres[near] - point) ** 2).sum(axis=1))
            bounds = np.maximum(0.0, there - radii[near] - slack)
            for i in np.flatnonzero(bounds <= limit):
                heapq.heappush(waiting, (float(bounds[i]), opened, pages[near[i]], float(there[i])))
                opened += 1
        return [(score, -negative) for score, negative in sorted(best, reverse=True)]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _search(width: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tree, a tree's vectors before its queries; one tree is held at a time."""
        number, parts, tree = None, [], None
        for batch in batches:
            trees, is_query = batch["tree"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
            ids, rows, vectors = batch["vec_id"].to_numpy(), batch["row"].to_numpy(), _matrix(batch["vector"], width)
            found = []
            for t in np.unique(trees):
                if t != number:
                    number, parts, tree = t, [], None
                own = (trees == t) & ~is_query
                if own.any():
                    parts.append((vectors[own], ids[own], rows[own]))
                asking = np.flatnonzero((trees == t) & is_query)
                if len(asking) and tree is None and parts:
                    tree, parts = MTree(*map(np.concatenate, zip(*parts))), []
                for q in asking if tree else ():
                    found += [(int(rows[q]), int(ids[q]), other, score) for score, other in tree.search(vectors[q], rows[q], k)]
            columns = zip(*found) if found else ([], [], [], [])
            names = ("query_row", "query_id", "vec_id", "score")
            yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in zip(names, columns)})

    return search


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where `is_query` holds, the k rows of highest inner product.

    `vectors` has the columns vec_id and embedding.  Rows without an id take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where(finite & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    usable = stored(usable, "vectors")
    n, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    trees = max(-(-n // TREE_SIZE), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-n // SMALL_TREE)), 1)

    candidates = usable.select(F.pmod(F.xxhash64("row"), F.lit(trees)).cast("int").alias("tree"), F.lit(False).alias("is_query"), "row", "vec_id", "vector")
    every_tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    queries = usable.where("is_query").select(every_tree, "is_query", "row", "vec_id", "vector")
    dealt = candidates.unionByName(queries).repartitionById(trees, F.col("tree")).sortWithinPartitions("tree", "is_query")
    found = dealt.mapInArrow(_search(width, k), _RESULT)
    order = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector the five others of highest inner product."""
    return top_matches(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
