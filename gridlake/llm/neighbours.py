"""Nearest vectors through a low-dimensional projection and kd-trees.

Random normal directions keep distances: the squared distance of two projected
vectors, divided by that of the vectors themselves, follows a chi-square
distribution.  So a search may go through the projected neighbours from near to
far, verify each by its true distance, and stop once a nearer vector would lie
this far out too seldom to matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import stored, table
from gridlake.llm.vectors import best, matrix, smallest_of_equal, usable_vectors

#: Directions of the projection (an even number) and their seed.
DIRECTIONS, SEED = 16, 1
#: Vectors that the cells are fitted on, and that give every query a first bound, at most.
SAMPLE = 10_000
#: Vectors of a cell that meet as many queries in one task, and cells at most; crowded cells are cut.
BLOCK, CELLS = 16_000, 4_096
#: Vectors in a leaf of a task's kd-tree.
LEAF = 64


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with probability ``share``."""
    low, high = 0.0, 1e4
    while high - low > 1e-9 * high:
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < share else (low, x)
    return high


class KdTree:
    """Points halved ``depth`` times at the median of their widest direction."""

    def __init__(self, points: np.ndarray, depth: int):
        self.low = np.full((1, points.shape[1]), -np.inf)
        self.high = -self.low
        self.splits, groups = [], [points]
        for _ in range(depth):
            axis = np.array([np.ptp(g, axis=0).argmax() if len(g) else 0 for g in groups])
            at = np.array([np.median(g[:, a]) if len(g) else 0.0 for g, a in zip(groups, axis)])
            self.splits.append((axis, at))
            groups = [h for g, a, x in zip(groups, axis, at) for h in (g[g[:, a] <= x], g[g[:, a] > x])]
            self.low, self.high = self.low.repeat(2, 0), self.high.repeat(2, 0)
            node = np.arange(len(axis))
            self.high[2 * node, axis] = at
            self.low[2 * node + 1, axis] = at

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of every point."""
        leaf, row = np.zeros(len(points), np.int64), np.arange(len(points))
        for axis, at in self.splits:
            leaf = 2 * leaf + (points[row, axis[leaf]] > at[leaf])
        return leaf

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to the region of every leaf."""
        out = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (out * out).sum(1)


def _first_bound(query: np.ndarray, own: int, ids: np.ndarray, sample: np.ndarray, k: int) -> float:
    """Squared distance within which ``k`` vectors of the sample lie."""
    others = sample[ids != own] - query
    return float(np.partition((others * others).sum(1), k - 1)[k - 1]) if len(others) >= k else np.inf


def _search(tree: KdTree, members: list[np.ndarray], vectors: np.ndarray, ids: np.ndarray, projected: np.ndarray,
            query: np.ndarray, place: np.ndarray, own: int, bound: float, k: int, reach: float) -> list[tuple[float, int]]:
    """The ``k`` nearest of a task's vectors, verified from the nearest leaf outwards until the stopping test holds."""
    gaps = tree.gaps(place)
    order = gaps.argsort(kind="stable")
    distance, found = np.empty(0), np.empty(0, np.int64)
    start, step = 0, 2
    while start < len(order) and gaps[order[start]] <= reach * bound:
        near = np.concatenate([members[i] for i in order[start:start + step]])
        off = projected[near] - place
        near = near[((off * off).sum(1) <= reach * bound) & (ids[near] != own)]
        off = vectors[near] - query
        distance = np.concatenate([distance, (off * off).sum(1)])
        found = np.concatenate([found, ids[near]])
        kept = np.lexsort((found, distance))[:k]
        distance, found = distance[kept], found[kept]
        if len(kept) == k:
            bound = min(bound, distance[-1])
        start, step = start + step, step * 2
    return list(zip(np.sqrt(distance).tolist(), found.tolist()))


def nearest_vectors(vectors: DataFrame, asking: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 10, confidence: float = 0.98) -> DataFrame:
    """The ``k`` nearest other vectors of every row where ``asking`` holds, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance), nearest first and ties to the smaller id; all others if there are
    fewer than ``k``.  Each true neighbour is found with a probability of at
    least ``confidence``; the distances are exact.  Null, zero and empty
    vectors, vectors with null or non-finite components or of another length
    than most, and rows without an id take no part.  Rows that share an id count
    as one when they ask and never find each other.

    Cells of the projection and the first bounds come from at most ``SAMPLE``
    vectors; every vector is searched.  A query goes only to the cells that its
    bound reaches.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id_col, vector_col, asking.alias("asks")).filter(F.exists("v", lambda c: c != 0))
    rows = stored(rows, "vectors")
    index = stored(smallest_of_equal(rows.select("vec_id", "v"), ["v"], k + 1), "distinct-vectors")
    sampled = index.orderBy(F.xxhash64("vec_id", "v")).limit(SAMPLE).toArrow()
    if not len(sampled):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ids, sample = sampled["vec_id"].to_numpy(), matrix(sampled["v"])
    directions = np.random.default_rng(SEED).standard_normal((sample.shape[1], DIRECTIONS))
    reach = chi_square_quantile(confidence, DIRECTIONS)
    total = index.count()
    cells = KdTree(sample @ directions, min(math.ceil(math.log2(max(total / BLOCK, 1))), int(math.log2(CELLS))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cell = cells.leaves(matrix(pa.chunked_array([batch.column("v")])) @ directions)
                yield pa.record_batch([*batch.columns, pa.array(cell)], names=["vec_id", "v", "cell"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(pa.chunked_array([batch.column("v")]))
                bounds = [_first_bound(q, i, ids, sample, k) for q, i in zip(x, batch.column("vec_id").to_pylist())]
                visits = [np.flatnonzero(cells.gaps(p) <= reach * b) for p, b in zip(x @ directions, bounds)]
                yield pa.record_batch([*batch.columns, pa.array(bounds), pa.array(visits, pa.list_(pa.int64()))],
                                      names=["vec_id", "v", "bound", "visits"])

    placed = index.mapInArrow(place, "vec_id long, v array<double>, cell long")
    queries = rows.filter("asks").select("vec_id", "v").dropDuplicates(["vec_id"])
    queries = stored(queries.mapInArrow(visit, "vec_id long, v array<double>, bound double, visits array<long>"), "queries")
    # At most CELLS rows: into how many parts the vectors and the queries of each cell are cut.
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    asks = queries.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("rounds"))
    cuts = F.broadcast(parts.join(asks, "cell"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    spread = F.xxhash64("vec_id")
    held = placed.join(cuts, "cell").select("cell", F.pmod(spread, "parts").alias("part"), every("rounds").alias("round"), "vec_id", "v")
    asked = (queries.withColumn("cell", F.explode("visits")).join(cuts, "cell")
                    .select("cell", every("parts").alias("part"), F.pmod(spread, "rounds").alias("round"), "vec_id", "v", "bound"))

    def search(here: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if len(here) and len(there):
            x, own = matrix(here["v"]), here["vec_id"].to_numpy()
            projected = x @ directions
            tree = KdTree(projected, math.ceil(math.log2(max(len(x) / LEAF, 1))))
            leaf = tree.leaves(projected)
            members = np.split(leaf.argsort(kind="stable"), np.bincount(leaf, minlength=len(tree.low)).cumsum()[:-1])
            q = matrix(there["v"])
            for i, v, p, b in zip(there["vec_id"].to_pylist(), q, q @ directions, there["bound"].to_pylist()):
                found += [(i, n, d) for d, n in _search(tree, members, x, own, projected, v, p, i, b, k, reach)]
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    keys = ["cell", "part", "round"]
    found = (held.groupBy(*keys).cogroup(asked.groupBy(*keys))
                 .applyInArrow(search, "query_id long, vec_id long, score double").distinct())
    return best(found, ["query_id"], [F.col("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
