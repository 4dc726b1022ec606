"""Hard negatives for contrastive training, found by the threshold algorithm.

A hard negative resembles the anchor almost as much as a positive does, but has
another label.  Vectors are sorted by each dimension.  An anchor reads all these
lists at once, from the end that its own component favours, and scores every
vector that turns up.  No vector further down can score more than the threshold,
the score of the components read last, so the search ends when that falls below
what it already has.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import stored
from gridlake.llm.vectors import best, copied, dealt, matrix, smallest_of_equal, usable_vectors

#: Vectors, and anchors, that meet in one task.
BLOCK = 8_000
#: Components beyond this give scores that a long can't hold for sure.
LARGEST = 1 << 26
#: Entries of each list that the first step reads; each further step reads as many as all before it.
FIRST_STEP = 32


class SortedLists:
    """Integer vectors sorted by each dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.order = np.ascontiguousarray(vectors.T.argsort(1, kind="stable"))
        self.values = np.take_along_axis(vectors.T, self.order, 1)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[np.ndarray]:
        """Per window of scores the ``k`` best of the wanted rows in it, ties to the smaller id."""
        n = len(self.vectors)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores, seen = np.zeros(n, anchor.dtype), np.zeros(n, bool)
        read, left = 0, True
        while left:
            depth = min(max(FIRST_STEP, 2 * read), n)
            met = seen.copy() if depth < n else np.ones(n, bool)
            if depth < n:
                met[self.order[up, n - depth:n - read]] = True
                met[self.order[down, read:depth]] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.vectors[new] @ anchor
            seen, read = met, depth
            threshold = self.values[up, n - depth] @ anchor[up] + self.values[down, depth - 1] @ anchor[down]
            left = not seen.all() and any(threshold >= self._least(scores, seen & wanted, w, k, threshold) for w in windows)
        rows = np.flatnonzero(seen & wanted)
        out = []
        for low, high in windows:
            fit = rows[(scores[rows] >= low) & (scores[rows] <= high)]
            fit = fit[np.lexsort((self.ids[fit], -scores[fit]))[:k]]
            out.append(np.stack([self.ids[fit], scores[fit].astype(np.int64)], 1))
        return out

    @staticmethod
    def _least(scores: np.ndarray, found: np.ndarray, window: tuple[float, float], k: int, threshold: float) -> float:
        """What an unseen row must reach to matter in a window: the kth score there, or the window's lower end."""
        low, high = window
        if low > high:
            return math.inf
        if threshold >= high:
            return -math.inf
        fit = scores[found & (scores >= low) & (scores <= high)]
        return np.partition(fit, len(fit) - k)[len(fit) - k] if len(fit) >= k else low


def _exact(vectors: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as doubles, which multiply fast, if every score is exact in them; else as integers."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * vectors.shape[1]
    return (vectors.astype(float), anchors.astype(float)) if largest < 2 ** 53 else (vectors, anchors)


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows per anchor and window among those of its label, or of all others."""
    def search(here: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if len(here) and len(there):
            x, a = _exact(matrix(here["v"]), matrix(there["v"]))
            labels, lists = here["label"].to_numpy(), SortedLists(x, here["vec_id"].to_numpy())
            for own, label, anchor, windows in zip(there["vec_id"].to_pylist(), there["label"].to_pylist(), a,
                                                   there["windows"].to_pylist()):
                wanted = ((labels == label) == same_label) & (lists.ids != own)
                ends = [(-math.inf if w["low"] is None else w["low"], math.inf if w["high"] is None else w["high"]) for w in windows]
                for w, rows_found in zip(windows, lists.best(anchor, wanted, ends, k)):
                    found += [(own, w["of"], *r) for r in rows_found.tolist()]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((),) * 4)],
                        names=["anchor_id", "of", "vec_id", "score"])

    parts, rounds = (max(1, math.ceil(f.count() / BLOCK)) for f in (rows, anchors))
    held, asked = copied(dealt(rows, "part", parts), "round", rounds), copied(dealt(anchors, "round", rounds), "part", parts)
    found = held.groupBy("part", "round").cogroup(asked.groupBy("part", "round")).applyInArrow(
        search, "anchor_id long, of long, vec_id long, score long").distinct()
    return best(found, ["anchor_id", "of"], [F.desc("score"), F.col("vec_id")], k)


def hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For every anchor and each of its best ``positives`` the best ``negatives`` that score a little less.

    A component ``x`` counts as ``floor(scale * x)`` and a score is the inner
    product with the anchor, so all scores are exact.  Positives are other rows
    of the anchor's label; negatives have another label and ``percent`` of the
    positive's score (both ends included).  Higher scores come first, ties go to
    the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.  Where fewer
    rows qualify, all are returned.

    Rows without an id or label, null and empty vectors, vectors with null or
    non-finite components or of another length than most take no part, nor do
    vectors with components beyond ``LARGEST / scale``.  Of rows with the same
    id, label and vector one counts; other rows that share an id never find each
    other, and one of them is the anchor.
    """
    rows = usable_vectors(vectors, id_col, vector_col, F.col(label_col).cast("long").alias("label"), anchor.alias("asks"))
    rows = rows.filter(F.col("label").isNotNull() & ~F.exists("v", lambda c: F.abs(c) * scale > LARGEST))
    rows = stored(rows.withColumn("v", F.transform("v", lambda c: F.floor(c * scale).cast("long"))), "scaled-vectors")
    index = stored(smallest_of_equal(rows.select("vec_id", "label", "v").distinct(), ["v", "label"],
                                     max(positives + 1, negatives)), "distinct-vectors")
    anchors = stored(rows.filter("asks").select("vec_id", "label", "v").dropDuplicates(["vec_id"]), "anchors")

    nothing = F.lit(None).cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("of"), nothing.alias("low"), nothing.alias("high")))
    found = _search(index, anchors.withColumn("windows", whole), same_label=True, k=positives)
    liked = stored(found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                   "positives")
    # Decimals, since a hundred times a score may not fit into a long.
    low, high = (F.col("positive_score").cast("decimal(20,0)") * p / 100 for p in percent)
    window = F.struct(F.col("positive_score").alias("of"), F.ceil(low).cast("long").alias("low"),
                      F.floor(high).cast("long").alias("high"))
    windows = liked.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(window).alias("windows"))
    close = _search(index, stored(anchors.join(windows, "vec_id"), "anchors-with-positives"), same_label=False, k=negatives)
    return (liked.join(close.withColumnRenamed("of", "positive_score"), ["anchor_id", "positive_score"])
                 .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                         F.col("score").alias("negative_score")))
