"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has a codebook of its own; a pair of codewords names
a cell of their product grid.  A vector lies in its nearest cell and looks for
partners in the cells nearest to it, as many as the target recall takes.  It
visits them as a code of one byte per component, whose error is bounded; only
where a code may have a partner does the vector follow.  Cosines in double
precision verify every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import stored, table
from gridlake.llm.components import connected_components

#: Vectors that a cell holds on average, and codewords per half at most.
CELL, MAX_CODEWORDS = 64, 1024
#: Vectors that the codebooks are fitted on at most.
SAMPLE = 20_000
#: Members and visitors of a cell that meet in one task at most.
BLOCK = 2_000


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ words.T + (words * words).sum(1)[None]


def fit_codebook(x: np.ndarray, size: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """k-means centres of ``x``."""
    rng = np.random.default_rng(seed)
    words = x[rng.permutation(len(x))[:size]].copy()
    for _ in range(rounds):
        own = _distances(x, words).argmin(1)
        counts = np.bincount(own, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, own, x)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


def nearest_cells(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], visits: int) -> np.ndarray:
    """The ``visits`` nearest cells of every row in order of distance: the multi-sequence traversal.

    With the codewords of each half sorted by distance, the pair of ranks
    (i, j) has at least (i + 1)(j + 1) - 1 pairs before it, so only pairs with
    (i + 1)(j + 1) <= visits can be among the nearest.
    """
    half = x.shape[1] // 2
    d = [_distances(part, book) for part, book in zip((x[:, :half], x[:, half:]), books)]
    order = [a.argsort(1, kind="stable") for a in d]
    d = [np.take_along_axis(a, o, 1) for a, o in zip(d, order)]
    k = len(books[0]), len(books[1])
    i, j = np.array([(i, j) for i in range(min(k[0], visits)) for j in range(min(k[1], visits // (i + 1)))]).T
    best = (d[0][:, i] + d[1][:, j]).argsort(1, kind="stable")[:, :visits]
    return np.take_along_axis(order[0], i[best], 1) * k[1] + np.take_along_axis(order[1], j[best], 1)


def codes(x: np.ndarray) -> np.ndarray:
    """Unit vectors with every component rounded to a 127th, as bytes."""
    return np.rint(_unit(x) * 127).astype(np.int8)


def least_code_cosine(min_cosine: float, dimensions: int) -> float:
    """What two codes' product is at least, if their vectors' cosine is ``min_cosine`` or more.

    Rounding moves a vector by at most ``error``, so a product of two changes
    by at most ``error * (2 + error)``.
    """
    error = dimensions ** 0.5 / 254
    return min_cosine - error * (2 + error) - 1e-6


def visits_for_recall(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float,
                      seed: int = 2) -> int:
    """Cells to visit so that partners at exactly ``cosine`` are met with probability ``recall``.

    Every sample vector gets a partner in a random direction.  A pair meets if
    either side visits the other's cell.  Closer partners are met more often.
    """
    rng = np.random.default_rng(seed)
    noise = rng.standard_normal(x.shape)
    noise = _unit(noise - (noise * x).sum(1, keepdims=True) * x)
    partner = cosine * x + np.sqrt(1 - cosine * cosine) * noise
    most = len(books[0]) * len(books[1])
    visits = min(most, 256)
    ranks = []
    for q, p in ((x, partner), (partner, x)):
        hit = nearest_cells(q, books, visits) == nearest_cells(p, books, 1)
        ranks.append(np.where(hit.any(1), hit.argmax(1) + 1, visits))
    return int(np.quantile(np.minimum(*ranks), recall, method="higher"))


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = 0.9, recall: float = 0.98) -> DataFrame:
    """Vectors linked by a cosine of at least ``min_cosine``, and their groups.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest vec_id reachable by links) and
    ``kept`` (true for that vector).  Null, empty and zero vectors, vectors with
    null or non-finite components and vectors of another length than most link
    with nothing.  A null id stays null and is kept only if its group has no
    other id.

    Equal vectors count once with their number.  The codebooks come from at
    most ``SAMPLE`` vectors; every vector is indexed.  ``recall`` is the share
    of pairs at exactly ``min_cosine`` that the visited cells contain; closer
    pairs are found more often.  Crowded cells are cut into blocks that meet
    pairwise, and only link counts and spanning links leave a task.  Equal
    vectors are told by 128 bits of hashes when results return to their rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    bad = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    fine = F.when(~bad & F.exists("v", lambda c: c != 0), F.col("v"))
    rows = rows.withColumn("v", F.transform(fine, lambda c: c + F.lit(0.0)))
    usual = rows.filter("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if usual is None or usual["n"] < 2:
        return alone
    rows = rows.withColumn("v", F.when(F.size("v") == usual["n"], F.col("v")))
    distinct = stored(rows.filter("v is not null").groupBy("v").agg(F.min("vec_id").alias("vec_id"),
                                                                  F.count("*").alias("copies"))
                          .withColumn("node", F.monotonically_increasing_id()), "vectors")
    total = distinct.count()
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64("v"), "node").limit(SAMPLE).select("v").collect()])
    sample = _unit(sample)
    half = sample.shape[1] // 2
    size = max(1, min(MAX_CODEWORDS, len(sample), round((total / CELL) ** 0.5)))
    books = fit_codebook(sample[:, :half], size), fit_codebook(sample[:, half:], size)
    visits = visits_for_recall(sample[:4000], books, min_cosine, recall)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                cells = nearest_cells(_unit(np.stack(f["v"])), books, visits)
                yield pd.DataFrame({"node": f["node"], "code": [c.tobytes() for c in codes(np.stack(f["v"]))],
                                    "cell": cells[:, 0], "visits": list(cells)})

    placed = stored(distinct.select("node", "v").mapInPandas(
        place, "node long, code binary, cell int, visits array<int>"), "cells")
    # Dealt by all three keys, else a crowded cell would go to one task.
    blocks = ["visit", "members", "visitors"]
    least = least_code_cosine(min_cosine, sample.shape[1])
    possible = stored(_meetings(placed).groupBy(*blocks).applyInPandas(
        lambda f: _possible_links(f, least), "visit int, members long, visitors long, node long, member boolean"), "possible-links")
    # Only members need the list of their visits.
    close = (possible.join(placed.select("node", "cell", "visits"), "node").join(distinct.select("node", "copies", "v"), "node")
                     .withColumn("visits", F.when(F.col("member"), F.col("visits"))))
    met = close.groupBy(*blocks).applyInPandas(lambda f: _links_in_cell(f, min_cosine), "node long, links long, low long")
    met = stored(met, "cell-links")
    totals = met.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(met.select(F.col("node").alias("a"), F.col("low").alias("b")))
    nodes = (distinct.join(totals, "node", "left").join(groups, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")))
    smallest = nodes.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    same = {"h1": F.xxhash64("v"), "h2": F.xxhash64(F.lit(1), "v")}
    found = nodes.join(smallest, "component").withColumns(same).select(
        "h1", "h2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    hashed = rows.select("vec_id", *[F.when(F.col("v").isNotNull(), h).alias(name) for name, h in same.items()])
    return (hashed.join(found, ["h1", "h2"], "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.when(F.col("h1").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
                .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _meetings(placed: DataFrame) -> DataFrame:
    """Codes of the members and visitors of every cell, cut into blocks that all meet each other once."""
    visitors = placed.select("node", "code", "cell", F.explode("visits").alias("visit"))
    blocks = (visitors.groupBy("visit").agg(F.count("*").alias("there"), F.sum((F.col("cell") == F.col("visit")).cast("long")).alias("own"))
                      .select("visit", F.ceil(F.col("own") / BLOCK).alias("m"), F.ceil(F.col("there") / BLOCK).alias("w"))
                      .filter("m > 0"))
    # One row per cell, MAX_CODEWORDS squared at most: 1 million rows of 20 bytes.
    dealt = visitors.join(F.broadcast(blocks), "visit")
    spread = F.xxhash64("node")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    look = dealt.withColumn("visitors", F.pmod(spread, F.col("w"))).withColumn("members", every("m"))
    held = (dealt.filter("cell = visit").withColumn("members", F.pmod(spread, F.col("m")))
                 .withColumn("visitors", every("w")))
    columns = ["visit", "members", "visitors", "node", "code"]
    return (look.select(*columns, F.lit(False).alias("member"))
                .unionByName(held.select(*columns, F.lit(True).alias("member"))))


def _possible_links(f: pd.DataFrame, least: float) -> pd.DataFrame:
    """The members and visitors of a block whose codes have a partner with a product of at least ``least``."""
    member = f["member"].to_numpy()
    code = np.frombuffer(b"".join(f["code"]), np.int8).reshape(len(f), -1).astype(np.float32)
    node = f["node"].to_numpy()
    near = (code[~member] @ code[member].T >= least * 127 * 127) & (node[~member][:, None] != node[member][None])
    keep = np.zeros(len(f), bool)
    keep[~member], keep[member] = near.any(1), near.any(0)
    return f.loc[keep, ["visit", "members", "visitors", "node", "member"]]


def _links_in_cell(f: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between a block of a cell's members and a block of its visitors.

    A visitor counts each member it links with.  The member counts the visitor
    too, unless it meets it again by visiting the visitor's cell itself.
    ``low`` joins each linked vector to the smallest one of its local group.
    """
    here, there = f[f["member"]], f[~f["member"]]
    if here.empty or there.empty:
        return pd.DataFrame({"node": [], "links": [], "low": []}, dtype="int64")
    a, b = _unit(np.stack(there["v"])), _unit(np.stack(here["v"]))
    an, bn = there["node"].to_numpy(), here["node"].to_numpy()
    linked = (a @ b.T >= min_cosine) & (an[:, None] != bn[None])
    rows, columns = linked.any(1), linked.any(0)
    linked, an, bn, there, here = linked[rows][:, columns], an[rows], bn[columns], there[rows], here[columns]
    if not len(an):
        return pd.DataFrame({"node": [], "links": [], "low": []}, dtype="int64")
    cells, which = np.unique(there["cell"].to_numpy(), return_inverse=True)
    visits = np.stack(here["visits"])
    again = np.stack([(visits == c).any(1) for c in cells])[which]
    of_visitor = linked @ here["copies"].to_numpy()
    of_member = there["copies"].to_numpy() @ (linked & ~again)
    low_a, low_b = an.copy(), bn.copy()
    most = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(low_a, np.where(linked, low_b[None], most).min(1))
        new_b = np.minimum(low_b, np.where(linked, new_a[:, None], most).min(0))
        if (new_a == low_a).all() and (new_b == low_b).all():
            break
        low_a, low_b = new_a, new_b
    return pd.DataFrame({"node": np.concatenate([an, bn]), "links": np.concatenate([of_visitor, of_member]),
                         "low": np.concatenate([low_a, low_b])})


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(table(spark, data_dir, "embeddings"))
