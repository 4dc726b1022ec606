"""Exact top-k search by BM25.

Texts are split into words once, and searched in shards.  Each shard indexes
the words that the queries ask for.  For a few words, block maxima rule out
whatever can't reach the k best; the bounds of a whole text's words rule out
next to nothing, so there every document gets its full sum.  With statistics of
the whole collection the scores of all shards compare, and their best merge
into the best of all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.common import stored, table

K1, B = 1.2, 0.75
#: Documents of a shard and of a block, and words of the queries that run together, on average at most.
SHARD, BLOCK, ASKED = 20_000, 64, 3_000_000
#: Shards of a task, and words that are counted at once.
SHARDS, COUNTED = 3, 4_000_000
#: Words up to which a query skips by bounds.
FEW = 8
#: Most frequent words, whose scores a shard keeps for every document, and queries that are summed at once.
TABLE, TOGETHER = 256, 64
#: Scores of single words are multiples of 1 / UNIT, so that sums are exact in any order and equal texts tie.
UNIT = float(1 << 30)
WORD = re.compile(r"\w+")


def _terms(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


def _hash(words) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) >> 1 for w in words), np.int64, len(words))


def document_terms(docs: DataFrame) -> DataFrame:
    """``(doc_id, words, terms, counts)``: length of each text, its distinct words in order of their hashes, and how often each occurs.

    ``terms`` and ``counts`` are packed 64 and 32 bit integers, which cost far less to store than arrays.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, terms, counts = [], [], []
            for text in batch.column("text"):
                t = _terms(text.as_py())
                h = _hash(t)
                order = np.argsort(h)
                words.append(t.total())
                terms.append(h[order].tobytes())
                counts.append(np.fromiter(t.values(), np.int32, len(t))[order].tobytes())
            yield pa.record_batch([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(terms, pa.binary()),
                                   pa.array(counts, pa.binary())], names=["doc_id", "words", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(split, "doc_id long, words long, terms binary, counts binary")


def _unpacked(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def term_statistics(terms: DataFrame) -> DataFrame:
    """``(term, docs, words)``: documents that hold each term; the row without a term counts all documents and words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[np.ndarray], n: int, words: int) -> pa.RecordBatch:
            held, docs = np.unique(np.concatenate([*found, np.empty(0, np.int64)]), return_counts=True)
            return pa.record_batch([pa.array([None, *held.tolist()], pa.int64()), pa.array(np.append(n, docs), pa.int64()),
                                    pa.array(np.append(words, np.zeros(len(held), np.int64)))], names=["term", "docs", "words"])
        found, size, n, words = [], 0, 0, 0
        for batch in batches:
            for length, held in zip(batch.column("words").to_pylist(), _unpacked(batch.column("terms"), np.int64)):
                found.append(held)
                size, n, words = size + len(held), n + 1, words + length
                if size > COUNTED:
                    yield rows(found, n, words)
                    found, size, n, words = [], 0, 0, 0
        yield rows(found, n, words)

    partial = terms.select("words", "terms").mapInArrow(count, "term long, docs long, words long")
    return partial.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))


def query_terms(queries: DataFrame, statistics: DataFrame, total: int) -> DataFrame:
    """Every distinct word of each query text that some document holds, as ``(query_id, term, idf)``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(*batch.columns):
                h = np.unique(_hash(_terms(text.as_py())))
                yield pa.record_batch([pa.array([query.as_py()] * len(h), pa.int64()), pa.array(h, pa.int64())],
                                      names=["query_id", "term"])

    terms = queries.select("query_id", "text").mapInArrow(split, "query_id long, term long")
    idf = F.log(1 + (total - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    return terms.join(statistics, "term").select("query_id", "term", idf.alias("idf"))


def block_max_wand(lists: list[tuple[np.ndarray, np.ndarray]], k: int, least: float = 0.0) -> list[tuple[float, int]]:
    """The ``k`` highest sums over posting lists as ``(score, document)``; equal scores go to the smaller document.

    Each list has ascending documents and their scores.  The blocks with the
    highest bounds, the sums of their lists' highest scores, are scored first;
    then only those whose bound reaches the k-th best.  Sums below ``least``
    may be left out.
    """
    if not lists:
        return []
    size = max(int(d[-1]) for d, _ in lists) // BLOCK + 1
    bound, blocks = np.zeros(size), [d // BLOCK for d, _ in lists]
    for block, (_, scores) in zip(blocks, lists):
        first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        bound[block[first]] += np.maximum.reduceat(scores, first)

    def sums(wanted: np.ndarray) -> np.ndarray:
        held = [wanted[block] for block in blocks]
        return np.bincount(np.concatenate([d[h] for h, (d, _) in zip(held, lists)]),
                           np.concatenate([s[h] for h, (_, s) in zip(held, lists)]), size * BLOCK)

    if size > k:
        top = np.zeros(size, bool)
        top[np.argpartition(-bound, k)[:k]] = True
        best = highest(sums(top), k)
        if len(best) == k:
            least = max(least, best[-1][0])
    return highest(sums(bound >= least), k, least)


def highest(sums: np.ndarray, k: int, least: float = 0.0) -> list[tuple[float, int]]:
    """The ``k`` highest of the sums above 0 and from ``least`` on, with their places; of equal ones the first."""
    if least <= 0 and len(sums) > k:
        least = np.partition(sums, -k)[-k]
    found = np.flatnonzero(sums >= least if least > 0 else sums > 0)
    found = found[np.argsort(-sums[found], kind="stable")][:k]
    return list(zip(sums[found].tolist(), found.tolist()))


class Shard:
    """Posting lists of some documents: those of term ``t`` are ``first[t]`` to ``last[t]``, in order of the documents."""

    def __init__(self, postings: list[tuple[np.ndarray, np.ndarray]], terms: int):
        self.size = len(postings)
        term = np.concatenate([t for t, _ in postings])
        order = np.argsort(term, kind="stable")
        self.doc = np.repeat(np.arange(self.size, dtype=np.int32), [len(t) for t, _ in postings])[order]
        self.score = np.concatenate([s for _, s in postings])[order]
        self.last = np.cumsum(np.bincount(term, minlength=terms))
        self.first = np.append(0, self.last[:-1])
        frequent = np.argsort(self.first - self.last, kind="stable")[:TABLE]
        self.row = np.full(terms, -1)
        self.row[frequent] = np.arange(len(frequent))
        self.table = np.zeros((len(frequent), self.size))
        for row, t in enumerate(frequent.tolist()):
            self.table[row, self.doc[self.first[t]:self.last[t]]] = self.score[self.first[t]:self.last[t]]

    def best(self, queries: list[np.ndarray], k: int, least: list[float]) -> Iterator[list[tuple[float, int]]]:
        """The ``k`` best documents for the terms of each query, as ``block_max_wand`` gives them."""
        for at in range(0, len(queries), TOGETHER):
            some = queries[at:at + TOGETHER]
            asks = np.zeros((len(some), len(self.table)))
            for q, terms in enumerate(some):
                rows = self.row[terms]
                asks[q, rows[rows >= 0]] = 1
            for terms, sums, floor in zip(some, asks @ self.table, least[at:at + TOGETHER]):
                if len(terms) <= FEW:
                    spans = [slice(self.first[t], self.last[t]) for t in terms if self.last[t] > self.first[t]]
                    yield block_max_wand([(self.doc[s], self.score[s]) for s in spans], k, floor)
                else:
                    yield highest(sums + self._rare(terms[self.row[terms] < 0]), k, floor)

    def _rare(self, terms: np.ndarray) -> np.ndarray:
        """Every document's sum over terms that aren't in the table."""
        n = self.last[terms] - self.first[terms]
        at = np.repeat(self.last[terms] - np.cumsum(n), n) + np.arange(n.sum())
        return np.bincount(self.doc[at], self.score[at], self.size)


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` best documents of every query by BM25.

    ``queries`` has ``query_id`` and ``text``.  Every distinct word of a text
    counts once, however frequent it is, and the search is exact.  Returns
    ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Documents
    without any of the words aren't returned; null texts count as empty and
    ids may not be null (such rows are skipped).  Equal scores are ranked by
    doc_id.

    Queries run in blocks of bounded size, each of them against all documents.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    terms = stored(document_terms(docs), "document-terms")
    statistics = stored(term_statistics(terms), "term-statistics")
    total = statistics.filter("term is null").first()
    if not total or not total["words"]:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    mean = total["words"] / total["docs"]
    asked = stored(query_terms(queries.filter("query_id is not null").dropDuplicates(["query_id"]), statistics,
                               total["docs"]), "query-terms")
    blocks = -(-asked.count() // ASKED)
    # Each task hands on its best only, so tasks of several shards leave less to merge than many small ones.
    terms = terms.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, -(-total["docs"] // (SHARDS * SHARD))))
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        if not len(rows):
            continue
        part = stored(terms.mapInArrow(_shard_searcher(docs.sparkSession, rows, mean, k),
                                      "query_id long, doc_id long, score double"), "shard-hits")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _shard_searcher(spark: SparkSession, queries: pa.Table, mean: float, k: int):
    """A function that runs a block of queries against the documents of each partition."""
    terms, one, which = np.unique(queries.column("term").to_numpy(), return_index=True, return_inverse=True)
    order = np.argsort(queries.column("query_id").to_numpy(), kind="stable")
    ids, starts = np.unique(queries.column("query_id").to_numpy()[order], return_index=True)
    asked = spark.sparkContext.broadcast((terms, queries.column("idf").to_numpy()[one], which[order].astype(np.int32), ids, starts))

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, idf, which, ids, starts = asked.value
        queries = np.split(which, starts[1:])
        best: list[list[tuple[float, int]]] = [[] for _ in queries]
        doc_ids, postings = [], []

        def run() -> None:
            # Documents in order of their ids, so that equal scores are ranked by id.
            by_id = np.argsort(doc_ids, kind="stable").tolist()
            shard = Shard([postings[i] for i in by_id], len(terms))
            least = [found[-1][0] if len(found) == k else 0.0 for found in best]
            for q, found in enumerate(shard.best(queries, k, least)):
                found = best[q] + [(s, doc_ids[by_id[d]]) for s, d in found]
                best[q] = sorted(found, key=lambda x: (-x[0], x[1]))[:k]

        for batch in batches:
            for doc_id, words, h, tf in zip(batch.column("doc_id").to_pylist(), batch.column("words").to_pylist(),
                                            _unpacked(batch.column("terms"), np.int64), _unpacked(batch.column("counts"), np.int32)):
                i = np.minimum(np.searchsorted(terms, h), len(terms) - 1)
                asked_for = terms[i] == h
                i, tf = i[asked_for], tf[asked_for]
                score = idf[i] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * words / mean))
                doc_ids.append(doc_id)
                postings.append((i.astype(np.int32), np.rint(score * UNIT) / UNIT))
                if len(doc_ids) == SHARD:
                    run()
                    doc_ids, postings = [], []
        if doc_ids:
            run()
        rows = [(q, d, s) for q, found in zip(ids.tolist(), best) for s, d in found]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3,
                                                              (pa.int64(), pa.int64(), pa.float64()))],
                              names=["query_id", "doc_id", "score"])

    return search_shards


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 50, itself among them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return search(docs, docs.filter("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id"))
