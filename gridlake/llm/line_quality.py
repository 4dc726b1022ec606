"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by its own features and those of the lines
around it; neighbouring lines tend to agree.  The probability that a line is
good, from forward and backward sums, counts by the line's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import held_out, stored, table

#: Labelled documents of each class that the model is fitted on, on average, and lines in a row of each.
SAMPLE, RUN = 2_000, 32
UPPER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
SYMBOLS, MARKS = b"|!#$%&*+/<=>@[\\]^_{}~", b".,;:?"
FEATURES = 10


def line_features(text: str) -> np.ndarray:
    """One row per line: length, kinds of characters, variety and length of words."""
    rows = []
    for line in text.split("\n"):
        b, words = line.encode("utf-8", "replace"), line.split()
        n, w = max(len(b), 1), max(len(words), 1)
        sizes = list(map(len, words))
        share = lambda chars: 1 - len(b.translate(None, chars)) / n if b else 0.0
        rows.append((np.log1p(len(b)) / 8, share(UPPER), share(SYMBOLS), share(DIGITS), share(MARKS),
                     len(set(words)) / w, min(sum(sizes) / w, 20) / 10, sum(x <= 3 for x in sizes) / w,
                     len(set(sizes)) / (min(w, 20)), not words))
    return np.array(rows, np.float32)


def with_neighbours(x: np.ndarray) -> np.ndarray:
    """Features of each line, the one before and the one after, and a constant."""
    none = np.zeros((1, x.shape[1]), x.dtype)
    return np.hstack([x, np.vstack([none, x[:-1]]), np.vstack([x[1:], none]), np.ones((len(x), 1), x.dtype)])


def marginals(emissions: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains side by side.

    ``emissions`` holds the log-odds of good, chains by steps; ``moves`` the
    2 x 2 transition scores.  Returns the probability of good at every step and
    that of each pair of neighbouring states.
    """
    chains, steps = emissions.shape
    inside = np.arange(steps)[None] < lengths[:, None]
    e = np.exp(np.clip(emissions, -30, 30) / 2)
    e = np.stack([1 / e, e], 2)
    t = np.exp(moves)
    forward, backward = np.empty((chains, steps, 2)), np.ones((chains, steps, 2))
    for i in range(steps):
        f = e[:, i] * (forward[:, i - 1] @ t if i else 1)
        forward[:, i] = f / f.sum(1, keepdims=True)
    for i in range(steps - 2, -1, -1):
        b = (e[:, i + 1] * backward[:, i + 1]) @ t.T
        backward[:, i] = np.where(inside[:, i + 1, None], b / b.sum(1, keepdims=True), 1)
    p = forward * backward
    p = p[:, :, 1] / p.sum(2)
    pairs = forward[:, :-1, :, None] * t[None, None] * (e * backward)[:, 1:, None, :]
    return p, pairs / pairs.sum((2, 3), keepdims=True) * inside[:, 1:, None, None]


class LineModel:
    """Weights of the field, fitted by gradient ascent on labelled runs of lines."""

    def __init__(self, runs: list[np.ndarray], labels: list[int], good: float = 0.5, rounds: int = 300, rate: float = 0.05,
                 decay: float = 1e-3):
        lengths = np.array([len(r) for r in runs])
        x = np.zeros((len(runs), lengths.max(), runs[0].shape[1]), np.float32)
        for i, r in enumerate(runs):
            x[i, :len(r)] = r
        y = np.array(labels, np.float32)
        inside = np.arange(x.shape[1])[None] < lengths[:, None]
        # ``good`` is the share of good documents that scores should reflect, whatever it is among the runs.
        weight = np.where(y == 1, good / max(y.mean(), 1e-9), (1 - good) / max(1 - y.mean(), 1e-9))
        # A run's label holds for all its lines, so runs count alike however long they are.
        weight = weight / lengths
        flat, total = x.reshape(-1, x.shape[2]), weight.sum()
        self.w, self.moves = np.zeros(x.shape[2]), np.zeros((2, 2))
        theta, m, v = np.zeros(x.shape[2] + 4), 0.0, 0.0
        for step in range(1, rounds + 1):
            p, pairs = marginals((flat @ self.w).reshape(inside.shape), lengths, self.moves)
            miss = (y[:, None] - p) * inside * weight[:, None]
            want = np.zeros((len(y), 2, 2))
            want[np.arange(len(y)), y.astype(int), y.astype(int)] = np.maximum(lengths - 1, 0)
            turns = ((want - pairs.sum(1)) * weight[:, None, None]).sum(0)
            g = np.concatenate([miss.ravel() @ flat, turns.ravel()]) / total - decay * theta
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            theta = theta + rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
            self.w, self.moves = theta[:-4], theta[-4:].reshape(2, 2)

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        """Share of each text, by length of its lines, that is probably good."""
        out = np.zeros(len(features))
        order = np.argsort([len(f) for f in features], kind="stable")
        start = 0
        while start < len(order):
            # Texts of like numbers of lines side by side.
            end = start + 1
            while end < len(order) and (end - start) * len(features[order[end]]) < 100_000 \
                    and len(features[order[end]]) <= 2 * len(features[order[start]]):
                end += 1
            part = order[start:end]
            lengths = np.array([len(features[i]) for i in part])
            e, size = np.zeros((len(part), lengths.max())), np.zeros((len(part), lengths.max()))
            for row, i in enumerate(part):
                e[row, :lengths[row]] = with_neighbours(features[i]) @ self.w
                size[row, :lengths[row]] = np.expm1(features[i][:, 0] * 8) + 1
            p, _ = marginals(e, lengths, self.moves)
            out[part] = (p * size).sum(1) / size.sum(1)
            start = end
        return out


def fit_line_model(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> LineModel | None:
    """The model of labelled documents outside the held-out quarter; None without both classes.

    About ``SAMPLE`` documents of each class are drawn by a hash of their id,
    and ``RUN`` lines in a row of each, from its middle.
    """
    known = (labels.filter("quality in (0, 1)").groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"))
                   .filter(~held_out(F.col("id"))))
    known = stored(known, "quality-labels")
    counts = dict(known.groupBy("quality").count().collect())
    if len(counts) < 2:
        return None
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    share = F.when(F.col("quality") == 1, SAMPLE / counts[1]).otherwise(SAMPLE / counts[0])
    chosen = known.filter(draw < share)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [line_features(t.as_py() or "") for t in batch.column("text")]
            x = [with_neighbours(f)[max(0, len(f) - RUN) // 2:][:RUN].ravel() for f in x]
            yield pa.record_batch([batch.column("id"), batch.column("quality"), pa.array(x, pa.list_(pa.float32()))],
                                  names=["id", "quality", "x"])

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    # At most a few thousand chosen ids, whatever the size of the tables.
    rows = (texts.join(F.broadcast(chosen), F.col("doc") == F.col("id")).select("id", F.col("quality").cast("int"), "text")
                 .mapInArrow(runs, "id long, quality int, x array<float>").collect())
    rows.sort()
    return LineModel([np.array(r["x"], np.float32).reshape(-1, 3 * FEATURES + 1) for r in rows],
                     [r["quality"] for r in rows], counts[1] / (counts[0] + counts[1])) if len({r["quality"] for r in rows}) == 2 else None


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every whole text as a probability.

    Returns one row per input row: ``doc_id`` and ``score`` (0 to 1, higher for
    texts like those labelled 1).  Null texts count as empty; those are one
    empty line.  Without labels of both classes every score is 0.5.  The
    columns ``doc_id`` and ``quality`` of ``labels`` serve to fit the model only.
    """
    model = fit_line_model(docs, labels, id_col, text_col)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores([line_features(t.as_py() or "") for t in batch.column("text")])
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and the class it falls into."""
    found = score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))
