"""Nearest vectors and hard negatives against a search through all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.llm import neighbours
from gridlake.llm.negatives import hard_negatives
from gridlake.llm.neighbours import chi_square_quantile, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, v int, part string, cell string"
#: Rows that take no part: null, empty, short and non-finite vectors, and one without an id.
ODD = [(10_000, None, 1), (10_010, [], 1), (10_020, [1.0], 1), (10_030, [float("nan")] * 16, 1),
       (10_040, [None] * 16, 1), (10_050, [float("inf")] * 16, 1), (None, [0.5] * 16, 1)]


@pytest.fixture(scope="module")
def vectors():
    """Clusters, and copies of one vector that make up a third."""
    rng = np.random.default_rng(5)
    x = rng.standard_normal((900, 16)) + 2 * rng.standard_normal((9, 16))[rng.integers(0, 9, 900)]
    x[rng.permutation(900)[:300]] = x[0]
    return x


def frame(spark, x, labels):
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(x)] + ODD
    return spark.createDataFrame([(*r, 0, "p", "c") for r in rows], SCHEMA)


def test_nearest_vectors(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)  # several cells, parts and rounds
    df = frame(spark, vectors, [0] * 900).unionByName(
        spark.createDataFrame([(20_000, [0.0] * 16, 1, 0, "p", "c")], SCHEMA))
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"], r["rank"]))
    assert sorted(got) == list(range(0, 900, 10))
    met = 0
    for q, found in got.items():
        d = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        d[q] = np.inf
        want = np.lexsort((np.arange(900), d))[:10]
        met += len(set(want) & {i for _, i, _ in found})
        assert found == sorted(found) and [r for *_, r in found] == list(range(1, 11))
        assert np.allclose([s for s, *_ in found], d[[i for _, i, _ in found]], rtol=1e-12)
    assert met >= 0.95 * 900


def test_few_vectors_give_all_others(spark):
    rows = [(i, [float(i), 1.0]) for i in range(4)]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 1)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 2.0)]


def test_chi_square_quantile():
    assert np.isclose(chi_square_quantile(0.95, 2), 5.991, atol=1e-3)
    assert np.isclose(chi_square_quantile(0.99, 16), 32.000, atol=1e-3)


@pytest.mark.parametrize("stretch", [1, 20_000])
def test_hard_negatives(spark, vectors, stretch):
    """Also with components so large that doubles no longer hold the scores."""
    labels = [None if i % 50 == 7 else int(i * i % 7) for i in range(900)]
    got = hard_negatives(frame(spark, vectors * stretch, labels), F.col("vec_id") % 10 == 0).collect()
    ids = np.array([i for i in range(900) if labels[i] is not None])
    label, z = np.array([labels[i] for i in ids]), np.floor(256 * stretch * vectors[ids]).astype(np.int64)
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = z @ z[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        for p in order[label[order] == label[a]][:5]:
            low, high, s = 50 * score[p], 95 * score[p], 100 * score
            fit = [n for n in order if label[n] != label[a] and low <= s[n] <= high][:3]
            want += [(ids[a], ids[p], r, ids[n], score[p], score[n]) for r, n in enumerate(fit, 1)]
    assert len(want) > 500
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(none, F.col("vec_id") == 0).count() == 0
    assert hard_negatives(none, F.col("vec_id") == 0).count() == 0
