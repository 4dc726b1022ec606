"""Exact medians and weighted medians per group against a direct sort of each group."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gridlake.operators import quantiles as Q


def _rows():
    """A hot group much larger than a partition, small groups and odd rows (NULL, NaN, ties, zero weights)."""
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 4000)) / 8, float(rnd.randint(1, 5))) for _ in range(30000)]
    rows += [
        ("one", 3.5, 2.0),
        ("even", 1.0, 1.0), ("even", 2.0, 1.0), ("even", 4.0, 1.0), ("even", 10.0, 1.0),
        ("tie", 5.0, 1.0), ("tie", 5.0, 1.0), ("tie", 6.0, 2.0),
        ("half", 1.0, 1.0), ("half", 2.0, 1.0),
        ("dirty", None, 3.0), ("dirty", float("nan"), 1.0), ("dirty", 7.0, 0.0), ("dirty", 8.0, 1.0),
        ("dirty", -2.0, 0.5), ("dirty", 9.0, 1.0),
        ("empty", None, 1.0),
    ]
    rnd.shuffle(rows)
    return rows


def _ok(v):
    return v is not None and not math.isnan(v)


def _brute_median(vals):
    v = sorted(x for x in vals if _ok(x))
    if not v:
        return None
    n = len(v)
    return (v[(n + 1) // 2 - 1] + v[n // 2]) / 2


def _brute_weighted(pairs):
    p = sorted((v, w) for v, w in pairs if _ok(v) and w > 0)
    if not p:
        return None
    total = sum(w for _, w in p)
    cum = 0.0
    for v, w in p:
        cum += w
        if cum >= total / 2 - 1e-12 * total:
            return v


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "g string, v double, w double").repartition(6)


def _by_group():
    groups = {}
    for g, v, w in _rows():
        groups.setdefault(g, []).append((v, w))
    return groups


def test_median_matches_sort(spark, frame):
    got = {r["g"]: r["m"] for r in Q.median(frame, ["g"], "v", "m").collect()}
    want = {g: _brute_median([v for v, _ in p]) for g, p in _by_group().items()}
    assert set(got) == {g for g, m in want.items() if m is not None}
    for g, m in got.items():
        assert m == pytest.approx(want[g], abs=1e-12), g


def test_weighted_median_matches_sort(spark, frame):
    got = {r["g"]: r["m"] for r in Q.weighted_median(frame, ["g"], "v", "w", "m").collect()}
    want = {g: _brute_weighted(p) for g, p in _by_group().items()}
    assert set(got) == {g for g, m in want.items() if m is not None}
    for g, m in got.items():
        assert m == want[g], g
    assert got["half"] == 1.0 and got["tie"] == 5.0


@pytest.fixture()
def small_partitions(spark):
    """Range partitions kept as planned (not merged by adaptive execution), so the hot group is cut into chunks."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, old)


def test_hot_group_spans_several_chunks(spark, frame, small_partitions):
    tagged = Q.pooled_values(frame, ["g"], "v", F.col("w"))
    assert tagged.filter(F.col("g") == "hot").select("_chunk").distinct().count() > 3
    test_median_matches_sort(spark, frame)
    test_weighted_median_matches_sort(spark, frame)
