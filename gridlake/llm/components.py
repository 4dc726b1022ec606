"""Connected components of a link graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the ``(a, b)`` links; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each step
    keeps components connected and pulls them into stars around their smallest
    node, so a chain of n links needs about log n rounds.  Every round is
    written to the shared folder; only a count and a checksum reach the driver.
    """
    def around(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("low"))

    def state(links: DataFrame) -> tuple:
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        return tuple(links.agg(F.count("*"), digest).first())

    # Links point from the larger node to the smaller one.
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    seen = state(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(around(both), "a").filter("b > a")
                     .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lows = around(large)
        small = (large.join(lows, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(lows.select("a", F.col("low").alias("b"))).distinct())
        links = stored(small, "links")
        now = state(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                 .unionByName(roots.withColumn("component", F.col("node"))))
