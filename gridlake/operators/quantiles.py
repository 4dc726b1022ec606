"""Exact order statistics per group (medians, weighted medians) without gathering a group in one task.

Spark's ``median`` keeps every value of a group in one aggregation buffer, and a
window ``partitionBy(group).orderBy(value)`` sorts a whole group inside one
task; both break down when one group (a region covering a third of the grid,
say) is huge.  Here a group is cut into value-ordered chunks instead:

1. identical values of a group are pooled with their summed weight (a hash
   aggregate with partial aggregation, so copies collapse before the shuffle);
2. the pooled rows are range-partitioned on ``(group, value)``.  Spark's range
   partitioner samples the keys, so a hot group spans several partitions and
   every partition holds one contiguous run of the global order (adaptive
   execution may merge neighbouring runs, which keeps them contiguous).  The
   partition id becomes the chunk id, and the tagged rows are checkpointed to
   the shared folder so the ids stay fixed when a task is recomputed;
3. the weight of each chunk of a group (at most one row per partition and
   group) gives, through a window over the chunks of that group, the weight
   that lies before each chunk;
4. for every wanted rank only the chunk that reaches it is read again, and a
   running sum inside that chunk (never more than one partition) finds the value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.zonal import sized_broadcast
from gridlake.session import cut_lineage, materialise

# Relative slack when a running weight is compared with a fraction of the total:
# sums taken chunk by chunk may differ from one running sum in the last bits.
WEIGHT_SLACK = 1e-12


def pooled_values(df: DataFrame, keys: list[str], value: str, weight: Column) -> DataFrame:
    """Distinct values of each group with their summed weight ``_w``, in value-ordered chunks, stored.

    Values that are NULL or NaN and non-positive weights are left out.
    """
    pooled = (df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
                .groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
                .filter(F.col("_w") > 0))
    ranged = pooled.repartitionByRange(*keys, value).withColumn("_chunk", F.spark_partition_id())
    return cut_lineage(ranged)


def values_at(df: DataFrame, keys: list[str], value: str, weight: Column,
              thresholds: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per group: for each ``name -> f``, the least value whose cumulative weight reaches ``f(total weight)``.

    Groups with no value left produce no row.  Returns ``keys + list(thresholds)``.
    """
    return reached(pooled_values(df, keys, value, weight), keys, value, thresholds)


def reached(tagged: DataFrame, keys: list[str], value: str, thresholds: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """``values_at`` for values that are pooled already; a threshold may be null where a group has no use for it."""
    group = Window.partitionBy(*keys)
    chunks = (tagged.groupBy(*keys, "_chunk").agg(F.sum("_w").alias("_cw"))
                    .withColumns({
                        "_before": F.coalesce(F.sum("_cw").over(
                            group.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
                        "_total": F.sum("_cw").over(group)}))
    wanted = None
    for name, at in thresholds.items():
        w = (chunks.withColumns({"_name": F.lit(name), "_thr": at(F.col("_total"))})
                   .filter(F.col("_before") + F.col("_cw") >= F.col("_thr")))
        wanted = w if wanted is None else wanted.unionByName(w)
    first = (wanted.groupBy(*keys, "_name")
                   .agg(F.min_by(F.struct("_chunk", "_before", "_thr"), F.col("_chunk")).alias("_t"))
                   .select(*keys, "_name", "_t._chunk", "_t._before", "_t._thr"))
    targets, n = materialise(first, "work", "order-stat-targets")
    rows = tagged.join(sized_broadcast(targets, n), [*keys, "_chunk"])
    run = Window.partitionBy(*keys, "_name", "_chunk").orderBy(value) \
                .rowsBetween(Window.unboundedPreceding, 0)
    hit = (rows.withColumn("_cum", F.col("_before") + F.sum("_w").over(run))
               .filter(F.col("_cum") >= F.col("_thr"))
               .groupBy(*keys, "_name").agg(F.min(value).alias("_v")))
    return hit.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_name") == F.lit(name), F.col("_v"))).alias(name) for name in thresholds])


def weighted_median(df: DataFrame, keys: list[str], value: str, weight: str, out: str) -> DataFrame:
    """Least value whose share of the summed weight (values ``<=`` it) reaches half of the group's weight."""
    half = {out: lambda total: total / 2 - WEIGHT_SLACK * total}
    return values_at(df, keys, value, F.col(weight).cast("double"), half)


def median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Median of the non-null values: the middle one, or the mean of the two middle ones for an even count."""
    ranks = {"_lo": lambda n: F.floor((n + 1) / 2), "_hi": lambda n: F.floor(n / 2) + 1}
    mid = values_at(df, keys, value, F.lit(1).cast("long"), ranks)
    return mid.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias(out))
