"""Region-by-time panels: densify, merge and upsert.

Panels are small next to the grids they come from (regions x times), so
these operators shuffle freely.  Every region x time row is produced by
exploding the sorted list of times, taken as a scalar subquery, next to each
region: no cartesian join, and the list is bounded by the length of the time axis.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assert_unique(df: DataFrame, keys: list[str], what: str = "panel") -> DataFrame:
    """``df`` unchanged, but the job fails if a key occurs twice.

    The check is folded into the first key column so Catalyst cannot prune it.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    first = keys[0]
    checked = F.when(n > 1, F.raise_error(F.concat(F.lit(f"repeated merge key in {what}: "),
                                                   F.col(first).cast("string")))).otherwise(F.col(first))
    return df.withColumn(first, checked)


def distinct_times(df: DataFrame, time: str = "time") -> DataFrame:
    return df.select(time).distinct()


def dense_keys(ids: DataFrame, times: DataFrame, id_col: str = "region_id", time: str = "time") -> DataFrame:
    """Every id at every time: ``explode`` of the time list next to each id."""
    listed = times.agg(F.array_sort(F.collect_set(time))).scalar()
    return ids.select(id_col).distinct().select(id_col, F.explode(listed).alias(time))


def attach_grid(dense: DataFrame, agg: DataFrame, grid_times: DataFrame, stats: dict[str, str],
                flag: str, id_col: str = "region_id", time: str = "time",
                zero_when: Column | None = None) -> DataFrame:
    """Left-join one grid's zonal result onto the dense keys.

    At times the grid has, a sum or count with no contributing cell is 0 (optionally
    only where ``zero_when`` holds); at times it lacks, every variable is NULL.
    """
    flagged = grid_times.select(time, F.lit(True).alias(flag))
    out = dense.join(F.broadcast(flagged), time, "left").join(agg, [id_col, time], "left")
    has = F.col(flag).isNotNull()
    if zero_when is not None:
        has = has & zero_when
    cols = {}
    for v, how in stats.items():
        if how in ("sum", "count", "variety"):
            cols[v] = F.when(has, F.coalesce(F.col(v), F.lit(0.0)))
        else:
            cols[v] = F.when(F.col(flag).isNotNull(), F.col(v))
    return out.withColumns(cols).drop(flag)


def union_times(*times: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), times).distinct()


def upsert(old: DataFrame, new: DataFrame, keys: list[str], variables: list[str]) -> DataFrame:
    """Full outer merge: the newer value wins unless it is NULL."""
    o = old.select(*keys, *[F.col(v).alias(f"_old_{v}") for v in variables])
    n = new.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in variables])
    j = o.join(n, keys, "full")
    return j.select(*keys, *[F.coalesce(F.col(f"_new_{v}"), F.col(f"_old_{v}")).alias(v) for v in variables])
