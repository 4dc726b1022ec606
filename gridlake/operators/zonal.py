"""Zonal statistics: grid cells rolled up to regions through a weights table.

The weights table (``region_id, iy, ix, weight``) is time-independent and is
computed once per grid.  It is joined to the cells on the integer cell index
and followed by one ``groupBy(region, time)`` for all variables; Spark's
partial aggregation collapses each input partition to one row per region and
time before the shuffle, so a hot region never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights tables up to this many rows are broadcast to the cell scan; above it
# the join is left to the planner (sort-merge or shuffled hash, re-planned by AQE).
BROADCAST_MAX_ROWS = 8_000_000


def sized_broadcast(small: DataFrame, n_rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``small`` only when its row count is known and under the bound."""
    if n_rows is not None and n_rows <= max_rows:
        return F.broadcast(small)
    return small


def _valid(v: str) -> Column:
    return F.col(v).isNotNull() & ~F.isnan(F.col(v))


def weighted_reducers(var: str, how: str, w: str = "weight") -> Column:
    """Coverage-weighted ``mean`` (Σwv / Σw, NULL if empty) or ``sum`` (Σwv, 0 if empty), or plain ``min`` or ``max``."""
    wv = F.sum(F.when(_valid(var), F.col(w) * F.col(var)))
    if how == "mean":
        return F.try_divide(wv, F.sum(F.when(_valid(var), F.col(w)))).alias(var)
    if how == "sum":
        return F.coalesce(wv, F.lit(0.0)).alias(var)
    return _extreme(var, how)


def _extreme(var: str, how: str) -> Column:
    if how not in ("min", "max"):
        raise ValueError(f"unknown zonal statistic {how!r}; use 'mean', 'sum', 'min' or 'max'")
    return (F.min if how == "min" else F.max)(F.when(_valid(var), F.col(var))).alias(var)


def point_reducers(var: str, how: str) -> Column:
    """Plain ``mean``, ``min`` or ``max`` (NULL if empty) or ``sum`` (0 if empty) of member cells."""
    if how == "mean":
        return F.avg(F.col(var)).alias(var)
    if how == "sum":
        return F.coalesce(F.sum(F.col(var)), F.lit(0.0)).alias(var)
    return _extreme(var, how)


def weighted_join(cells: DataFrame, weights: DataFrame, n_weights: int | None = None) -> DataFrame:
    """Cells (with ``iy, ix``) joined to their region weights."""
    return cells.join(sized_broadcast(weights, n_weights), ["iy", "ix"])


def zonal_weighted(cells: DataFrame, weights: DataFrame, stats: dict[str, str], time: str = "time",
                   n_weights: int | None = None) -> DataFrame:
    """Per region and time: statistic of each variable in ``stats``."""
    j = weighted_join(cells, weights, n_weights)
    return j.groupBy("region_id", time).agg(*[weighted_reducers(v, h) for v, h in stats.items()])


def zonal_points(cells: DataFrame, members: DataFrame, stats: dict[str, str], time: str = "time",
                 n_members: int | None = None) -> DataFrame:
    """Per region and time: plain statistic over cells whose centre is in the region."""
    j = cells.join(sized_broadcast(members, n_members), ["iy", "ix"])
    return j.groupBy("region_id", time).agg(*[point_reducers(v, h) for v, h in stats.items()])
