"""Regional statistics by name, all from one table of pooled values.

Means, sums and extremes collapse before the shuffle, but medians, quantiles,
majorities and exact deviations need the values themselves.  Equal values of a
region, time and variable are pooled with their summed weight once; every
statistic of every variable is then read off that table, so the grid is
resolved and joined to the regions a single time.  No region is gathered in one
task, however large it is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.operators import quantiles as Q
from gridlake.operators.zonal import sized_broadcast
from gridlake.session import materialise

#: Statistics that need no pooled values.
PLAIN = ("mean", "sum", "min", "max")
#: Statistics that are 0, not missing, where no cell has a value.
ZERO_WITHOUT_CELLS = ("sum", "count", "variety")
#: A quantile counts as reached if its weight falls short by less than this share.
SLACK = 1e-9

#: Over the pooled values of a group, as SQL.
_SIMPLE = {
    "mean": "sum(_w * value) / sum(_w)", "sum": "sum(_w * value)", "min": "min(value)", "max": "max(value)",
    "count": "sum(_w)", "variety": "cast(count(value) as double)",
    "majority": "max_by(value, struct(_w, -value))", "minority": "min_by(value, struct(_w, value))"}
_SPREAD = ("variance", "stdev")


def quantile_share(how: str) -> float | None:
    """The share that ``median`` or ``quantile(q)`` asks for; None for other statistics."""
    if how == "median":
        return 0.5
    found = re.fullmatch(r"quantile\((0(?:\.\d+)?|1(?:\.0+)?)\)", how)
    return float(found[1]) if found else None


def check_statistic(how: str) -> None:
    if how not in _SIMPLE and how not in _SPREAD and how != "upper median" and quantile_share(how) is None:
        raise ValueError(f"unknown zonal statistic {how!r}; use 'median', 'upper median', 'quantile(q)' with q from 0 to 1, "
                         + ", ".join(map(repr, [*_SIMPLE, *_SPREAD])))


def _threshold(variable: str, how: str):
    """The weight at which a quantile is reached, in groups of its variable only."""
    share = quantile_share(how)
    at = (lambda total: total / 2 * (1 + SLACK)) if how == "upper median" else (lambda total: total * (share * (1 - SLACK)))
    return lambda total: F.when(F.col("variable") == variable, at(total))


def statistics_by_name(covered: DataFrame, wanted: dict[str, tuple[str, str]], weight: Column,
                       keys: tuple[str, ...] = ("region_id", "time")) -> DataFrame:
    """Per group one column for each ``name: (variable, statistic)``.

    ``covered`` has a row per group and cell.  Missing values and weights of 0
    don't count.  Quantiles are the least value whose cells, with all smaller
    ones, hold that share of the weight, never a midpoint; ``upper median`` is
    the least beyond half.  ``variance`` and ``stdev`` are those of the whole
    weight, taken about the exact mean; ``count`` is the summed weight.  Ties of
    ``majority`` and ``minority`` go to the smaller value.  A statistic without
    any value is null.
    """
    for _, how in wanted.values():
        check_statistic(how)
    variables = sorted({v for v, _ in wanted.values()})
    long = covered.select(*keys, weight.alias("weight"), F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables])).alias("x"))
    group = [*keys, "variable"]
    values = Q.pooled_values(long.select(*keys, "weight", "x.*"), group, "value", F.col("weight"))
    used = {how for _, how in wanted.values()}
    spread = used & set(_SPREAD)
    simple = {f"_{how}": _SIMPLE[how] for how in _SIMPLE if how in used or (spread and how in ("mean", "min", "max"))}
    found = values.groupBy(*group).agg(*[F.expr(c).alias(n) for n, c in simple.items()], F.lit(True).alias("_any"))
    if spread:
        means, n = materialise(found, "work", "zonal-means")
        about = (values.join(sized_broadcast(means.select(*group, "_mean"), n), group)
                       .groupBy(*group).agg(F.expr("sum(_w * pow(value - _mean, 2)) / sum(_w)").alias("_variance")))
        found = means.join(about, group).withColumn("_variance", F.when(F.col("_min") < F.col("_max"), F.col("_variance")).otherwise(0.0))
        found = found.withColumn("_stdev", F.sqrt("_variance"))
    quantiles = {name: w for name, w in wanted.items() if w[1] == "upper median" or quantile_share(w[1]) is not None}
    out = found.groupBy(*keys).agg(F.lit(True).alias("_any"), *[
        F.max(F.when(F.col("variable") == v, F.col(f"_{how}"))).alias(name)
        for name, (v, how) in wanted.items() if name not in quantiles])
    if quantiles:
        reached = Q.reached(values, group, "value", {name: _threshold(*w) for name, w in quantiles.items()})
        out = out.join(reached.groupBy(*keys).agg(*[F.max(name).alias(name) for name in quantiles]), list(keys), "left")
    return out.select(*keys, *wanted)
