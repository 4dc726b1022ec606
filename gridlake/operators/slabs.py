"""Dense array slabs of a model grid flattened into cell rows.

A slab holds whole grid rows of one variable and time as a row-major array.
``posexplode`` turns each element into a cell; coordinates come from the
element's position.  Malformed slabs (length not a positive multiple of the
row width) are split off for quarantine.  Exact repeats of a slab need no
shuffle of their own: they give the same value for every cell, and the pivot
keeps one value per cell (failing only on values that differ).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.grid import GridSpec

SLAB_KEY = ["variable", "time", "lat0", "dlat", "lon0", "dlon", "nx"]


def is_well_formed(values: str = "values", nx: str = "nx"):
    n = F.size(values)
    return (F.col(nx) > 0) & (n > 0) & (F.pmod(n, F.col(nx)) == 0)


def split_slabs(slabs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed slabs, malformed slabs)."""
    ok = is_well_formed()
    return slabs.filter(ok), slabs.filter(~ok)


def slab_cells(slabs: DataFrame, decimals: int = 4) -> DataFrame:
    """One row per element: ``variable, time, latitude, longitude, value`` (NaN as NULL)."""
    cells = slabs.select(*SLAB_KEY, F.posexplode("values").alias("i", "value"))
    r = F.floor(F.col("i") / F.col("nx"))
    c = F.pmod(F.col("i"), F.col("nx"))
    return cells.select(
        "variable", "time",
        F.round(F.col("lat0") + r * F.col("dlat"), decimals).alias("latitude"),
        F.round(F.col("lon0") + c * F.col("dlon"), decimals).alias("longitude"),
        F.nanvl(F.col("value"), F.lit(None).cast("double")).alias("value"))


def pivot_variables(cells: DataFrame, variables: list[str]) -> DataFrame:
    """One row per cell and time, one column per variable.

    Conditional aggregation instead of ``pivot``: one hash aggregate, and the
    conflict check (two different values for one variable and cell) is part of
    the value, so it cannot be pruned away.
    """
    aggs = []
    for name in variables:
        v = F.when(F.col("variable") == name, F.col("value"))
        present = F.col("variable") == name
        hi, lo = F.max(v), F.min(v)
        n_rows, n_vals = F.count(F.when(present, F.lit(1))), F.count(v)
        conflict = (hi != lo) | ((n_vals > 0) & (n_rows > n_vals))
        aggs.append(F.when(conflict, F.raise_error(F.lit(f"conflicting values of {name} for one cell")))
                     .otherwise(hi).cast("double").alias(name))
    return cells.groupBy("time", "latitude", "longitude").agg(*aggs)


def cells_to_slabs(cells: DataFrame, grid: GridSpec, first: int, last: int, variables: list[str]) -> DataFrame:
    """One slab per variable, time and latitude, from column ``first`` to ``last`` of the lattice.

    Missing values and absent cells are NaN.  A task gathers no more than the
    cells of one latitude.  Each cell brings the gap before it, so an array is
    built in one walk over the row.
    """
    nan = F.lit(float("nan"))
    cell = F.struct((grid.ix("longitude") - F.lit(first)).alias("i"), *variables)
    rows = (cells.groupBy("time", "latitude").agg(F.array_sort(F.collect_list(cell)).alias("row"))
                 .withColumn("gap", F.lit(last - first) - F.element_at("row", -1)["i"]))

    def values(v: str) -> Column:
        def with_gap(x: Column, k: Column) -> Column:
            before = F.when(k == 0, F.lit(-1)).otherwise(F.col("row")[k - 1]["i"])
            return F.concat(F.array_repeat(nan, x["i"] - before - 1), F.array(F.coalesce(x[v], nan)))
        return F.concat(F.flatten(F.transform("row", with_gap)), F.array_repeat(nan, F.col("gap")))

    slabs = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), values(v).alias("values")) for v in variables]))
    return rows.select("time", "latitude", slabs.alias("slab")).select(
        "slab.variable", "time", F.col("latitude").alias("lat0"), F.lit(-grid.step).alias("dlat"),
        F.round(F.lit(grid.lon_origin + first * grid.step), 4).alias("lon0"), F.lit(grid.step).alias("dlon"),
        F.lit(last - first + 1).alias("nx"), "slab.values")
