"""Region jobs: weights, memberships, zonal statistics and the regional panel.

Each grid gets one time-independent weights table (coverage of its cells by
every region) and one membership table (cells whose centre lies in a region).
Both are derived from the region edges, written once to the shared folder and
then broadcast to the cell scan when their row count is under the bound; the
cells are never shuffled for the join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import units as U
from gridlake.functions.grid import HALF_DEGREE_GRID, LAND_GRID, GridSpec
from gridlake.operators import harmonise as H
from gridlake.operators import panel as P
from gridlake.operators import regions as R
from gridlake.operators import statistics as S
from gridlake.operators import zonal as Z
from gridlake.plans.climate import clean_climate_grid, clean_population_grid, manifest_path
from gridlake.plans.model import model_grid
from gridlake.plans.regrid import BLOCK_GRID, climate_cells, climate_times, coarse_climate_grid, \
    coarsen_to_population_grid
from gridlake.session import fingerprint, job_path, materialise, new_version, reusable
from gridlake.sources import sinks
from gridlake.sources.tables import read_table, table_path

CLIMATE_STATS = {"t2m": "mean", "tp": "sum"}
POPULATION_STATS = {"total_population": "sum"}
MODEL_STATS = {"R0": "mean"}
PANEL_VARIABLES = ["t2m", "tp", "total_population", "R0"]


class RegionJob:
    """Regions of one run and their per-grid weights and memberships.

    Edges, weights and memberships depend only on the region table and the
    grid, so they are stored once per fingerprint of the region files (and
    grid) in the shared folder and re-read by every later job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.key = fingerprint(spark, table_path(data_dir, "nuts_regions"))
        self._edges = None
        self._weights: dict[GridSpec, tuple[DataFrame, int]] = {}
        self._members: dict[GridSpec, tuple[DataFrame, int]] = {}

    def raw(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "nuts_regions")

    def regions(self) -> DataFrame:
        return R.load_regions(self.raw())

    def ids(self) -> DataFrame:
        return self.raw().select(F.col("NUTS_ID").alias("region_id"))

    def edges(self) -> DataFrame:
        if self._edges is None:
            self._edges, _ = reusable(self.spark, "edges", self.key, lambda: R.region_edges(self.regions()))
        return self._edges

    def spread_edges(self) -> DataFrame:
        """The edges dealt round-robin over every core of the cluster.

        The edge table is small in bytes, so a scan yields one or two
        partitions, yet each edge expands into one row per grid cell it
        crosses; spreading the edges first lets every core share that work.
        """
        return self.edges().repartition(self.spark.sparkContext.defaultParallelism)

    def _grid_key(self, grid: GridSpec, extent) -> str:
        box = "all" if extent is None else "_".join(str(v) for v in extent)
        return f"{self.key}-{grid.step}-{grid.lat_origin}-{grid.lon_origin}-{box}"

    def weights(self, grid: GridSpec, extent: R.Extent | None = None) -> tuple[DataFrame, int]:
        """``region_id, iy, ix, weight`` (coverage fraction) within ``extent``, and its row count."""
        k = (grid, extent)
        if k not in self._weights:
            self._weights[k] = reusable(
                self.spark, "weights", self._grid_key(grid, extent),
                lambda: R.coverage_weights(self.spread_edges(), grid, extent).withColumnRenamed("coverage", "weight"))
        return self._weights[k]

    def used_cells(self, kind: str, grid: GridSpec, extent: R.Extent) -> tuple[DataFrame, int] | None:
        """Distinct ``iy, ix`` named by the ``weights`` or ``members`` table, stored once, with its row count.

        None when those cells fill most of the grid's index box ``extent``, where
        dropping the other cells at the scan would not pay for itself.
        """
        table, _ = self.weights(grid, extent) if kind == "weights" else self.members(grid, extent)
        cells, n = reusable(self.spark, f"{kind}-cells", self._grid_key(grid, extent),
                            lambda: table.select("iy", "ix").distinct())
        y0, y1, x0, x1 = extent
        box = max(0, y1 - y0 + 1) * max(0, x1 - x0 + 1)
        return (cells, n) if n < KEEP_FILTER_SHARE * box else None

    def members(self, grid: GridSpec, extent: R.Extent | None = None) -> tuple[DataFrame, int]:
        """``region_id, iy, ix`` of cell centres inside or on the border of each region, within ``extent``."""
        k = (grid, extent)
        if k not in self._members:
            self._members[k] = reusable(self.spark, "members", self._grid_key(grid, extent),
                                        lambda: R.centre_membership(self.spread_edges(), grid, extent))
        return self._members[k]


# Cells outside every region are dropped at the scan only when the regions touch
# less than this share of the grid's index box; otherwise the filter costs more
# than the rows it saves.
KEEP_FILTER_SHARE = 0.5


def index_extent(cells: DataFrame, grid: GridSpec, lat: str = "latitude", lon: str = "longitude") -> R.Extent:
    """Index box ``(iy_min, iy_max, ix_min, ix_max)`` of a grid's cells: one small aggregate."""
    r = cells.select(grid.iy(lat).alias("iy"), grid.ix(lon).alias("ix")).agg(
        F.min("iy"), F.max("iy"), F.min("ix"), F.max("ix")).first()
    if r[0] is None:
        return (0, -1, 0, -1)
    return tuple(int(v) for v in r)


def climate_extent(spark: SparkSession, data_dir: str) -> R.Extent:
    """Index box of the climate grid, from the raw coordinates (no distinct needed for extremes).

    The box depends only on the raw files, so it is stored once per
    fingerprint of the table and re-read by later jobs instead of scanning the
    coordinate columns again.
    """
    def build() -> DataFrame:
        raw = read_table(spark, data_dir, "land_monthly")
        return raw.select(LAND_GRID.iy("latitude").alias("iy"),
                          LAND_GRID.ix(U.wrap_longitude("longitude")).alias("ix")).agg(
            F.min("iy").alias("iy_min"), F.max("iy").alias("iy_max"),
            F.min("ix").alias("ix_min"), F.max("ix").alias("ix_max"))

    key = fingerprint(spark, table_path(data_dir, "land_monthly"))
    stored, _ = reusable(spark, "climate-extent", key, build)
    r = stored.first()
    if r is None or r["iy_min"] is None:
        return (0, -1, 0, -1)
    return (int(r["iy_min"]), int(r["iy_max"]), int(r["ix_min"]), int(r["ix_max"]))


def _indexed(df: DataFrame, grid: GridSpec) -> DataFrame:
    return grid.with_index(df)


def _to_nuts(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("region_id", "NUTS_ID")


# ---------------------------------------------------------------------------
# Weights and memberships as outputs


def cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reusable zonal weights of the climate grid: ``NUTS_ID, latitude, longitude, coverage``."""
    job = RegionJob(spark, data_dir)
    w, n = job.weights(LAND_GRID, climate_extent(spark, data_dir))
    cells = climate_cells(spark, data_dir)
    out = (w.join(Z.sized_broadcast(cells, None), ["iy", "ix"])
            .select(F.col("region_id").alias("NUTS_ID"), "latitude", "longitude",
                    F.col("weight").alias("coverage")))
    path = new_version(job_path(spark, data_dir, "lake", "gold", "cell_coverage"))
    sinks.write_parquet(out, path)
    return spark.read.parquet(path)


def _members_in_grid(job: RegionJob, spark: SparkSession, data_dir: str) -> DataFrame:
    m, n = job.members(LAND_GRID, climate_extent(spark, data_dir))
    return m.join(climate_cells(spark, data_dir), ["iy", "ix"])


def cells_in_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    job = RegionJob(spark, data_dir)
    return _members_in_grid(job, spark, data_dir).select(
        F.col("region_id").alias("NUTS_ID"), "latitude", "longitude")


def regions_without_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    job = RegionJob(spark, data_dir)
    hit = _members_in_grid(job, spark, data_dir).select(F.col("region_id").alias("NUTS_ID"))
    return job.raw().select("NUTS_ID", "LEVL_CODE").join(hit, "NUTS_ID", "left_anti")


def cells_without_region(spark: SparkSession, data_dir: str) -> DataFrame:
    job = RegionJob(spark, data_dir)
    m, _ = job.members(LAND_GRID, climate_extent(spark, data_dir))
    cells = climate_cells(spark, data_dir)
    return cells.join(m.select("iy", "ix"), ["iy", "ix"], "left_anti").select("latitude", "longitude")


def contested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    job = RegionJob(spark, data_dir)
    countries = job.raw().select(F.col("NUTS_ID").alias("region_id"), "CNTR_CODE")
    m = _members_in_grid(job, spark, data_dir).join(countries, "region_id")
    return (m.groupBy("latitude", "longitude")
             .agg(F.array_sort(F.collect_set("CNTR_CODE")).alias("countries"),
                  F.count(F.lit(1)).alias("n_regions"))
             .filter(F.size("countries") >= 2))


# ---------------------------------------------------------------------------
# The regional panel


def _climate_idx(spark, data_dir, keep: tuple[DataFrame, int] | None = None):
    """Clean climate cells with their land-grid index; with ``keep`` = (cells, n), only those cells pass the scan."""
    return _indexed(clean_climate_grid(spark, data_dir, keep_cells=keep)
                    .select("time", "latitude", "longitude", "t2m", "tp"),
                    LAND_GRID)


@dataclass(frozen=True)
class PanelGrid:
    """One grid of a panel: its cells, their lattice and a statistic per variable.

    ``cells`` holds ``time, latitude, longitude`` and the variables.  Without
    ``statistics`` every variable takes the mean; with them, unlisted variables
    are left out.  Unless both ``times`` and ``extent`` are given, the cells are
    stored first, so that working them out doesn't compute the grid again.
    """

    cells: DataFrame
    grid: GridSpec
    statistics: dict[str, str] | None = None
    times: DataFrame | None = None
    extent: R.Extent | None = None


def merged_panel(job: RegionJob, grids: list[PanelGrid], method: str = "coverage",
                 floor_times: bool = False) -> DataFrame:
    """Every region at every time of any grid, with one column per variable.

    ``coverage`` weighs cells by the share of them that a region covers;
    ``points`` takes the cells whose centre lies in the region.  Where grids
    share a variable, the later one's value wins unless it is null.  Statistics
    are those of ``statistics_by_name``; unknown ones fail before any data is read.
    ``floor_times`` moves times to midnight first, pooling a day's values.
    """
    if not grids:
        raise ValueError("a panel needs at least one grid")
    if method not in ("coverage", "points"):
        raise ValueError(f"unknown zonal method {method!r}; use 'coverage' or 'points'")
    for how in (how for g in grids for how in (g.statistics or {}).values()):
        S.check_statistic(how)
    parts = []
    for g in grids:
        stats = g.statistics or {v: "mean" for v in g.cells.columns if v not in ("time", "latitude", "longitude")}
        cells = g.cells.select("time", "latitude", "longitude", *stats)
        if g.times is None or g.extent is None:
            cells, _ = materialise(cells, "work", "panel-grid")
        times = P.distinct_times(cells) if g.times is None else g.times
        if floor_times:
            cells, times = H.normalize_time(cells), H.normalize_time(times).distinct()
        parts.append((_indexed(cells, g.grid), g.grid, stats, times, g.extent or index_extent(cells, g.grid)))
    panel = P.dense_keys(job.ids(), P.union_times(*[times for *_, times, _ in parts]))
    variables: list[str] = []
    for i, (cells, grid, stats, times, extent) in enumerate(parts):
        zero_when = None
        table, n = job.weights(grid, extent) if method == "coverage" else job.members(grid, extent)
        if not set(stats.values()) <= set(S.PLAIN):
            weight = F.col("weight") if method == "coverage" else F.lit(1.0)
            found = S.statistics_by_name(Z.weighted_join(cells, table, n), {v: (v, how) for v, how in stats.items()}, weight)
        elif method == "coverage":
            found = Z.zonal_weighted(cells, table, stats, n_weights=n)
        else:
            found = Z.zonal_points(cells, table, stats, n_members=n)
        if method == "points":
            m = table
            if set(stats.values()) & set(S.ZERO_WITHOUT_CELLS):
                has_member = (m.join(R.grid_cells(cells, grid).select("iy", "ix"), ["iy", "ix"])
                               .select("region_id").distinct().withColumn(f"_member{i}", F.lit(True)))
                panel = panel.join(has_member, "region_id", "left")
                zero_when = F.col(f"_member{i}").isNotNull()
        found = P.assert_unique(found, ["region_id", "time"], "zonal result")
        earlier = {v: f"_earlier_{v}" for v in stats if v in variables}
        panel = P.attach_grid(panel.withColumnsRenamed(earlier), found, times, stats, f"_has{i}", zero_when=zero_when)
        if earlier:
            panel = panel.withColumns({v: F.coalesce(v, old) for v, old in earlier.items()})
        panel = panel.drop(f"_member{i}", *earlier.values())
        variables += [v for v in stats if v not in variables]
    return _to_nuts(panel).select("NUTS_ID", "time", *variables)


def panel_frame(spark: SparkSession, data_dir: str, method: str = "coverage",
                job: RegionJob | None = None, climate_only: bool = False) -> DataFrame:
    """Every region at every time of the three grids: t2m, tp, total_population, R0.

    ``climate_only`` keeps the climate grid alone (its times, t2m and tp), for
    questions about temperature.
    """
    job = job or RegionJob(spark, data_dir)
    ext = climate_extent(spark, data_dir)
    keep = job.used_cells("members" if method == "points" else "weights", LAND_GRID, ext)
    # The climate grid keeps every raw month, so its time list needs no delivery resolution.
    grids = [PanelGrid(clean_climate_grid(spark, data_dir, keep_cells=keep), LAND_GRID, CLIMATE_STATS,
                       climate_times(spark, data_dir), ext)]
    if not climate_only:
        grids += [PanelGrid(clean_population_grid(spark, data_dir), HALF_DEGREE_GRID, POPULATION_STATS),
                  PanelGrid(model_grid(spark, data_dir), HALF_DEGREE_GRID, MODEL_STATS)]
    return merged_panel(job, grids, method)


def write_panel(spark: SparkSession, data_dir: str, panel: DataFrame, name: str,
                 statistics: dict | None = None) -> DataFrame:
    """Write a panel; with its ``statistics``, add a row to the run manifest."""
    path = new_version(job_path(spark, data_dir, "lake", "gold", name))
    sinks.write_parquet(panel, path)
    stored = spark.read.parquet(path)
    if statistics:
        settings = {"method": name, "statistics": statistics}
        sinks.append_manifest(spark, sinks.manifest_row(stored, name, ["aggregate", "merge", "densify"],
                                                        settings), manifest_path(spark))
    return stored


def regional_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage-weighted panel of all regions, written as Parquet with a manifest row."""
    return write_panel(spark, data_dir, panel_frame(spark, data_dir, "coverage"), "regional_panel",
                        {**CLIMATE_STATS, **POPULATION_STATS, **MODEL_STATS})


def regional_panel_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-region panel of all regions, written as Parquet."""
    return write_panel(spark, data_dir, panel_frame(spark, data_dir, "points"), "regional_panel_points")


def panel_from_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-floored panel of four grids with a statistic per variable, written with a manifest row.

    The clean climate grid comes first, then its 0.5-degree block means of
    2023 (whose temperatures win where both have one), the model output, and
    the greatest hourly accumulation of each day.
    """
    hourly = read_table(spark, data_dir, "land_hourly_tp").select(
        F.col("valid_time").alias("time"), "latitude", "longitude", U.nan_to_null("tp").alias("tp_day"))
    grids = [
        PanelGrid(clean_climate_grid(spark, data_dir), LAND_GRID, {"t2m": "mean", "d2m": "min", "tp": "max"},
                  climate_times(spark, data_dir), climate_extent(spark, data_dir)),
        PanelGrid(coarse_climate_grid(spark, data_dir), BLOCK_GRID, {"t2m": "mean"}),
        PanelGrid(model_grid(spark, data_dir), HALF_DEGREE_GRID),
        # A day's last reading is stamped 00:00 of the next day.
        PanelGrid(H.shift_time(H.adjust_longitude(hourly), -1, "h"), LAND_GRID, {"tp_day": "max"}),
    ]
    panel = merged_panel(RegionJob(spark, data_dir), grids, floor_times=True)
    return write_panel(spark, data_dir, panel, "panel_from_datasets", [g.statistics for g in grids])


def panel_named_statistics(spark: SparkSession, data_dir: str, method: str = "coverage",
                           statistics: dict[str, str] | None = None) -> DataFrame:
    """Panel of the three grids with a statistic of its own for every variable, written as Parquet.

    The default describes a region by its typical and extreme cells instead of
    its mean: median temperature, a low quantile of the dew point, the spread of
    precipitation, the most crowded cell and a high quantile of the reproduction
    number.
    """
    wanted = statistics or {"t2m": "median", "d2m": "quantile(0.1)", "tp": "stdev", "total_population": "max", "R0": "quantile(0.9)"}
    for how in wanted.values():
        S.check_statistic(how)
    job = RegionJob(spark, data_dir)
    ext = climate_extent(spark, data_dir)
    keep = job.used_cells("members" if method == "points" else "weights", LAND_GRID, ext)
    grids = [(clean_climate_grid(spark, data_dir, keep_cells=keep), LAND_GRID, climate_times(spark, data_dir), ext),
             (clean_population_grid(spark, data_dir), HALF_DEGREE_GRID, None, None),
             (model_grid(spark, data_dir), HALF_DEGREE_GRID, None, None)]
    chosen = [PanelGrid(cells, grid, {v: how for v, how in wanted.items() if v in cells.columns}, times, extent)
              for cells, grid, times, extent in grids]
    return write_panel(spark, data_dir, merged_panel(job, chosen, method), "panel_named_statistics", wanted)


# ---------------------------------------------------------------------------
# Statistics of temperature per region


def _named_t2m(job: RegionJob, kind: str, statistics: dict[str, str]) -> DataFrame:
    """Statistics of t2m per region and time, over its covered cells (``weights``) or member centres (``members``)."""
    ext = climate_extent(job.spark, job.data_dir)
    table, n = getattr(job, kind)(LAND_GRID, ext)
    cells = _climate_idx(job.spark, job.data_dir, job.used_cells(kind, LAND_GRID, ext))
    weight = F.col("weight") if kind == "weights" else F.lit(1.0)
    # Counting the cells as well keeps regions and times whose temperatures are all missing.
    wanted = {f"t2m_{k}": ("t2m", how) for k, how in statistics.items()} | {"n_cells": ("cell", "count")}
    return S.statistics_by_name(Z.weighted_join(cells, table, n).withColumn("cell", F.lit(1.0)), wanted, weight)


def zonal_points_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of t2m over the member cell centres of each region and time.

    The median of an even number of cells is the mean of the two middle ones;
    deviation and variance are those of a sample, missing for a single cell.
    """
    job = RegionJob(spark, data_dir)
    found = _named_t2m(job, "members", {"min": "min", "max": "max", "count": "count", "low": "median", "high": "upper median",
                                        "spread": "variance", "distinct": "variety"})
    n_cells = F.coalesce("t2m_count", F.lit(0)).cast("long")
    sample = F.when(n_cells > 1, F.col("t2m_spread") * n_cells / (n_cells - 1))
    return _to_nuts(found).select(
        "NUTS_ID", "time", "t2m_min", "t2m_max", n_cells.alias("t2m_count"),
        ((F.col("t2m_low") + F.col("t2m_high")) / 2).alias("t2m_median"), F.sqrt(sample).alias("t2m_stddev"),
        sample.alias("t2m_var"), F.col("t2m_distinct").cast("long").alias("t2m_distinct"))


def zonal_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of t2m over member cell centres.

    ``percentile_approx`` is a mergeable sketch: partial sketches per input
    partition, merged after the shuffle, so no group is gathered whole.
    Accuracy 10000 bounds the rank error by n / 10000.
    """
    job = RegionJob(spark, data_dir)
    ext = climate_extent(spark, data_dir)
    m, n = job.members(LAND_GRID, ext)
    cells = _climate_idx(spark, data_dir, job.used_cells("members", LAND_GRID, ext))
    j = cells.filter(F.col("t2m").isNotNull()).join(Z.sized_broadcast(m, n), ["iy", "ix"])
    q = F.percentile_approx("t2m", [0.1, 0.5, 0.9], 10000)
    return _to_nuts(j.groupBy("region_id", "time").agg(q.alias("q"), F.count("t2m").alias("n"))
                     .select("region_id", "time", F.col("q")[0].alias("t2m_p10"),
                             F.col("q")[1].alias("t2m_p50"), F.col("q")[2].alias("t2m_p90"), "n"))


def zonal_coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage-weighted min, max, count (Σc), variance, deviation and median of t2m."""
    job = RegionJob(spark, data_dir)
    found = _named_t2m(job, "weights", {"min": "min", "max": "max", "count": "count", "var": "variance", "stddev": "stdev",
                                        "median": "median"})
    dense = P.dense_keys(job.ids(), climate_times(spark, data_dir)).join(found, ["region_id", "time"], "left")
    return _to_nuts(dense.withColumn("t2m_count", F.coalesce("t2m_count", F.lit(0.0)))).select(
        "NUTS_ID", "time", "t2m_min", "t2m_max", "t2m_count", "t2m_var", "t2m_stddev", "t2m_median")


def _cell_area(lat: str = "latitude", half: float = 0.05, width: float = 0.1):
    """Spherical area factor of a cell: Δsin(latitude) x width in radians."""
    north = F.least(F.col(lat) + half, F.lit(90.0))
    south = F.greatest(F.col(lat) - half, F.lit(-90.0))
    return (F.sin(F.radians(north)) - F.sin(F.radians(south))) * F.lit(math.radians(width))


def zonal_area_mean(spark: SparkSession, data_dir: str, job: RegionJob | None = None) -> DataFrame:
    """Mean t2m weighted by coverage x spherical cell area."""
    job = job or RegionJob(spark, data_dir)
    ext = climate_extent(spark, data_dir)
    w, n = job.weights(LAND_GRID, ext)
    cells = _climate_idx(spark, data_dir, job.used_cells("weights", LAND_GRID, ext)).withColumn("area", _cell_area())
    j = cells.join(Z.sized_broadcast(w, n), ["iy", "ix"]).withColumn("weight", F.col("weight") * F.col("area"))
    agg = j.groupBy("region_id", "time").agg(Z.weighted_reducers("t2m", "mean"))
    dense = P.dense_keys(job.ids(), climate_times(spark, data_dir))
    return _to_nuts(dense.join(agg, ["region_id", "time"], "left")).select("NUTS_ID", "time", "t2m")


def zonal_coverage_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage-weighted majority, minority and variety of monthly t2m for every region.

    Per region and time, over cells with coverage c > 0 and non-null t2m:
    ``t2m_majority`` is the value with the greatest summed coverage and
    ``t2m_minority`` the one with the least (ties to the smaller value);
    ``t2m_variety`` counts the distinct values.  Equal values are pooled first,
    then ``max_by`` / ``min_by`` keep one candidate per partition and key before
    the shuffle, so a large region is never gathered in one task.  Every region
    at every time of the grid gets a row; with no such cell, variety is 0 and
    the rest NULL.
    """
    job = RegionJob(spark, data_dir)
    ext = climate_extent(spark, data_dir)
    w, n = job.weights(LAND_GRID, ext)
    cells = _climate_idx(spark, data_dir, job.used_cells("weights", LAND_GRID, ext))
    j = cells.filter(F.col("t2m").isNotNull()).join(Z.sized_broadcast(w, n), ["iy", "ix"])
    key = ["region_id", "time"]
    pooled = j.groupBy(*key, "t2m").agg(F.sum("weight").alias("c"))
    agg = pooled.groupBy(*key).agg(
        F.max_by("t2m", F.struct(F.col("c"), -F.col("t2m"))).alias("t2m_majority"),
        F.min_by("t2m", F.struct(F.col("c"), F.col("t2m"))).alias("t2m_minority"),
        F.count("t2m").alias("t2m_variety"))
    dense = P.dense_keys(job.ids(), climate_times(spark, data_dir))
    out = dense.join(agg, key, "left").withColumn("t2m_variety", F.coalesce("t2m_variety", F.lit(0)))
    return _to_nuts(out).select("NUTS_ID", "time", "t2m_majority", "t2m_minority", "t2m_variety")


def population_weight(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Population of each 0.5-degree box ``[south, north) x [west, east)`` by box index ``py, px``."""
    pop = read_table(spark, data_dir, "population_annual")
    pop = pop.filter(F.col("time") == F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz"))
    return pop.select(F.floor(F.col("lat") * 2).cast("int").alias("py"),
                      F.floor(F.col("lon") * 2).cast("int").alias("px"),
                      F.nanvl("total_population", F.lit(None).cast("double")).alias("pop"))


def zonal_population_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean t2m weighted by coverage x the population of the 0.5-degree box holding each cell."""
    job = RegionJob(spark, data_dir)
    ext = climate_extent(spark, data_dir)
    w, n = job.weights(LAND_GRID, ext)
    # People weigh the cells before the grid is read, so the grid itself is never shuffled for them.
    box = lambda centre: F.floor(centre * 2).cast("int")
    w = (w.withColumns({"py": box(LAND_GRID.lat("iy")), "px": box(LAND_GRID.lon("ix"))})
          .join(population_weight(spark, data_dir).filter("pop is not null"), ["py", "px"])
          .withColumn("weight", F.col("weight") * F.col("pop")).drop("py", "px", "pop"))
    cells = _climate_idx(spark, data_dir, job.used_cells("weights", LAND_GRID, ext))
    j = cells.join(Z.sized_broadcast(w, n), ["iy", "ix"])
    agg = j.groupBy("region_id", "time").agg(Z.weighted_reducers("t2m", "mean"))
    dense = P.dense_keys(job.ids(), climate_times(spark, data_dir))
    return _to_nuts(dense.join(agg, ["region_id", "time"], "left")).select("NUTS_ID", "time", "t2m")


# ---------------------------------------------------------------------------
# Gaps and comparisons built on the panels


def regions_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = panel_frame(spark, data_dir, "coverage")
    long = panel.select("NUTS_ID", "time", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).isNull().alias("missing")) for v in PANEL_VARIABLES
    ])).alias("x")).filter("x.missing")
    return long.groupBy("NUTS_ID", F.col("x.variable").alias("variable")).agg(
        F.count(F.lit(1)).alias("n_missing"), F.min("time").alias("first_missing"))


def gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    job = RegionJob(spark, data_dir)
    panel = panel_frame(spark, data_dir, "coverage", job, climate_only=True)
    ext = climate_extent(spark, data_dir)
    w, n = job.weights(LAND_GRID, ext)
    cells = _climate_idx(spark, data_dir, job.used_cells("weights", LAND_GRID, ext))
    missing = (cells.filter(F.col("t2m").isNull()).join(Z.sized_broadcast(w, n), ["iy", "ix"])
                    .groupBy(F.col("region_id").alias("NUTS_ID"), "time")
                    .agg(F.count(F.lit(1)).alias("n_missing_cells")))
    gaps = (panel.filter(F.col("t2m").isNull()).select("NUTS_ID", "time")
                 .join(F.broadcast(climate_times(spark, data_dir)), "time"))
    out = gaps.join(missing, ["NUTS_ID", "time"], "left").withColumn(
        "n_missing_cells", F.coalesce("n_missing_cells", F.lit(0)).cast("bigint"))
    return out.select("NUTS_ID", "time",
                      F.when(F.col("n_missing_cells") > 0, "missing_source").otherwise("no_coverage").alias("cause"),
                      "n_missing_cells")


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    job = RegionJob(spark, data_dir)
    # At the climate grid's times only the climate grid contributes t2m.
    pts = panel_frame(spark, data_dir, "points", job, climate_only=True).select(
        "NUTS_ID", "time", F.col("t2m").alias("t2m_points"))
    cov = panel_frame(spark, data_dir, "coverage", job, climate_only=True).select(
        "NUTS_ID", "time", F.col("t2m").alias("t2m_coverage"))
    area = zonal_area_mean(spark, data_dir, job).select("NUTS_ID", "time", F.col("t2m").alias("t2m_area"))
    keys = ["NUTS_ID", "time"]
    j = pts.join(area, keys, "full").join(cov, keys, "full")
    return j.select("NUTS_ID", "time", "t2m_points", "t2m_area", "t2m_coverage",
                    (F.col("t2m_coverage") - F.col("t2m_points")).alias("diff"))


def region_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions without t2m at some time of the climate grid, by the method or methods whose panel misses it."""
    job = RegionJob(spark, data_dir)
    flags = [panel_frame(spark, data_dir, m, job, climate_only=True).groupBy("NUTS_ID").agg(F.bool_or(F.col("t2m").isNull()).alias(m))
             for m in ("coverage", "points")]
    member = (F.when(F.col("coverage") & F.col("points"), "both").when(F.col("coverage"), "only_coverage")
               .when(F.col("points"), "only_points"))
    return (flags[0].join(flags[1], "NUTS_ID", "full").select("NUTS_ID", member.alias("membership"))
                    .filter("membership is not null"))


def attach_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    job = RegionJob(spark, data_dir)
    panel = panel_frame(spark, data_dir, "coverage", job)
    attrs = job.raw().select("NUTS_ID", "LEVL_CODE", "CNTR_CODE", "NAME_LATN", "geometry")
    return panel.join(attrs, "NUTS_ID")


def upsert_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    job = RegionJob(spark, data_dir)
    keys = ["NUTS_ID", "time"]
    old = P.assert_unique(panel_frame(spark, data_dir, "points", job).select(*keys, "t2m", "tp"), keys, "old panel")
    new = P.assert_unique(panel_frame(spark, data_dir, "coverage", job).select(*keys, "t2m", "tp"), keys,
                          "new panel")
    return P.upsert(old, new, keys, ["t2m", "tp"])


def heat_exposure(spark: SparkSession, data_dir: str, threshold: float = 25.0) -> DataFrame:
    """Population per region and month, and the part living in cells with t2m >= ``threshold``.

    Built on the coarsened grid snapped to the population grid, with the
    coverage weights of 0.5-degree cells.
    """
    job = RegionJob(spark, data_dir)
    # Stored, since its extent and times are read as well as its values.
    cells, _ = materialise(coarsen_to_population_grid(spark, data_dir), "work", "exposed-cells")
    cells = _indexed(cells, HALF_DEGREE_GRID)
    w, n = job.weights(HALF_DEGREE_GRID, index_extent(cells, HALF_DEGREE_GRID))
    j = cells.filter(F.col("total_population").isNotNull()).join(Z.sized_broadcast(w, n), ["iy", "ix"])
    cp = F.col("weight") * F.col("total_population")
    agg = j.groupBy("region_id", "time").agg(
        F.sum(cp).alias("population"), F.sum(F.when(F.col("t2m") >= threshold, cp)).alias("exposed"))
    dense = P.dense_keys(job.ids(), P.distinct_times(cells))
    out = dense.join(agg, ["region_id", "time"], "left")
    return _to_nuts(out).select("NUTS_ID", "time", F.coalesce("population", F.lit(0.0)).alias("population"),
                                F.coalesce("exposed", F.lit(0.0)).alias("exposed"))
