"""Regridding jobs: target grids, downsampling, upsampling, coarsening and dispatch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import units as U
from gridlake.functions.grid import HALF_DEGREE_GRID, LAND_GRID, GridSpec
from gridlake.operators import regrid as RG
from gridlake.operators import zonal as Z
from gridlake.plans.climate import CLIMATE_RECIPE, CLIMATE_VARS, clean_climate_grid, clean_population_grid, \
    manifest_path
from gridlake.plans.model import model_grid
from gridlake.session import job_path, materialise, new_version
from gridlake.sources import sinks
from gridlake.sources.tables import read_table

METHODS_DOWN = {"bilinear", "conservative", "conservative_normed", "conservative2", "nearest", "nearest_d2s",
                "bicubic", "patch", "mean", "sum", "min", "max"}
#: Reductions of the source cells whose centres lie in a target cell.
BLOCK_METHODS = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max}
METHODS_UP = {"linear", "nearest", "cubic"}


@dataclass(frozen=True)
class Extent:
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


def climate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cells of the clean climate grid, straight from the raw coordinates.

    Resolving deliveries keeps every cell key, so the distinct cells need only
    the two coordinate columns of the raw table (no shuffle of the values).
    """
    raw = read_table(spark, data_dir, "land_monthly")
    cells = raw.select("latitude", U.wrap_longitude("longitude").alias("longitude")).distinct()
    return LAND_GRID.with_index(cells)


def climate_times(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "land_monthly")
    return raw.select(F.col("valid_time").alias("time")).distinct()


def extent_of(cells: DataFrame) -> Extent:
    """Extreme centres of a grid: one small aggregate brought to the driver."""
    r = cells.agg(F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude")).first()
    if r[0] is None:
        raise ValueError("the grid has no cells")
    return Extent(*[float(x) for x in r])


def source_axes(cells: DataFrame, grid: GridSpec) -> tuple[RG.SourceAxis, RG.SourceAxis]:
    r = cells.agg(F.min("iy"), F.max("iy"), F.min("ix"), F.max("ix")).first()
    periodic = (r[3] - r[2] + 1) * grid.step >= 360.0 - 1e-6
    return (RG.SourceAxis(grid.lat_origin, grid.step, r[0], r[1]),
            RG.SourceAxis(grid.lon_origin, grid.step, r[2], r[3], periodic))


def down_axes(ext: Extent, step: float) -> tuple[RG.Axis, RG.Axis]:
    return RG.down_axis(ext.lat_max, ext.lat_min, step), RG.up_axis(ext.lon_min, ext.lon_max, step)


def target_grid(spark: SparkSession, data_dir: str, resolution: float = 0.5) -> DataFrame:
    """Target points over the climate grid's extent: latitudes down from the top, longitudes up."""
    lat_axis, lon_axis = down_axes(extent_of(climate_cells(spark, data_dir)), resolution)
    return RG.target_points(spark, lat_axis, lon_axis).select("latitude", "longitude")


def _taps(spark, method: str, lat_axis, lon_axis, lat_src, lon_src):
    if method in ("bilinear", "linear"):
        return RG.linear_taps(spark, lat_axis, lat_src), RG.linear_taps(spark, lon_axis, lon_src), "all"
    if method in ("bicubic", "cubic"):
        return RG.cubic_taps(spark, lat_axis, lat_src), RG.cubic_taps(spark, lon_axis, lon_src), "all"
    if method == "nearest_axis":
        return RG.nearest_taps(spark, lat_axis, lat_src), RG.nearest_taps(spark, lon_axis, lon_src), "all"
    if method == "conservative":
        return (RG.conservative_taps(spark, lat_axis, lat_src, True, True),
                RG.conservative_taps(spark, lon_axis, lon_src, False, True), "sum")
    if method == "conservative_normed":
        return (RG.conservative_taps(spark, lat_axis, lat_src, True, False),
                RG.conservative_taps(spark, lon_axis, lon_src, False, False), "normed")
    raise ValueError(f"unknown regridding method {method!r}")


def regrid_grid(spark: SparkSession, cells: DataFrame, grid: GridSpec, times: DataFrame, lat_axis: RG.Axis,
                lon_axis: RG.Axis, variables: list[str], method: str, src_cells: DataFrame) -> DataFrame:
    """Regrid ``cells`` (indexed on ``grid``) onto the target axes with one method for all variables."""
    targets = RG.target_points(spark, lat_axis, lon_axis)
    if method == "nearest_axis":
        lat_src, lon_src = source_axes(src_cells, grid)
        lat_taps, lon_taps, mode = _taps(spark, method, lat_axis, lon_axis, lat_src, lon_src)
        vals = RG.apply_separable(cells, lat_taps, lon_taps, variables, mode)
    elif method == "nearest":
        mapping, n = _small(RG.nearest_source_map(targets, src_cells, grid))
        vals = cells.join(Z.sized_broadcast(mapping, n), ["iy", "ix"]).select("time", "ty", "tx", *variables)
    elif method in BLOCK_METHODS:
        def place(c: str, axis: RG.Axis) -> F.Column:
            return F.floor((F.col(c) - axis.first) / axis.step + 0.5 + RG.EPS).cast("int")
        inside = F.col("ty").between(0, lat_axis.n - 1) & F.col("tx").between(0, lon_axis.n - 1)
        vals = (cells.withColumns({"ty": place("latitude", lat_axis), "tx": place("longitude", lon_axis)})
                     .filter(inside).groupBy("time", "ty", "tx")
                     .agg(*[BLOCK_METHODS[method](v).alias(v) for v in variables]))
    elif method == "patch":
        lat_src, lon_src = source_axes(src_cells, grid)
        vals = RG.patch_recovery(spark, cells, lat_axis, lon_axis, lat_src, lon_src, variables)
    elif method == "conservative2":
        lat_src, lon_src = source_axes(src_cells, grid)
        vals = RG.second_order_conservative(spark, cells, lat_axis, lon_axis, lat_src, lon_src, variables)
    elif method == "nearest_d2s":
        mapping, n = _small(RG.nearest_target_map(src_cells, lat_axis, lon_axis))
        j = cells.join(Z.sized_broadcast(mapping, n), ["iy", "ix"])
        vals = j.groupBy("time", "ty", "tx").agg(*[F.sum(v).alias(v) for v in variables])
    else:
        lat_src, lon_src = source_axes(src_cells, grid)
        lat_taps, lon_taps, mode = _taps(spark, method, lat_axis, lon_axis, lat_src, lon_src)
        vals = RG.apply_separable(cells, lat_taps, lon_taps, variables, mode)
    return RG.on_targets(vals, targets, times, variables)


def _small(df: DataFrame) -> tuple[DataFrame, int]:
    """Cache a small time-independent mapping and count it (the size bound for a broadcast)."""
    df = df.cache()
    return df, df.count()


def _climate_regrid(spark: SparkSession, data_dir: str, method: str, resolution: float = 0.5) -> DataFrame:
    cells = LAND_GRID.with_index(clean_climate_grid(spark, data_dir).select("time", "latitude", "longitude",
                                                                            "t2m", "tp"))
    src = climate_cells(spark, data_dir).cache()
    lat_axis, lon_axis = down_axes(extent_of(src), resolution)
    return regrid_grid(spark, cells, LAND_GRID, climate_times(spark, data_dir), lat_axis, lon_axis,
                       ["t2m", "tp"], method, src)


def regrid_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _climate_regrid(spark, data_dir, "bilinear")


def regrid_bicubic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _climate_regrid(spark, data_dir, "bicubic")


def regrid_conservative(spark: SparkSession, data_dir: str) -> DataFrame:
    return _climate_regrid(spark, data_dir, "conservative")


def regrid_conservative_normed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _climate_regrid(spark, data_dir, "conservative_normed")


def regrid_conservative2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-order conservative regridding of t2m and tp to 0.5 degrees (gradient-corrected overlaps)."""
    return _climate_regrid(spark, data_dir, "conservative2")


def regrid_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch-recovery regridding of t2m and tp to 0.5 degrees (blended local quadratic fits)."""
    return _climate_regrid(spark, data_dir, "patch")


def regrid_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _climate_regrid(spark, data_dir, "nearest")


def regrid_nearest_d2s(spark: SparkSession, data_dir: str) -> DataFrame:
    return _climate_regrid(spark, data_dir, "nearest_d2s")


def regrid_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bilinear interpolation of t2m and tp at the named locations, every month."""
    variables = ["t2m", "tp"]
    lat_src, lon_src = source_axes(climate_cells(spark, data_dir), LAND_GRID)
    locs = (read_table(spark, data_dir, "locations")
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("location_id", "latitude", U.wrap_longitude("longitude").alias("longitude")))

    def axis_taps(c: str, src: RG.SourceAxis) -> F.Column:
        f = (F.col(c) - F.lit(src.origin)) / F.lit(src.step)
        i0 = F.floor(f + F.lit(RG.EPS)).cast("int")
        s = f - i0
        s = F.when(s < F.lit(RG.EPS), F.lit(0.0)).otherwise(s)
        inside = (f >= F.lit(src.i_min - RG.EPS)) & (f <= F.lit(src.i_max + RG.EPS))
        taps = F.array(F.struct(i0.alias("i"), (1 - s).alias("w")), F.struct((i0 + 1).alias("i"), s.alias("w")))
        return F.when(inside, F.filter(taps, lambda x: x["w"] > 1e-12)).otherwise(F.array())

    taps = (locs.select("location_id", axis_taps("latitude", lat_src).alias("ty"),
                        axis_taps("longitude", lon_src).alias("tx"))
                .withColumn("n", F.size("ty") * F.size("tx"))
                .filter(F.col("n") > 0)
                .withColumn("y", F.explode("ty")).withColumn("x", F.explode("tx"))
                .select("location_id", "n", F.col("y.i").alias("iy"), F.col("x.i").alias("ix"),
                        (F.col("y.w") * F.col("x.w")).alias("w")))
    taps, n = materialise(taps, "work", "location-taps")
    # Only the cells around a location pass the scan.
    grid = clean_climate_grid(spark, data_dir, keep_cells=(taps.select("iy", "ix").distinct(), n))
    cells = LAND_GRID.with_index(grid.select("time", "latitude", "longitude", *variables))
    j = cells.join(Z.sized_broadcast(taps, n), ["iy", "ix"])
    aggs = [F.max("n").alias("_n")]
    for v in variables:
        aggs += [F.sum(F.col("w") * F.col(v)).alias(v), F.count(v).alias(f"_c_{v}")]
    vals = j.groupBy("location_id", "time").agg(*aggs)
    vals = vals.select("location_id", "time",
                       *[F.when(F.col(f"_c_{v}") == F.col("_n"), F.col(v)).alias(v) for v in variables])
    listed = climate_times(spark, data_dir).agg(F.array_sort(F.collect_set("time"))).scalar()
    dense = locs.select("location_id", F.explode(listed).alias("time"))
    return dense.join(vals, ["location_id", "time"], "left").select("location_id", "time", *variables)


# ---------------------------------------------------------------------------
# Upsampling of the half-degree model grid


def _model_upsample(spark: SparkSession, data_dir: str, method: str, resolution: float = 0.25) -> DataFrame:
    grid = model_grid(spark, data_dir)
    cells, _ = materialise(HALF_DEGREE_GRID.with_index(grid), "work", "model-cells")
    src = cells.select("latitude", "longitude", "iy", "ix").distinct()
    ext = extent_of(src)
    lat_axis = RG.refine_axis(ext.lat_min, ext.lat_max, resolution)
    lon_axis = RG.refine_axis(ext.lon_min, ext.lon_max, resolution)
    lat_src, lon_src = source_axes(src, HALF_DEGREE_GRID)
    lat_src = RG.SourceAxis(lat_src.origin, lat_src.step, lat_src.i_min, lat_src.i_max)
    lon_src = RG.SourceAxis(lon_src.origin, lon_src.step, lon_src.i_min, lon_src.i_max)  # never periodic
    lat_taps, lon_taps, mode = _taps(spark, method, lat_axis, lon_axis, lat_src, lon_src)
    vals = RG.apply_separable(cells, lat_taps, lon_taps, ["R0"], mode)
    return RG.on_targets(vals, RG.target_points(spark, lat_axis, lon_axis), grid.select("time").distinct(), ["R0"])


def upsample_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_upsample(spark, data_dir, "linear")


def upsample_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_upsample(spark, data_dir, "nearest_axis")


def upsample_cubic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_upsample(spark, data_dir, "cubic")


# ---------------------------------------------------------------------------
# Coarsening by blocks

# Block index of the coarsening rule: 0.1-degree cells counted from 90N and 180W.
def _block_index(df: DataFrame) -> DataFrame:
    return df.withColumns({"iy": F.round((F.lit(90.0) - F.col("latitude")) * 10).cast("int"),
                           "ix": F.round((F.col("longitude") + F.lit(180.0)) * 10).cast("int")})


def _index_ranges(spark: SparkSession, data_dir: str) -> tuple[tuple[int, int], tuple[int, int]]:
    r = _block_index(climate_cells(spark, data_dir).select("latitude", "longitude")) \
        .agg(F.min("iy"), F.max("iy"), F.min("ix"), F.max("ix")).first()
    return (r[0], r[1]), (r[2], r[3])


def coarsen_frame(spark: SparkSession, grid: DataFrame, data_dir: str, reducers: dict[str, str], k: int = 5,
                  offset: tuple[float, float] = (0.0, 0.0), decimals: int = 4) -> DataFrame:
    """Coarsen a 0.1-degree grid by k x k blocks; block centre = mean latitude and longitude + ``offset``."""
    iy_r, ix_r = _index_ranges(spark, data_dir)
    blocks = RG.coarsen_blocks(_block_index(grid), k, reducers, iy_r, ix_r)
    lat = F.lit(90.0) - (F.col("by") * k + (k - 1) / 2.0) / 10.0
    lon = (F.col("bx") * k + (k - 1) / 2.0) / 10.0 - F.lit(180.0)
    return blocks.select("time", F.round(lat + offset[0], decimals).alias("latitude"),
                         F.round(lon + offset[1], decimals).alias("longitude"), *reducers)


def coarsen(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 x 5 blocks: t2m mean, tp sum, d2m min, sp max."""
    reducers = {"t2m": "mean", "d2m": "min", "tp": "sum", "sp": "max"}
    return coarsen_frame(spark, clean_climate_grid(spark, data_dir), data_dir, reducers)


def coarsen_to_population_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 x 5 block means snapped onto the population grid's centres with the 2017 population attached."""
    blocks = coarsen_frame(spark, clean_climate_grid(spark, data_dir), data_dir,
                           {"t2m": "mean", "tp": "mean"}, offset=(-0.05, 0.05), decimals=2)
    pop = (clean_population_grid(spark, data_dir)
           .filter(F.col("time") == F.lit("2017-01-01 00:00:00").cast("timestamp_ntz"))
           .select(F.round(F.col("latitude") * 100).cast("long").alias("py"),
                   F.round(F.col("longitude") * 100).cast("long").alias("px"), "total_population"))
    keyed = blocks.withColumns({"py": F.round(F.col("latitude") * 100).cast("long"),
                                "px": F.round(F.col("longitude") * 100).cast("long")})
    return (keyed.join(pop, ["py", "px"], "left")
                 .select("time", "latitude", "longitude", "t2m", "tp", "total_population"))


#: Centres of the 5 x 5 blocks, which are counted from 90N and 180W.
BLOCK_GRID = GridSpec(step=0.5, lat_origin=0.3, lon_origin=0.2)


def resample_step(spark: SparkSession, data_dir: str) -> Callable[[DataFrame, dict], DataFrame]:
    """The recipe step ``resample_grid`` for the climate grid.

    Its parameters are a ``resolution`` and either ``blocks``, one reduction per
    variable for whole blocks of cells, or ``methods`` of ``resample_grid`` with,
    optionally, the ``latitude`` and ``longitude`` bounds of the target.
    """
    def step(df: DataFrame, p: dict) -> DataFrame:
        if "blocks" in p:
            return coarsen_frame(spark, df, data_dir, p["blocks"], k=round(p["resolution"] / LAND_GRID.step))
        target = target_within(Extent(*p["latitude"], *p["longitude"]), p["resolution"]) if "latitude" in p else None
        return resample_grid(df, LAND_GRID, p["resolution"], p["methods"], target=target,
                             source=climate_cells(spark, data_dir), times=climate_times(spark, data_dir))
    return step


#: Block means of 2023.  The time range comes last but touches only the time, so Catalyst moves it into the scan.
COARSE_STEPS = {"resample_grid": {"resolution": 0.5, "blocks": dict.fromkeys(CLIMATE_VARS, "mean")},
                "truncate_date": {"from": "2023-01-01", "to": "2023-12-31"}}
#: A 0.25-degree grid over 44..54N and 5W..5E in 2024.
FINE_STEPS = {"resample_grid": {"resolution": 0.25, "methods": {"tp": "conservative_normed"},
                                "latitude": [44.0, 54.0], "longitude": [-5.0, 5.0]},
              "truncate_date": {"from": "2024-01-01", "to": "2024-12-31"}}


def coarse_climate_grid(spark: SparkSession, data_dir: str, steps: dict = COARSE_STEPS) -> DataFrame:
    """The clean climate grid resampled and cut by further steps of its recipe."""
    return clean_climate_grid(spark, data_dir, check_nonempty=True, steps=steps, resample=resample_step(spark, data_dir))


def _write_resampled(spark: SparkSession, data_dir: str, grid: DataFrame, name: str, steps: dict) -> DataFrame:
    """Write a resampled climate grid by year and add its recipe to the run manifest."""
    stored = sinks.write_grid_by_year(grid, new_version(job_path(spark, data_dir, "lake", "silver", name)))
    recipe = CLIMATE_RECIPE | steps
    sinks.append_manifest(spark, sinks.manifest_row(stored, "land_monthly", list(recipe), recipe),
                          manifest_path(spark))
    return stored


def harmonise_with_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise, coarsen 0.1 -> 0.5 degrees by block means, keep 2023; write with a manifest row."""
    return _write_resampled(spark, data_dir, coarse_climate_grid(spark, data_dir), "climate_0.5", COARSE_STEPS)


def harmonise_to_target_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise, resample to a 0.25-degree grid over 44..54N and 5W..5E, keep 2024; write with a manifest row."""
    return _write_resampled(spark, data_dir, coarse_climate_grid(spark, data_dir, FINE_STEPS), "climate_0.25", FINE_STEPS)


def regrid_gaussian(spark: SparkSession, data_dir: str, latitudes: int = 640) -> DataFrame:
    """t2m and tp on the part of a regular Gaussian grid that the climate grid covers, written as Parquet.

    Temperature is interpolated bilinearly; precipitation is the area-weighted
    mean of the cells below each target cell.  Global atmosphere models use such
    grids, whose latitudes are unevenly spaced.
    """
    source = climate_cells(spark, data_dir).cache()
    ext = extent_of(source)
    lat_axis, lon_axis = RG.gaussian_axes(latitudes)
    target = lat_axis.within(ext.lat_min, ext.lat_max), lon_axis.within(ext.lon_min, ext.lon_max)
    grid = regrid_by_method(clean_climate_grid(spark, data_dir).select("time", "latitude", "longitude", "t2m", "tp"), LAND_GRID,
                            {"t2m": "bilinear", "tp": "conservative_normed"}, target, source, climate_times(spark, data_dir))
    stored = sinks.write_grid_by_year(grid, new_version(job_path(spark, data_dir, "lake", "silver", f"climate_gaussian_{latitudes}")))
    source.unpersist()
    return stored


# ---------------------------------------------------------------------------
# Dispatch


def check_resample_request(old: float, new: float, methods: dict[str, str], variables: list[str]) -> dict[str, str]:
    """Validate a resampling request before any data is read; fill in defaults."""
    if not isinstance(new, (int, float)) or new <= 0:
        raise ValueError(f"resolution must be positive, got {new!r}")
    if abs(new - old) < 1e-12:
        raise ValueError(f"resolution {new} equals the source resolution")
    if not isinstance(methods, dict) or not methods:
        raise ValueError("method map must be a non-empty dict")
    allowed = METHODS_DOWN if new > old else METHODS_UP
    for v, m in methods.items():
        if m not in allowed:
            raise ValueError(f"unknown method {m!r} for {v}; allowed: {sorted(allowed)}")
    default = "bilinear" if new > old else "linear"
    return {v: methods.get(v, default) for v in variables}


def target_within(ext: Extent, resolution: float) -> tuple[RG.Axis, RG.Axis]:
    """Target axes by bounds: latitudes down from the greatest, longitudes up from the least."""
    return down_axes(ext, resolution)


def target_of_size(lat_min: float, lon_min: float, n_lat: int, n_lon: int,
                   resolution: float) -> tuple[RG.Axis, RG.Axis]:
    """Target axes by least coordinates and numbers of points."""
    return RG.Axis(lat_min + (n_lat - 1) * resolution, -resolution, n_lat), RG.Axis(lon_min, resolution, n_lon)


def resample_grid(df: DataFrame, grid: GridSpec, resolution: float, methods: dict[str, str],
                  target: tuple[RG.Axis, RG.Axis] | None = None, source: DataFrame | None = None,
                  times: DataFrame | None = None) -> DataFrame:
    """Resample any harmonised grid (``time, latitude, longitude`` and variables) on lattice ``grid``.

    ``methods`` maps variables to methods; the others are interpolated
    linearly, and variables sharing a method share one pass.  ``target`` axes
    default to the extent of the source.  ``source`` (distinct cells with their
    index) and ``times`` save a scan where the caller knows them.
    """
    variables = [c for c in df.columns if c not in ("time", "latitude", "longitude")]
    plan = check_resample_request(grid.step, resolution, methods, variables)
    src = (grid.with_index(df.select("latitude", "longitude").distinct()) if source is None else source).cache()
    times = df.select("time").distinct() if times is None else times
    if target is None:
        ext = extent_of(src)
        target = (down_axes(ext, resolution) if resolution > grid.step else
                  (RG.refine_axis(ext.lat_min, ext.lat_max, resolution),
                   RG.refine_axis(ext.lon_min, ext.lon_max, resolution)))
    alias = {"linear": "bilinear", "cubic": "bicubic"}
    if resolution < grid.step:
        alias["nearest"] = "nearest_axis"
    return regrid_by_method(df, grid, {v: alias.get(m, m) for v, m in plan.items()}, target, src, times)


def regrid_by_method(df: DataFrame, grid: GridSpec, methods: dict[str, str], target: tuple, source: DataFrame,
                     times: DataFrame) -> DataFrame:
    """Regrid each variable with its method onto the target axes; variables sharing a method share a pass."""
    by_method: dict[str, list[str]] = {}
    for v, m in methods.items():
        by_method.setdefault(m, []).append(v)
    out = None
    for m, vs in by_method.items():
        part = regrid_grid(df.sparkSession, grid.with_index(df), grid, times, *target, vs, m, source)
        out = part if out is None else out.join(part, ["time", "latitude", "longitude"])
    return out.select("time", "latitude", "longitude", *methods)


def resample(spark: SparkSession, data_dir: str, new_resolution: float, methods: dict[str, str],
             variables: tuple[str, ...] = ("t2m", "tp")) -> DataFrame:
    """Resample the climate grid over its own extent."""
    check_resample_request(LAND_GRID.step, new_resolution, methods, list(variables))
    grid = clean_climate_grid(spark, data_dir).select("time", "latitude", "longitude", *variables)
    return resample_grid(grid, LAND_GRID, new_resolution, methods, source=climate_cells(spark, data_dir),
                         times=climate_times(spark, data_dir))


def resample_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample(spark, data_dir, 0.5, {"t2m": "bilinear", "tp": "conservative"})
