"""Clean climate and population grids, built from the raw monthly deliveries.

Raw ``land_monthly`` holds every delivered file: preliminary and final
versions of a month, files that landed twice, and re-issues.  The clean grid
has one row per (time, latitude, longitude) with longitudes in [-180, 180),
temperatures in degrees C and precipitation as monthly totals in mm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import units as U
from gridlake.functions.grid import LAND_GRID
from gridlake.operators import harmonise as H
from gridlake.operators.zonal import sized_broadcast
from gridlake.session import fingerprint, job_path, new_version, reusable, work_path
from gridlake.sources import sinks
from gridlake.sources.tables import read_table, table_path

CLIMATE_VARS = ["t2m", "d2m", "tp", "sp"]
CELL_KEY = ["valid_time", "latitude", "longitude"]
GRID_COLUMNS = ["time", "latitude", "longitude", *CLIMATE_VARS]

# Recipe of the climate preset: step name -> its parameters, in run order.
CLIMATE_RECIPE = {
    "unify_coords": {"valid_time": "time"},
    "adjust_longitude": "longitude",
    "convert_kelvin_to_celsius": "t2m",
    "convert_m_to_mm_precipitation": "tp",
    "cal_monthly_tp": {"var_name": "tp", "time_coord": "time"},
}

POPULATION_RECIPE = {
    "unify_coords": {"lat": "latitude", "lon": "longitude"},
    "truncate_date": {"from": "2016-01-01", "to": "2017-12-31", "var_name": "time"},
}


def stored_ranks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Precedence of the files in ``land_monthly``, worked out once for each state of the table."""
    return reusable(spark, "delivery-ranks", fingerprint(spark, table_path(data_dir, "land_monthly")),
                    lambda: H.delivery_ranks(read_table(spark, data_dir, "land_monthly")))


def resolved_deliveries(spark: SparkSession, data_dir: str, check_nonempty: bool = False,
                        keep_cells: tuple[DataFrame, int | None] | None = None,
                        where: Column | None = None, cell_tasks: int | None = None) -> DataFrame:
    """``land_monthly`` with one row per cell-month: final over preliminary, latest file wins.

    ``where`` filters raw rows by ``valid_time``, ``latitude`` or ``longitude``
    as stored, so it reaches every scan and leaves out whole cell-months only.

    ``keep_cells`` = ``(cells, n)``: only raw rows whose cell index ``(iy, ix)``
    on the land grid is in ``cells`` are resolved.  Jobs that roll the grid up
    to regions pass the cells the regions touch, so cells outside every region
    are dropped at the scan, before the shuffle that resolves deliveries.  The
    cell table is broadcast when its size ``n`` is under the bound.  All
    deliveries of a cell share its index, so the result for kept cells is
    unchanged.

    ``cell_tasks`` deals the cells to so many tasks, each with all its months.
    """
    raw = read_table(spark, data_dir, "land_monthly", check_nonempty=check_nonempty)
    if where is not None:
        raw = raw.filter(where)
    if keep_cells is not None:
        cells, n = keep_cells
        idx = {"_iy": LAND_GRID.iy("latitude"), "_ix": LAND_GRID.ix(U.wrap_longitude("longitude"))}
        keep = cells.select(F.col("iy").alias("_iy"), F.col("ix").alias("_ix"))
        raw = raw.withColumns(idx).join(sized_broadcast(keep, n), ["_iy", "_ix"], "left_semi").drop("_iy", "_ix")
    raw = H.nan_as_null(raw, CLIMATE_VARS)
    values = [c for c in raw.columns if c not in CELL_KEY]
    return H.resolve_deliveries(raw, CELL_KEY, values, stored_ranks(spark, data_dir),
                                (cell_tasks, CELL_KEY[1:]) if cell_tasks else None)


def apply_climate_recipe(df: DataFrame, recipe: dict, resample: Callable[[DataFrame, dict], DataFrame] | None = None) -> DataFrame:
    """Run the enabled steps in the fixed order rename, wrap, units, monthly total, resample, time range.

    ``resample`` does the step ``resample_grid`` with that step's parameters
    (see ``gridlake.plans.regrid``); a recipe with that step needs it.
    """
    if "resample_grid" in recipe and resample is None:
        raise ValueError("the recipe resamples the grid, but no way to do so was given")
    if "unify_coords" in recipe:
        df = H.rename_coords(df, recipe["unify_coords"])
    if "adjust_longitude" in recipe and recipe["adjust_longitude"] in df.columns:
        df = H.adjust_longitude(df, recipe["adjust_longitude"])
    if "convert_kelvin_to_celsius" in recipe:
        df = H.kelvin_to_celsius(df, recipe["convert_kelvin_to_celsius"])
    if "convert_m_to_mm_precipitation" in recipe:
        df = H.metres_to_mm(df, recipe["convert_m_to_mm_precipitation"])
    if "cal_monthly_tp" in recipe:
        p = recipe["cal_monthly_tp"]
        df = H.monthly_total(df, p.get("var_name", "tp"), p.get("time_coord", "time"))
    if "resample_grid" in recipe:
        df = resample(df, recipe["resample_grid"])
    if "truncate_date" in recipe:
        p = recipe["truncate_date"]
        df = H.time_range(df, p.get("from"), p.get("to"), p.get("var_name", "time"))
    return df


def clean_climate_grid(spark: SparkSession, data_dir: str, check_nonempty: bool = False,
                       keep_cells: tuple[DataFrame, int | None] | None = None, where: Column | None = None,
                       steps: dict | None = None, resample: Callable[[DataFrame, dict], DataFrame] | None = None,
                       cell_tasks: int | None = None) -> DataFrame:
    """The clean climate grid as a lazy plan (nothing is written), limited and dealt as in ``resolved_deliveries``.

    ``steps`` are added to the steps of the climate recipe.
    """
    df = resolved_deliveries(spark, data_dir, check_nonempty, keep_cells, where, cell_tasks)
    df = df.select(*CELL_KEY, *CLIMATE_VARS)
    return apply_climate_recipe(df, CLIMATE_RECIPE | (steps or {}), resample).select(*GRID_COLUMNS)


def clean_population_grid(spark: SparkSession, data_dir: str, check_nonempty: bool = False) -> DataFrame:
    """Population counts renamed to (time, latitude, longitude), years 2016-2017."""
    df = read_table(spark, data_dir, "population_annual", check_nonempty=check_nonempty)
    df = H.nan_as_null(df, ["total_population"])
    df = apply_climate_recipe(df, POPULATION_RECIPE)
    return df.select("time", "latitude", "longitude", "total_population")


def population_for_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Population cells of January 1st of ``year`` (NaN as NULL)."""
    df = read_table(spark, data_dir, "population_annual")
    df = H.nan_as_null(df, ["total_population"])
    return (df.filter(F.col("time") == F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz"))
              .select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "total_population"))


def manifest_path(spark: SparkSession) -> str:
    return work_path(spark, "lake", "manifest")


def harmonise_climate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw monthly deliveries -> clean climate grid, written by year, with a manifest row."""
    grid = clean_climate_grid(spark, data_dir, check_nonempty=True)
    out = out_dir or new_version(job_path(spark, data_dir, "lake", "silver", "climate"))
    stored = sinks.write_grid_by_year(grid, out)
    sinks.append_manifest(spark, sinks.manifest_row(stored, "land_monthly", list(CLIMATE_RECIPE),
                                                    CLIMATE_RECIPE), manifest_path(spark))
    return stored


def harmonise_population(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw annual population -> clean grid for 2016 and 2017, with a manifest row."""
    grid = clean_population_grid(spark, data_dir, check_nonempty=True)
    out = out_dir or new_version(job_path(spark, data_dir, "lake", "silver", "population"))
    sinks.write_parquet(grid, out)
    stored = spark.read.parquet(out)
    sinks.append_manifest(spark, sinks.manifest_row(stored, "population_annual", list(POPULATION_RECIPE),
                                                    POPULATION_RECIPE), manifest_path(spark))
    return stored


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest row recorded by one run of the climate harmonisation."""
    grid = clean_climate_grid(spark, data_dir, check_nonempty=True)
    out = new_version(job_path(spark, data_dir, "lake", "silver", "climate"))
    stored = sinks.write_grid_by_year(grid, out)
    return sinks.append_manifest(spark, sinks.manifest_row(stored, "land_monthly", list(CLIMATE_RECIPE),
                                                           CLIMATE_RECIPE), manifest_path(spark))


# DuckDB statement of the clean climate grid over the raw table ``land_monthly``
# (used as an independent check of the Spark plan).
CLEAN_CLIMATE_CTE = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY valid_time, latitude, longitude
                               ORDER BY (expver = '0001') DESC, ingested_at DESC, source_file DESC) AS rn
  FROM land_monthly),
grid AS (
  SELECT valid_time AS time, latitude,
         round(CASE WHEN (longitude + 180) % 360 < 0 THEN (longitude + 180) % 360 + 360
                    ELSE (longitude + 180) % 360 END - 180, 4) AS longitude,
         (CASE WHEN isnan(t2m) THEN NULL ELSE t2m END) - 273.15 AS t2m,
         CASE WHEN isnan(d2m) THEN NULL ELSE d2m END AS d2m,
         (CASE WHEN isnan(tp) THEN NULL ELSE tp END) * 1000.0 * day(last_day(valid_time)) AS tp,
         CASE WHEN isnan(sp) THEN NULL ELSE sp END AS sp
  FROM ranked WHERE rn = 1)
"""

HARMONISE_CLIMATE_SQL = CLEAN_CLIMATE_CTE + "SELECT * FROM grid"

HARMONISE_POPULATION_SQL = """
SELECT time, lat AS latitude, lon AS longitude,
       CASE WHEN isnan(total_population) THEN NULL ELSE total_population END AS total_population
FROM population_annual
WHERE time >= TIMESTAMP '2016-01-01 00:00:00' AND time <= TIMESTAMP '2017-12-31 00:00:00'
"""
