"""Selections and lookups on the clean grids.

Filters are written on the stored columns wherever possible so Catalyst
pushes them to the Parquet scan; filters on a derived column (wrapped
longitude) are translated back to the stored column first.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import units as U
from gridlake.operators import harmonise as H
from gridlake.plans.climate import (CELL_KEY, CLEAN_CLIMATE_CTE, CLIMATE_VARS, GRID_COLUMNS, clean_climate_grid,
                                    clean_population_grid, stored_ranks)
from gridlake.plans.model import model_grid
from gridlake.plans.regrid import climate_cells, climate_times
from gridlake.session import materialise
from gridlake.sources.tables import read_table


def month_bounds(period: str) -> tuple[dt.datetime, dt.datetime]:
    """'YYYY-MM' -> [first instant of the month, first instant of the next month)."""
    start = dt.datetime.strptime(period, "%Y-%m")
    nxt = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, nxt


def period_select(spark: SparkSession, data_dir: str, period: str = "2024-07") -> DataFrame:
    """Rows of one calendar month (half-open range, pushed to the scan)."""
    a, b = month_bounds(period)
    return clean_climate_grid(spark, data_dir, where=(F.col("valid_time") >= F.lit(a).cast("timestamp_ntz"))
                              & (F.col("valid_time") < F.lit(b).cast("timestamp_ntz")))


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the clean climate grid in axis order: time, then latitude north to south,
    then longitude west to east.

    ``orderBy`` followed by ``limit`` is planned as a top-k: each partition keeps
    its own first ``n`` rows and only those meet in the final task.
    """
    g = clean_climate_grid(spark, data_dir)
    return g.orderBy(F.col("time"), F.col("latitude").desc(), F.col("longitude")).limit(n)


def lon_box(lon: Column, west: float, east: float) -> Column:
    """Longitude within [west, east], edges included; west > east wraps across 180 degrees."""
    if west <= east:
        return lon.between(west, east)
    return (lon >= west) | (lon <= east)


def stored_lon_box(west: float, east: float, slack: float = 1e-6) -> Column:
    """A superset of ``lon_box`` on longitudes as delivered, in [-180, 180) or [0, 360): plain ranges for the scan."""
    spans = [(west, east)] if west <= east else [(west, 180.0), (-180.0, east)]
    near = [F.col("longitude").between(w + turn - slack, e + turn + slack) for w, e in spans for turn in (0.0, 360.0)]
    return reduce(lambda a, b: a | b, near)


def bbox_select(spark: SparkSession, data_dir: str, south: float = 45.0, north: float = 52.0,
                west: float = -2.0, east: float = 2.0) -> DataFrame:
    """Rows whose cell centre lies in the box, edges included."""
    g = clean_climate_grid(spark, data_dir, where=F.col("latitude").between(south, north) & stored_lon_box(west, east))
    return g.filter(F.col("latitude").between(south, north) & lon_box(F.col("longitude"), west, east))


def coord_match(spark: SparkSession, data_dir: str, lat: float = 51.5, lon: float = -4.0,
                tol: float = 1e-6) -> DataFrame:
    """Time series at one coordinate matched within a tolerance."""
    g = clean_climate_grid(spark, data_dir, where=F.col("latitude").between(lat - tol, lat + tol)
                           & stored_lon_box(lon - tol, lon + tol))
    return (g.filter(F.col("latitude").between(lat - tol, lat + tol)
                     & F.col("longitude").between(lon - tol, lon + tol))
             .select("time", "t2m", "tp"))


def request_subset(spark: SparkSession, data_dir: str, variables: tuple[str, ...] = ("t2m", "tp"),
                   years: tuple[int, ...] = (2024,), months: tuple[int, ...] = (6, 7, 8),
                   area: tuple[float, float, float, float] = (60.0, -10.0, 40.0, 20.0)) -> DataFrame:
    """A download-style request served from the landed table: variables, years, months, N/W/S/E area."""
    north, west, south, east = area
    raw = read_table(spark, data_dir, "land_monthly")
    # Year bounds are a plain range on the stored time column, so the scan prunes by them.
    lo = dt.datetime(min(years), 1, 1)
    hi = dt.datetime(max(years) + 1, 1, 1)
    raw = raw.filter((F.col("valid_time") >= F.lit(lo).cast("timestamp_ntz"))
                     & (F.col("valid_time") < F.lit(hi).cast("timestamp_ntz"))
                     & F.col("latitude").between(south, north))
    raw = H.nan_as_null(raw, CLIMATE_VARS)
    resolved = H.resolve_deliveries(raw, CELL_KEY, [c for c in raw.columns if c not in CELL_KEY],
                                    stored_ranks(spark, data_dir))
    w = F.pmod(F.col("longitude") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return (resolved.filter(F.year("valid_time").isin(*years) & F.month("valid_time").isin(*months)
                            & lon_box(w, west, east))
                    .select("valid_time", "latitude", "longitude", *variables))


def location_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly t2m and tp at the grid cell nearest each named location.

    Per axis, the nearest distinct grid coordinate (ties to the smaller one),
    or the edge value beyond the grid.  Candidates are the lattice neighbours
    of the location's fractional index, matched to the grid's distinct axis
    values by an equi-join on the integer index.
    """
    from gridlake.functions.grid import LAND_GRID as G
    cells = climate_cells(spark, data_dir)
    locs = (read_table(spark, data_dir, "locations")
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("location_id", F.col("latitude").alias("q_lat"),
                    U.wrap_longitude("longitude", 12).alias("q_lon")))

    def nearest(coord: str, idx: str, origin: float, q: str) -> DataFrame:
        axis = cells.select(F.col(idx).alias("i"), F.col(coord).alias("v")).distinct()
        f = (F.col(q) - F.lit(origin)) / F.lit(G.step)
        cand = locs.select("location_id", q, F.explode(F.sequence(F.floor(f).cast("int") - 1,
                                                                  F.ceil(f).cast("int") + 1)).alias("i"))
        j = cand.join(F.broadcast(axis), "i")
        best = F.min_by("v", F.struct(F.round(F.abs(F.col("v") - F.col(q)), 9), F.col("v")))
        near = j.groupBy("location_id").agg(best.alias("near"))
        # Any axis value outside the neighbours is over two steps away, farther than
        # any neighbour, so a found neighbour is the nearest.  With no neighbour (beyond
        # the grid, or in a gap of the axis) the sorted axis (bounded by its length)
        # gives the values on either side.
        listed = axis.agg(F.array_sort(F.collect_list("v"))).scalar()
        below = F.array_max(F.filter("_axis", lambda v: v <= F.col(q)))
        above = F.array_min(F.filter("_axis", lambda v: v >= F.col(q)))
        side = F.when(above.isNull() | (below.isNotNull()
                                        & (F.round(F.col(q) - below, 9) <= F.round(above - F.col(q), 9))), below
                      ).otherwise(above)
        found = locs.join(near, "location_id", "left").withColumn("_axis", F.when(F.col("near").isNull(), listed))
        return found.select("location_id", F.coalesce(F.col("near"), side).alias(coord))

    pick = (nearest("latitude", "iy", G.lat_origin, "q_lat")
            .join(nearest("longitude", "ix", G.lon_origin, "q_lon"), "location_id"))
    # Only the picked cells are resolved: one row per location, counted before it is broadcast.
    pick, n = materialise(pick, "work", "location_cells")
    keep = pick.select(G.iy("latitude").alias("iy"), G.ix("longitude").alias("ix")).distinct()
    g = clean_climate_grid(spark, data_dir, keep_cells=(keep, n)).select("time", "latitude", "longitude", "t2m", "tp")
    return pick.join(g, ["latitude", "longitude"]).select("location_id", "time", "latitude", "longitude",
                                                          "t2m", "tp")


NEAREST_TIME_QUERIES = ("2023-02-14 00:00:00", "2024-06-16 12:00:00", "2030-01-01 00:00:00")


def nearest_time(spark: SparkSession, data_dir: str, instants: tuple[str, ...] = NEAREST_TIME_QUERIES) -> DataFrame:
    """For each instant, the grid slice at the nearest time (ties to the earlier time).

    The grid's distinct times arrive as one sorted array (a scalar subquery,
    bounded by the time axis); each instant picks from it with ``array_min``.
    """
    listed = climate_times(spark, data_dir).agg(F.array_sort(F.collect_set("time"))).scalar()
    q = spark.createDataFrame([(s,) for s in instants], "q string").select(
        F.to_timestamp_ntz("q").alias("query_time"))

    def gap(t: Column) -> Column:
        return F.abs(F.timestamp_diff("MICROSECOND", F.col("query_time"), t))

    scored = F.transform("times", lambda t: F.struct(gap(t).alias("d"), t.alias("time")))
    pick = (q.withColumn("times", listed)
             .select("query_time", F.array_min(scored)["time"].alias("time")).filter(F.col("time").isNotNull()))
    times = [r["time"] for r in pick.select("time").distinct().collect()]  # one per instant at most
    if not times:
        times = [dt.datetime(1, 1, 1)]
    g = clean_climate_grid(spark, data_dir, where=F.col("valid_time").isin(
        [F.lit(t).cast("timestamp_ntz") for t in times])).select("time", "latitude", "longitude", "t2m")
    return F.broadcast(pick).join(g, "time").select("query_time", "time", "latitude", "longitude", "t2m")


def merge_variable_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and model output side by side on (time, latitude, longitude), full outer."""
    keys = ["time", "latitude", "longitude"]
    pop = clean_population_grid(spark, data_dir)
    mod = model_grid(spark, data_dir)
    return pop.join(mod, keys, "full").select(*keys, "total_population", "R0")


def temporal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: mean, population standard deviation and count of t2m over all times."""
    g = clean_climate_grid(spark, data_dir)
    return g.groupBy("latitude", "longitude").agg(
        F.avg("t2m").alias("t2m_mean"), F.stddev_pop("t2m").alias("t2m_std"), F.count("t2m").alias("n"))


def seasonal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and meteorological season (years pooled): mean t2m."""
    g = clean_climate_grid(spark, data_dir)
    return g.groupBy("latitude", "longitude", U.season("time").alias("season")).agg(F.avg("t2m").alias("t2m"))


def grid_columns() -> list[str]:
    return list(GRID_COLUMNS)


# DuckDB statements of the selections, on top of the clean climate grid.

ORDERED_PREVIEW_SQL = CLEAN_CLIMATE_CTE + """
SELECT * FROM grid ORDER BY time, latitude DESC, longitude LIMIT 20"""

PERIOD_SELECT_SQL = CLEAN_CLIMATE_CTE + """
SELECT * FROM grid WHERE time >= TIMESTAMP '2024-07-01' AND time < TIMESTAMP '2024-08-01'"""

BBOX_SELECT_SQL = CLEAN_CLIMATE_CTE + """
SELECT * FROM grid WHERE latitude BETWEEN 45 AND 52 AND longitude BETWEEN -2 AND 2"""

COORD_MATCH_SQL = CLEAN_CLIMATE_CTE + """
SELECT time, t2m, tp FROM grid
WHERE abs(latitude - 51.5) <= 1e-6 AND abs(longitude + 4.0) <= 1e-6"""

TEMPORAL_STATS_SQL = CLEAN_CLIMATE_CTE + """
SELECT latitude, longitude, avg(t2m) AS t2m_mean, stddev_pop(t2m) AS t2m_std, count(t2m) AS n
FROM grid GROUP BY latitude, longitude"""

SEASONAL_MEAN_SQL = CLEAN_CLIMATE_CTE + """
SELECT latitude, longitude,
       CASE WHEN month(time) IN (12, 1, 2) THEN 'DJF' WHEN month(time) IN (3, 4, 5) THEN 'MAM'
            WHEN month(time) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season,
       avg(t2m) AS t2m
FROM grid GROUP BY ALL"""

REQUEST_SUBSET_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY valid_time, latitude, longitude
                               ORDER BY (expver = '0001') DESC, ingested_at DESC, source_file DESC) AS rn
  FROM land_monthly)
SELECT valid_time, latitude, longitude,
       CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS t2m,
       CASE WHEN isnan(tp) THEN NULL ELSE tp END AS tp
FROM ranked
WHERE rn = 1 AND year(valid_time) = 2024 AND month(valid_time) IN (6, 7, 8)
  AND latitude BETWEEN 40 AND 60
  AND (CASE WHEN (longitude + 180) % 360 < 0 THEN (longitude + 180) % 360 + 360
            ELSE (longitude + 180) % 360 END - 180) BETWEEN -10 AND 20"""

NEAREST_TIME_SQL = CLEAN_CLIMATE_CTE + """,
q AS (SELECT * FROM (VALUES (TIMESTAMP '2023-02-14 00:00:00'), (TIMESTAMP '2024-06-16 12:00:00'),
                            (TIMESTAMP '2030-01-01 00:00:00')) v(query_time)),
t AS (SELECT DISTINCT time FROM grid),
pick AS (SELECT query_time, arg_min(time, (abs(epoch_us(time) - epoch_us(query_time)), time)) AS time
         FROM q, t GROUP BY query_time)
SELECT query_time, grid.time, latitude, longitude, t2m FROM pick JOIN grid USING (time)"""

MERGE_VARIABLE_GRIDS_SQL = """
WITH pop AS (
  SELECT time, lat AS latitude, lon AS longitude,
         CASE WHEN isnan(total_population) THEN NULL ELSE total_population END AS total_population
  FROM population_annual
  WHERE time >= TIMESTAMP '2016-01-01 00:00:00' AND time <= TIMESTAMP '2017-12-31 00:00:00'),
slabs AS (SELECT DISTINCT * FROM model_slabs WHERE nx > 0 AND len("values") > 0 AND len("values") % nx = 0),
idx AS (SELECT *, unnest(generate_series(1, len("values"))) AS i FROM slabs),
cells AS (
  SELECT time, round(lat0 + ((i - 1) // nx) * dlat, 4) AS latitude, round(lon0 + ((i - 1) % nx) * dlon, 4) AS longitude,
         CASE WHEN isnan("values"[i]) THEN NULL ELSE "values"[i] END AS v
  FROM idx WHERE variable = 'R0'),
model AS (SELECT time, latitude, longitude, max(v) AS R0 FROM cells GROUP BY ALL)
SELECT time, latitude, longitude, pop.total_population, model.R0
FROM pop FULL OUTER JOIN model USING (time, latitude, longitude)"""
