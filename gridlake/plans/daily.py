"""Daily precipitation from hourly accumulated readings.

The hourly product accumulates precipitation from 00:00 of each day, and the
00:00 reading closes the previous day.  So the total of day D is simply the
reading at 00:00 of D + 1: a filter on midnight readings, a one-day shift and
no sum over hours.  The date range is translated to the stored time column
(shifted by a day) so it reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions import units as U
from gridlake.functions.grid import LAND_GRID
from gridlake.operators import panel as P
from gridlake.operators import zonal as Z
from gridlake.operators.harmonise import parse_date
from gridlake.session import new_version, job_path
from gridlake.sources import sinks
from gridlake.sources.tables import read_table


def daily_totals(hourly: DataFrame, start: str | None = None, end: str | None = None,
                 time: str = "valid_time") -> DataFrame:
    """``time, latitude, longitude, tp``: day D's total from the 00:00 reading of D + 1.

    Identical repeated readings count once.  Days without a closing reading
    give no row.
    """
    a, b = parse_date(start), parse_date(end)
    if a is not None and b is not None and a > b:
        raise ValueError("start date is after end date")
    t = F.col(time)
    cond = (F.hour(t) == 0) & (F.minute(t) == 0) & (F.second(t) == 0)
    if a is not None:
        cond = cond & (t >= F.lit(a + dt.timedelta(days=1)).cast("timestamp_ntz"))
    if b is not None:
        cond = cond & (t <= F.lit(b + dt.timedelta(days=1)).cast("timestamp_ntz"))
    closing = hourly.filter(cond).select(t.alias("t"), "latitude", "longitude", U.nan_to_null("tp").alias("tp"))
    closing = closing.dropDuplicates(["t", "latitude", "longitude"])
    return closing.select((F.col("t") - F.expr("INTERVAL 1 DAY")).alias("time"), "latitude", "longitude", "tp")


def daily_precip_from_accumulated(spark: SparkSession, data_dir: str, start: str = "2024-12-29",
                                  end: str = "2025-01-02") -> DataFrame:
    """Daily totals per cell for a date range, written as Parquet."""
    daily = daily_totals(read_table(spark, data_dir, "land_hourly_tp", check_nonempty=True), start, end)
    path = new_version(job_path(spark, data_dir, "lake", "silver", "daily_tp"))
    sinks.write_parquet(daily, path)
    return spark.read.parquet(path)


def hourly_amounts(hourly: DataFrame) -> DataFrame:
    """``time, latitude, longitude, tp``: what fell in the hour before each reading.

    Readings accumulate from 00:00, so the one at 01:00 stands for itself and
    any other loses the reading an hour before; without that, the amount is
    null.  Repeated readings count once.  All rows of a cell and day, which the
    00:00 reading closes, share one shuffle.
    """
    day = F.to_date(F.col("valid_time") - F.expr("INTERVAL 1 HOUR"))
    readings = (hourly.select("valid_time", "latitude", "longitude", U.nan_to_null("tp").alias("tp"), day.alias("day"))
                      .repartition("latitude", "longitude", "day")
                      .dropDuplicates(["latitude", "longitude", "day", "valid_time"]))
    before = Window.partitionBy("latitude", "longitude", "day").orderBy("valid_time")
    follows = F.lag("valid_time").over(before) == F.col("valid_time") - F.expr("INTERVAL 1 HOUR")
    amount = F.when(F.hour("valid_time") == 1, F.col("tp")).when(follows, F.col("tp") - F.lag("tp").over(before))
    return readings.select(F.col("valid_time").alias("time"), "latitude", "longitude", amount.alias("tp"))


def hourly_precip_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation of each single hour per cell, in metres."""
    return hourly_amounts(read_table(spark, data_dir, "land_hourly_tp"))


def regional_daily_precip(spark: SparkSession, data_dir: str, start: str = "2024-12-29",
                          end: str = "2025-01-02") -> DataFrame:
    """Coverage-weighted daily precipitation per region (mm) and the covered cell count."""
    from gridlake.plans.zonal import RegionJob
    daily = daily_totals(read_table(spark, data_dir, "land_hourly_tp"), start, end)
    daily = LAND_GRID.with_index(daily.withColumn("longitude", U.wrap_longitude("longitude")))
    from gridlake.plans.zonal import index_extent
    job = RegionJob(spark, data_dir)
    w, n = job.weights(LAND_GRID, index_extent(daily, LAND_GRID))
    j = daily.filter(F.col("tp").isNotNull()).join(Z.sized_broadcast(w, n), ["iy", "ix"])
    agg = j.groupBy("region_id", "time").agg(
        (F.lit(1000.0) * F.try_divide(F.sum(F.col("weight") * F.col("tp")), F.sum("weight"))).alias("tp_mm"),
        F.sum("weight").alias("covered"))
    dense = P.dense_keys(job.ids(), P.distinct_times(daily))
    out = dense.join(agg, ["region_id", "time"], "left").withColumn("covered", F.coalesce("covered", F.lit(0.0)))
    return out.select(F.col("region_id").alias("NUTS_ID"), "time", "tp_mm", "covered")


# DuckDB statement of the daily totals for 2024-12-29 .. 2025-01-02.
DAILY_PRECIP_SQL = """
SELECT DISTINCT valid_time - INTERVAL 1 DAY AS time, latitude, longitude,
       CASE WHEN isnan(tp) THEN NULL ELSE tp END AS tp
FROM land_hourly_tp
WHERE hour(valid_time) = 0 AND minute(valid_time) = 0 AND second(valid_time) = 0
  AND valid_time >= TIMESTAMP '2024-12-30' AND valid_time <= TIMESTAMP '2025-01-03'"""


# DuckDB statement of the hourly amounts: each reading less the same cell's reading an hour before.
HOURLY_AMOUNTS_SQL = """
WITH r AS (SELECT DISTINCT valid_time, latitude, longitude, CASE WHEN isnan(tp) THEN NULL ELSE tp END AS tp
           FROM land_hourly_tp)
SELECT a.valid_time AS time, a.latitude, a.longitude,
       CASE WHEN hour(a.valid_time) = 1 THEN a.tp ELSE a.tp - b.tp END AS tp
FROM r a LEFT JOIN r b ON b.latitude = a.latitude AND b.longitude = a.longitude
                      AND b.valid_time = a.valid_time - INTERVAL 1 HOUR"""
