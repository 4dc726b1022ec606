"""The climate grid and its regional values as they were known at any past moment.

Deliveries land over months and replace each other.  What was known at an
instant follows from the rows that had landed by then, under the same rules as
the clean grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions import units as U
from gridlake.functions.grid import LAND_GRID
from gridlake.operators import zonal as Z
from gridlake.plans.zonal import CLIMATE_STATS, RegionJob, index_extent
from gridlake.session import job_path, materialise, new_version
from gridlake.sources import months
from gridlake.sources.tables import read_table
from gridlake.streaming.lake import best_deliveries, harmonised_rows

DELIVERED = ["land_monthly", "land_reissues"]


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the monthly files and of the late re-issues."""
    monthly, late = (read_table(spark, data_dir, t) for t in DELIVERED)
    return monthly.unionByName(late)


def month_versions(rows: DataFrame) -> DataFrame:
    """Every version of every month: all cells known after each delivery for that month.

    ``rows`` are harmonised rows; the result has ``month`` and ``since``, the
    moment of the delivery.  A month sees a few deliveries, so a cell is copied
    a few times.
    """
    rows = rows.withColumn("month", F.date_format("time", "yyyy-MM"))
    # Broadcast, so that the cells of a month aren't brought together in one task.
    landed, n = materialise(rows.groupBy("month").agg(F.collect_set("ingested_at").alias("landed")), "work", "landed")
    known = rows.join(Z.sized_broadcast(landed, n), "month").withColumn("since", F.explode(F.filter("landed", lambda t: t >= F.col("ingested_at"))))
    return best_deliveries(known, ["month", "since", "time", "latitude", "longitude"])


def stored_grid_cleanup(spark: SparkSession, data_dir: str, keep_since: dt.datetime = dt.datetime(2025, 3, 10)) -> DataFrame:
    """Store the climate grid with all versions of its months, then remove those that nobody needs any more.

    A version goes when its month had a newer one by ``keep_since``; from that
    moment on the grid can still be read as it stood at any time.  Returns one
    row per version with its number of cells and whether it was kept.
    """
    table = new_version(job_path(spark, data_dir, "lake", "silver", "climate_history"))
    known = month_versions(harmonised_rows(_delivered(spark, data_dir)))
    months.write_months(known, table, F.col("since"))
    sizes, found = months.sizes(spark, table), months.versions(spark, table)
    months.clean_up(spark, table, keep_since)
    kept = set(months.versions(spark, table))
    latest = {v.month: v for v in found}
    report = [(dt.datetime.strptime(v.month, "%Y-%m"), v.since, sizes[v.folder], latest[v.month] == v, v in kept) for v in found]
    return spark.createDataFrame(report, "time timestamp_ntz, version_at timestamp_ntz, n_cells long, is_latest boolean, kept boolean")


def cell_versions(rows: DataFrame) -> DataFrame:
    """What was known of each cell and month, and when: ``valid_from`` to ``valid_to`` (null: still valid).

    A version begins with the cell's first row, or when a delivery changes its
    temperature or precipitation.
    """
    cell = ["time", "iy", "ix"]
    rank = F.struct((F.col("expver") == "0001").alias("final"), "ingested_at", "source_file", *CLIMATE_STATS)
    landed = LAND_GRID.with_index(rows).groupBy(*cell, "ingested_at").agg(F.max(rank).alias("best"))
    order = Window.partitionBy(*cell).orderBy("ingested_at")
    known = landed.withColumn("best", F.max("best").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    known = known.select(*cell, F.col("ingested_at").alias("valid_from"), F.struct(*[f"best.{v}" for v in CLIMATE_STATS]).alias("v"))
    known = known.withColumn("old", F.lag("v").over(Window.partitionBy(*cell).orderBy("valid_from")))
    same = F.col("old").isNotNull()
    for v in CLIMATE_STATS:
        same &= F.col("v")[v].eqNullSafe(F.col("old")[v])
    return (known.filter(~same).withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*cell).orderBy("valid_from")))
                 .select(*cell, "valid_from", "valid_to", *[F.col("v")[v].alias(v) for v in CLIMATE_STATS]))


def panel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional temperature and precipitation as they were known at any moment.

    One row per region, month and version.  A version begins when a delivery
    adds or changes a covered cell, and holds until the next.
    """
    raw = _delivered(spark, data_dir)
    extent = index_extent(raw.select("latitude", U.wrap_longitude("longitude").alias("longitude")), LAND_GRID)
    weights, n = RegionJob(spark, data_dir).weights(LAND_GRID, extent)
    cells, _ = materialise(cell_versions(harmonised_rows(raw)), "work", "cell-versions")
    covered = Z.weighted_join(cells, weights, n)
    key = ["region_id", "time"]
    starts, size = materialise(covered.groupBy(*key).agg(F.collect_set("valid_from").alias("starts")), "work", "panel-versions")
    valid = lambda t: (t >= F.col("valid_from")) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    known = covered.join(Z.sized_broadcast(starts, size), key).withColumn("start", F.explode(F.filter("starts", valid)))
    panel = known.groupBy(*key, "start").agg(*[Z.weighted_reducers(v, how) for v, how in CLIMATE_STATS.items()])
    following = F.lead("start").over(Window.partitionBy(*key).orderBy("start"))
    return panel.select(F.col("region_id").alias("NUTS_ID"), "time", F.col("start").alias("valid_from"),
                        following.alias("valid_to"), *CLIMATE_STATS)
