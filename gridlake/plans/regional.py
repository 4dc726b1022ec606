"""Questions about regions answered from their monthly values: anomalies, typical values, seasons and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.grid import HALF_DEGREE_GRID, LAND_GRID
from gridlake.operators import harmonise as H
from gridlake.operators import panel as P
from gridlake.operators import zonal as Z
from gridlake.operators.fill import fill_from_neighbours
from gridlake.plans.climate import clean_climate_grid, population_for_year
from gridlake.plans.model import model_grid
from gridlake.plans.regrid import climate_cells, climate_times
from gridlake.plans.relations import regions_touching
from gridlake.plans.zonal import (CLIMATE_STATS, MODEL_STATS, PanelGrid, RegionJob, climate_extent, index_extent, merged_panel,
                                  panel_frame, write_panel)
from gridlake.session import materialise, reusable
from gridlake.sources.tables import read_table


def regional_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and precipitation of each region and month against the mean of the same calendar month.

    ``t2m_anomaly`` is the difference from that normal, ``tp_percent`` the
    share of it, and ``n_years`` the number of temperatures in the normal.
    """
    panel = panel_frame(spark, data_dir, climate_only=True)
    same_month = Window.partitionBy("NUTS_ID", F.month("time"))
    normal = panel.withColumns({"t2m_normal": F.avg("t2m").over(same_month), "tp_normal": F.avg("tp").over(same_month),
                                "n_years": F.count("t2m").over(same_month)})
    return normal.select(
        "NUTS_ID", "time", "t2m", "t2m_normal", (F.col("t2m") - F.col("t2m_normal")).alias("t2m_anomaly"),
        "tp", "tp_normal", F.when(F.col("tp_normal") > 0, 100 * F.col("tp") / F.col("tp_normal")).alias("tp_percent"),
        "n_years")


def weighted_median_by_level(values: DataFrame, levels: DataFrame, times: DataFrame) -> DataFrame:
    """Weighted median of ``v`` with weights ``w`` per ``LEVL_CODE`` and ``time``.

    It is the least value at or below which half of the weight lies; equal
    values pool their weights.  A level has at most as many rows as regions.
    """
    level = Window.partitionBy("LEVL_CODE", "time")
    up_to = level.orderBy("v").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    half = F.sum("w").over(up_to) >= F.sum("w").over(level) / 2 * (1 - 1e-9)
    found = (values.withColumn("high", half).groupBy("LEVL_CODE", "time")
                   .agg(F.min(F.when(F.col("high"), F.col("v"))).alias("t2m_median"), F.count("*").alias("n_regions")))
    return (P.dense_keys(levels, times, "LEVL_CODE").join(found, ["LEVL_CODE", "time"], "left")
             .select("LEVL_CODE", "time", "t2m_median", F.coalesce("n_regions", F.lit(0)).alias("n_regions")))


def zonal_weighted_median_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median regional temperature per region level and month, each region weighing its covered cells."""
    job, ext = RegionJob(spark, data_dir), climate_extent(spark, data_dir)
    w, n = job.weights(LAND_GRID, ext)
    cells = clean_climate_grid(spark, data_dir, keep_cells=job.used_cells("weights", LAND_GRID, ext))
    cells = LAND_GRID.with_index(cells.filter("t2m is not null"))
    weight = F.sum("weight")
    values = (Z.weighted_join(cells, w, n).groupBy(F.col("region_id").alias("NUTS_ID"), "time")
               .agg((F.sum(F.col("weight") * F.col("t2m")) / weight).alias("v"), weight.alias("w")))
    levels = job.raw().select("NUTS_ID", "LEVL_CODE")
    return weighted_median_by_level(values.join(levels, "NUTS_ID"), levels, climate_times(spark, data_dir))


def seasons_above(monthly: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Longest runs of consecutive months of a region whose ``R0`` exceeds ``threshold``.

    ``monthly`` has ``NUTS_ID, time, R0, people``.  Within a run, the month
    number less the row number stays the same.  Ties for the peak go to the
    earliest month.
    """
    month = F.year("time") * 12 + F.month("time")
    run = month - F.row_number().over(Window.partitionBy("NUTS_ID").orderBy("time"))
    peak = F.max_by(F.struct("time", "R0", "people"), F.struct(F.col("R0"), -month)).alias("peak")
    return (monthly.filter(F.col("R0") > threshold).withColumn("run", run).groupBy("NUTS_ID", "run")
                   .agg(F.min("time").alias("season_start"), F.max("time").alias("season_end"),
                        F.count("*").alias("n_months"), peak)
                   .select("NUTS_ID", "season_start", "season_end", "n_months", F.col("peak.time").alias("peak_time"),
                           F.col("peak.R0").alias("peak_r0"), F.col("peak.people").alias("people_exposed")))


def transmission_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months in which a region's reproduction number exceeds 1, with the people exposed at the peak.

    Exposed are those in cells whose own number exceeds 1.  People are joined
    to the weights table first, so one pass over the grid gives both values.
    """
    cells = HALF_DEGREE_GRID.with_index(model_grid(spark, data_dir))
    w, n = RegionJob(spark, data_dir).weights(HALF_DEGREE_GRID, index_extent(cells, HALF_DEGREE_GRID))
    people = (HALF_DEGREE_GRID.with_index(population_for_year(spark, data_dir, 2017))
              .groupBy("iy", "ix").agg(F.max("total_population").alias("p")))
    w = w.join(people, ["iy", "ix"], "left").withColumn("people", F.col("weight") * F.coalesce("p", F.lit(0.0)))
    exposed = F.coalesce(F.sum(F.when(F.col("R0") > 1, F.col("people"))), F.lit(0.0))
    monthly = (Z.weighted_join(cells, w, n).groupBy(F.col("region_id").alias("NUTS_ID"), "time")
                .agg(Z.weighted_reducers("R0", "mean"), exposed.alias("people")))
    return seasons_above(monthly)


def gap_free_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperature of every region that the climate grid reaches, missing cells filled from their neighbours.

    Coastal regions often cover sea cells only, which have no temperature;
    disease models would drop them.  ``filled`` is the share of a region's
    covered area whose temperature was filled.  Written as Parquet.
    """
    job, ext = RegionJob(spark, data_dir), climate_extent(spark, data_dir)
    times = climate_times(spark, data_dir)
    given = (LAND_GRID.with_index(clean_climate_grid(spark, data_dir)).filter("t2m is not null")
                      .select("time", "iy", "ix", F.col("t2m").alias("value")))
    # Cells that a month lacks are empty then, so every cell is listed for every month.
    listed = (P.dense_keys(climate_cells(spark, data_dir).select(F.struct("iy", "ix").alias("cell")), times, "cell")
               .select("time", "cell.iy", "cell.ix", F.lit(None).cast("double").alias("value")))
    cells, _ = materialise(given.unionByName(listed), "work", "cells-to-fill")
    filled = fill_from_neighbours(cells, LAND_GRID)
    cells = cells.filter("value is not null").withColumn("new", F.lit(0.0)).unionByName(filled.withColumn("new", F.lit(1.0)))
    w, n = job.weights(LAND_GRID, ext)
    found = Z.zonal_weighted(cells, w, {"value": "mean", "new": "mean"}, n_weights=n)
    panel = P.dense_keys(job.ids(), times).join(found, ["region_id", "time"], "left").select(
        F.col("region_id").alias("NUTS_ID"), "time", F.col("value").alias("t2m"), F.col("new").alias("filled"))
    return write_panel(spark, data_dir, panel, "gap_free_panel")


def latest_population(population: DataFrame, times: DataFrame) -> DataFrame:
    """``time, counted``: for each time the latest one of ``population`` that isn't after it, null if there is none."""
    counts = population.agg(F.array_sort(F.collect_set("time"))).scalar()
    return (times.select("time", F.explode_outer(counts).alias("counted")).groupBy("time")
                 .agg(F.max(F.when(F.col("counted") <= F.col("time"), F.col("counted"))).alias("counted")))


def with_earlier_months(panel: DataFrame, variables: list[str], months: int = 3) -> DataFrame:
    """Adds ``<variable>_lag<k>``, a region's value k calendar months earlier; null if there is no such month."""
    by_month = Window.partitionBy("NUTS_ID").orderBy(F.year("time") * 12 + F.month("time"))
    return panel.withColumns({f"{v}_lag{k}": F.max(v).over(by_month.rangeBetween(-k, -k))
                              for v in variables for k in range(1, months + 1)})


def neighbour_means(panel: DataFrame, neighbours: DataFrame, variable: str) -> DataFrame:
    """``NUTS_ID, time, value``: plain mean of the non-null values of a region's neighbours.

    ``neighbours`` has one row ``a_id, b_id`` per pair of regions.
    """
    both = neighbours.select("a_id", "b_id").unionByName(neighbours.select(F.col("b_id").alias("a_id"), F.col("a_id").alias("b_id")))
    values = panel.filter(F.col(variable).isNotNull()).select(F.col("NUTS_ID").alias("b_id"), "time", variable)
    return both.join(values, "b_id").groupBy(F.col("a_id").alias("NUTS_ID"), "time").agg(F.avg(variable).alias("value"))


def model_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input table of disease models: climate, its last three months, the neighbours' transmission and the population.

    One row per region and month of the climate grid; nothing in it comes from
    later months.  Neighbours are touching regions of the same level, and the
    population is that of the latest count.  Written as Parquet.
    """
    job, ext = RegionJob(spark, data_dir), climate_extent(spark, data_dir)
    times = climate_times(spark, data_dir)
    climate = clean_climate_grid(spark, data_dir, keep_cells=job.used_cells("weights", LAND_GRID, ext))
    model = model_grid(spark, data_dir).join(F.broadcast(times), "time", "left_semi")
    panel = merged_panel(job, [PanelGrid(climate, LAND_GRID, CLIMATE_STATS, times, ext),
                               PanelGrid(model, HALF_DEGREE_GRID, MODEL_STATS)])
    panel = with_earlier_months(panel, ["t2m", "tp"])

    levels = job.raw().select("NUTS_ID", "LEVL_CODE")
    level = lambda side: levels.select(F.col("NUTS_ID").alias(side), "LEVL_CODE")
    touching, _ = reusable(spark, "touching", job.key, lambda: regions_touching(spark, data_dir))
    neighbours = touching.join(level("a_id"), "a_id").join(level("b_id"), ["b_id", "LEVL_CODE"])
    nearby = neighbour_means(panel, neighbours, "R0").withColumnRenamed("value", "r0_neighbours")

    people = H.nan_as_null(read_table(spark, data_dir, "population_annual"), ["total_population"]).select(
        "time", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "total_population")
    counted = latest_population(people, times)
    people = HALF_DEGREE_GRID.with_index(people.join(F.broadcast(counted.select(F.col("counted").alias("time")).distinct()), "time"))
    w, n = job.weights(HALF_DEGREE_GRID, index_extent(people, HALF_DEGREE_GRID))
    people = Z.zonal_weighted(people, w, {"total_population": "sum"}, n_weights=n)
    people = people.select(F.col("region_id").alias("NUTS_ID"), F.col("time").alias("counted"), "total_population")
    population = F.when(F.col("counted").isNotNull(), F.coalesce("total_population", F.lit(0.0)))
    panel = (panel.join(nearby, ["NUTS_ID", "time"], "left").join(F.broadcast(counted), "time")
                  .join(people, ["NUTS_ID", "counted"], "left")
                  .select("NUTS_ID", "time", "t2m", "tp", "R0", *[f"{v}_lag{k}" for v in ("t2m", "tp") for k in (1, 2, 3)],
                          "r0_neighbours", F.year("counted").alias("population_year"), population.alias("population")))
    return write_panel(spark, data_dir, panel, "model_feature_panel")
