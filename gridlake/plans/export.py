"""Exports of the clean grids for tools that read arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.grid import LAND_GRID
from gridlake.operators.slabs import cells_to_slabs
from gridlake.plans.climate import CLIMATE_VARS, clean_climate_grid
from gridlake.plans.zonal import climate_extent
from gridlake.session import job_path, new_version
from gridlake.sources import sinks


def export_grid_slabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean climate grid as one array per variable, time and latitude, written as Parquet."""
    _, _, first, last = climate_extent(spark, data_dir)
    slabs = cells_to_slabs(clean_climate_grid(spark, data_dir), LAND_GRID, first, last, CLIMATE_VARS)
    path = new_version(job_path(spark, data_dir, "lake", "export", "climate_slabs"))
    sinks.write_parquet(slabs, path)
    return spark.read.parquet(path)
