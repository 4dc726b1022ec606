"""Model output grid: dense slabs flattened into cell rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import slabs as S
from gridlake.session import new_version, job_path
from gridlake.sources import sinks
from gridlake.sources.tables import read_table


def slab_variables(slabs: DataFrame) -> list[str]:
    """Distinct variable names of the slabs (a handful; the only value brought to the driver)."""
    return sorted(r[0] for r in slabs.select("variable").distinct().collect())


def model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell grid of the model output: ``time, latitude, longitude`` and one column per variable."""
    good, _ = S.split_slabs(read_table(spark, data_dir, "model_slabs"))
    return S.pivot_variables(S.slab_cells(good), slab_variables(good))


def ingest_model_slabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the slabs, quarantine malformed ones to a side table, write the cell grid."""
    slabs = read_table(spark, data_dir, "model_slabs", check_nonempty=True)
    good, bad = S.split_slabs(slabs)
    bad.withColumn("reason", F.lit("length is not a positive multiple of nx")) \
       .write.mode("overwrite").parquet(new_version(job_path(spark, data_dir, "lake", "quarantine", "model_slabs")))
    grid = S.pivot_variables(S.slab_cells(good), slab_variables(good))
    out = new_version(job_path(spark, data_dir, "lake", "silver", "model"))
    sinks.write_parquet(grid, out)
    return spark.read.parquet(out)
