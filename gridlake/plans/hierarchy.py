"""The region hierarchy implied by the ids, and region selections.

A NUTS-style id is a country code plus one character per level, so the level
is ``length - 2`` and the parent drops the last character.  Everything here
is a handful of aggregates and self-joins on the id column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import geometry as G
from gridlake.operators import regions as R
from gridlake.session import new_version, job_path
from gridlake.sources import sinks
from gridlake.sources.tables import read_table


def _parent(id_col: str = "NUTS_ID"):
    return F.expr(f"substring({id_col}, 1, length({id_col}) - 1)")


def region_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, normalised region table written as Parquet for later spatial work."""
    regions = R.load_regions(read_table(spark, data_dir, "nuts_regions", check_nonempty=True))
    path = new_version(job_path(spark, data_dir, "lake", "silver", "regions"))
    sinks.write_parquet(regions, path)
    return spark.read.parquet(path)


def region_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box per country over every vertex of every region and level."""
    b = G.bounds("geometry")
    per_region = read_table(spark, data_dir, "nuts_regions").select("CNTR_CODE", *[c.alias(k) for k, c in b.items()])
    return per_region.groupBy("CNTR_CODE").agg(F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
                                               F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"))


def region_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions per level, orphans (parent id absent) and ids deeper than level 3."""
    ids = read_table(spark, data_dir, "nuts_regions").select("NUTS_ID").distinct()
    nodes = ids.select("NUTS_ID", (F.length("NUTS_ID") - 2).alias("level"), _parent().alias("parent"))
    parents = ids.select(F.col("NUTS_ID").alias("parent"), F.lit(True).alias("found"))
    j = nodes.join(parents, "parent", "left")
    orphan = (F.col("level") >= 1) & F.col("found").isNull()
    return j.groupBy("level").agg(
        F.count(F.lit(1)).alias("n_regions"), F.count_if(orphan).alias("n_orphans"),
        F.when(F.first("level") > 3, F.count(F.lit(1))).otherwise(F.lit(0)).cast("bigint").alias("deeper_than_3")
    ).select(F.col("level").cast("int"), "n_regions", "n_orphans", "deeper_than_3")


def region_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that are nobody's parent, flagging leaves above the finest level (3)."""
    ids = read_table(spark, data_dir, "nuts_regions").select("NUTS_ID")
    parents = ids.select(_parent().alias("NUTS_ID")).distinct()
    leaves = ids.join(parents, "NUTS_ID", "left_anti")
    level = (F.length("NUTS_ID") - 2).cast("int")
    return leaves.select("NUTS_ID", level.alias("level"), (level < 3).alias("above_finest"))


def region_subtree(spark: SparkSession, data_dir: str, name: str = "Centrum") -> DataFrame:
    """The top-most region named exactly ``name`` and all its descendants."""
    regions = read_table(spark, data_dir, "nuts_regions").select("NUTS_ID", "LEVL_CODE", "NAME_LATN")
    top = (regions.filter(F.col("NAME_LATN") == F.lit(name))
                  .agg(F.min_by("NUTS_ID", F.struct(F.length("NUTS_ID"), F.col("NUTS_ID"))).alias("top")))
    # One id at most: a broadcast prefix join.
    return regions.join(F.broadcast(top.filter(F.col("top").isNotNull())),
                        F.col("NUTS_ID").startswith(F.col("top"))).select("NUTS_ID", "LEVL_CODE", "NAME_LATN")


def region_select(spark: SparkSession, data_dir: str, prefix: str = "XC", level: int = 2) -> DataFrame:
    """Regions whose id starts with ``prefix`` (case-sensitive) at ``level``."""
    regions = read_table(spark, data_dir, "nuts_regions")
    return (regions.filter(F.col("NUTS_ID").startswith(prefix) & (F.col("LEVL_CODE") == level))
                   .select("NUTS_ID", "LEVL_CODE", "CNTR_CODE", "NAME_LATN"))


# DuckDB statements of the hierarchy queries over the raw table ``nuts_regions``.
REGION_SELECT_SQL = """
SELECT NUTS_ID, LEVL_CODE, CNTR_CODE, NAME_LATN FROM nuts_regions
WHERE starts_with(NUTS_ID, 'XC') AND LEVL_CODE = 2"""

REGION_TREE_SQL = """
WITH n AS (SELECT NUTS_ID, length(NUTS_ID) - 2 AS level, NUTS_ID[1:length(NUTS_ID) - 1] AS parent
           FROM nuts_regions)
SELECT CAST(level AS INTEGER) AS level, count(*) AS n_regions,
       count(*) FILTER (WHERE level >= 1 AND parent NOT IN (SELECT NUTS_ID FROM nuts_regions)) AS n_orphans,
       CASE WHEN level > 3 THEN count(*) ELSE 0 END AS deeper_than_3
FROM n GROUP BY level"""

REGION_LEAVES_SQL = """
SELECT NUTS_ID, CAST(length(NUTS_ID) - 2 AS INTEGER) AS level, length(NUTS_ID) - 2 < 3 AS above_finest
FROM nuts_regions
WHERE NUTS_ID NOT IN (SELECT NUTS_ID[1:length(NUTS_ID) - 1] FROM nuts_regions)"""

REGION_SUBTREE_SQL = """
WITH top AS (SELECT arg_min(NUTS_ID, (length(NUTS_ID), NUTS_ID)) AS id FROM nuts_regions
             WHERE NAME_LATN = 'Centrum')
SELECT NUTS_ID, LEVL_CODE, NAME_LATN FROM nuts_regions, top
WHERE top.id IS NOT NULL AND starts_with(NUTS_ID, top.id)"""

REGION_BOUNDS_SQL = """
WITH v AS (SELECT CNTR_CODE, unnest(flatten(flatten(geometry))) AS p FROM nuts_regions)
SELECT CNTR_CODE, min(p.x) AS min_x, min(p.y) AS min_y, max(p.x) AS max_x, max(p.y) AS max_y
FROM v GROUP BY CNTR_CODE"""
