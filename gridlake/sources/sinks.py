"""Writers: Parquet outputs and the run manifest."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("steps", T.ArrayType(T.StringType())),
    T.StructField("time_min", T.TimestampNTZType()),
    T.StructField("time_max", T.TimestampNTZType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("settings", T.MapType(T.StringType(), T.StringType())),
    T.StructField("created_at", T.TimestampNTZType()),
])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what is there."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_grid_by_year(df: DataFrame, path: str, time: str = "time") -> DataFrame:
    """Write a grid partitioned by year of ``time``; return the stored grid.

    Each task sorts its rows by year, time and coordinates (Spark sorts by the
    partition column for such a write anyway), so it writes one year after the
    other and every Parquet row group covers a narrow span of time and
    latitude: later range filters on those columns skip whole row groups.
    """
    cols = df.columns
    order = ["year", time] + [c for c in ("latitude", "longitude") if c in cols]
    write_parquet(df.withColumn("year", F.year(time)), path, ["year"], sort_within=order)
    spark = df.sparkSession
    return spark.read.parquet(path).select(*cols)


def manifest_row(grid: DataFrame, dataset: str, steps: list[str], settings: dict,
                 time: str = "time") -> DataFrame:
    """One manifest row for ``grid``: time span and row count in one aggregate."""
    settings_map = F.create_map(*[x for k, v in settings.items()
                                  for x in (F.lit(k), F.lit(json.dumps(v)))]) if settings else \
        F.create_map().cast("map<string,string>")
    return grid.agg(
        F.min(time).alias("time_min"), F.max(time).alias("time_max"), F.count(F.lit(1)).alias("row_count"),
    ).select(
        F.lit(dataset).alias("dataset"),
        F.array(*[F.lit(s) for s in steps]).cast("array<string>").alias("steps"),
        F.col("time_min").cast("timestamp_ntz").alias("time_min"),
        F.col("time_max").cast("timestamp_ntz").alias("time_max"),
        F.col("row_count").cast("bigint").alias("row_count"),
        settings_map.alias("settings"),
        F.localtimestamp().alias("created_at"),
    )


def append_manifest(spark: SparkSession, row: DataFrame, manifest_path: str) -> DataFrame:
    """Append a manifest row to the manifest table and return the stored row."""
    row = row.select(*[F.col(f.name).cast(f.dataType) for f in MANIFEST_SCHEMA.fields]).cache()
    row.count()
    row.write.mode("append").parquet(manifest_path)
    return row
