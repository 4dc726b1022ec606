"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import fresh_path

#: ASCII white space, the only characters that separate words or are stripped from lines.
BLANKS = " \t\n\x0b\x0c\r"
#: One word, as a Java pattern.
WORD = r"[^\x20\x09-\x0D]+"
#: Whether Spark deletes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    Cuts lineage at a durable copy: lost executors never repeat the work before it.
    Nothing reads the shuffle files of that work again, so Spark deletes them at
    once and not when the driver next collects its garbage.
    """
    spark = df.sparkSession
    path, before = fresh_path(spark, "text", name), spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
