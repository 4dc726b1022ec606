"""Declared schemas of the raw lake tables and a checked reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(_POINT)))

SCHEMAS: dict[str, T.StructType] = {
    "land_monthly": T.StructType([
        T.StructField("valid_time", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("number", T.LongType()),
        T.StructField("expver", T.StringType()),
        T.StructField("t2m", T.DoubleType()),
        T.StructField("d2m", T.DoubleType()),
        T.StructField("tp", T.DoubleType()),
        T.StructField("sp", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]),
    "land_hourly_tp": T.StructType([
        T.StructField("valid_time", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("number", T.LongType()),
        T.StructField("expver", T.StringType()),
        T.StructField("tp", T.DoubleType()),
    ]),
    "population_annual": T.StructType([
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("total_population", T.DoubleType()),
    ]),
    "model_slabs": T.StructType([
        T.StructField("variable", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("lat0", T.DoubleType()),
        T.StructField("dlat", T.DoubleType()),
        T.StructField("lon0", T.DoubleType()),
        T.StructField("dlon", T.DoubleType()),
        T.StructField("nx", T.IntegerType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]),
    "nuts_regions": T.StructType([
        T.StructField("NUTS_ID", T.StringType()),
        T.StructField("LEVL_CODE", T.IntegerType()),
        T.StructField("CNTR_CODE", T.StringType()),
        T.StructField("NAME_LATN", T.StringType()),
        T.StructField("NUTS_NAME", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ]),
    "locations": T.StructType([
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
}

#: Late deliveries come in the layout of the monthly ones.
SCHEMAS["land_reissues"] = SCHEMAS["land_monthly"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, check_nonempty: bool = False) -> DataFrame:
    """Read a lake table with its declared schema.

    A missing path fails at once.  With ``check_nonempty`` an input without
    rows is an error as well (one ``limit(1)`` probe, which reads a single
    row group).
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"input table {name!r} not found at {path}")
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if check_nonempty and not df.limit(1).collect():
        raise ValueError(f"input table {name!r} at {path} is empty")
    return df
