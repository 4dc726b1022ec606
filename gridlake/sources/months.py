"""Stored tables whose months are replaced whole, and whose earlier versions stay readable.

A write puts the new versions of its months beside the old ones.  Only then a
record of all versions, itself a small table that is complete or not there,
makes them current in one step.  So a stop at any point leaves every month
readable, and a table can be read as it stood at an earlier moment.  One job at
a time may write to a table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import complete_versions, folder_names, job_path, new_version, remove_made

RECORD = "month string, since timestamp_ntz, written long, folder string"
_STAMP = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True, order=True)
class Version:
    """One version of a month: when it became valid, its place among all writes, and its folder within the table."""

    month: str
    since: dt.datetime
    written: int
    folder: str


def versions(spark: SparkSession, table: str) -> list[Version]:
    """All recorded versions by month and age."""
    records = complete_versions(spark, table + "/record")
    return sorted(Version(*r) for r in spark.read.schema(RECORD).parquet(records[-1]).collect()) if records else []


def _record(spark: SparkSession, table: str, rows: list[Version]) -> None:
    frame = spark.createDataFrame([(v.month, v.since, v.written, v.folder) for v in rows], RECORD)
    frame.coalesce(1).write.parquet(new_version(table + "/record"))


def write_months(df: DataFrame, table: str, since: Column | None = None) -> None:
    """Add a version of every month in ``df``, which names it in the column ``month``.

    ``since`` is the moment from which a version holds (now by default); rows
    with different ones belong to different versions of their month.
    """
    spark = df.sparkSession
    known = versions(spark, table)
    since = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz") if since is None else since
    stamp = F.date_format(since, "yyyyMMdd'T'HHmmssSSSSSS")
    data = new_version(table + "/data")
    df.withColumn("since", stamp).write.partitionBy("month", "since").parquet(data)
    written = max((v.written for v in known), default=0) + 1
    place = data[len(table) + 1:]
    added = [Version(m.partition("=")[2], dt.datetime.strptime(s.partition("=")[2], _STAMP), written, f"{place}/{m}/{s}")
             for m in folder_names(spark, data) if m.startswith("month=") for s in folder_names(spark, f"{data}/{m}")]
    if added:
        _record(spark, table, known + added)


def read_months(spark: SparkSession, table: str, months: list[str] | None = None,
                as_of: dt.datetime | None = None) -> DataFrame | None:
    """The months asked for, or all, as they are now or stood at ``as_of``; None if there is none.

    Other months and versions aren't read.
    """
    current = {v.month: v for v in versions(spark, table)
               if (months is None or v.month in months) and (as_of is None or v.since <= as_of)}
    return spark.read.parquet(*[f"{table}/{v.folder}" for v in current.values()]) if current else None


def sizes(spark: SparkSession, table: str) -> dict[str, int]:
    """Rows of every recorded version, by its folder."""
    folders = [v.folder for v in versions(spark, table)]
    if not folders:
        return {}
    place = F.regexp_extract(F.col("_metadata.file_path"), r"/(data/[^/]+/[^/]+/[^/]+)/[^/]+$", 1)
    rows = spark.read.parquet(*[f"{table}/{f}" for f in folders]).groupBy(place.alias("folder")).count().collect()
    return dict.fromkeys(folders, 0) | {r["folder"]: r["count"] for r in rows}


def superseded(found: list[Version], keep_since: dt.datetime) -> list[Version]:
    """Versions whose month had a newer one by ``keep_since``: no reading from then on needs them."""
    return [v for v, later in zip(found, found[1:]) if v.month == later.month and later.since <= keep_since]


def clean_up(spark: SparkSession, table: str, keep_since: dt.datetime) -> list[str]:
    """Take superseded versions off the record, then delete them; return the folders that are left for the user.

    The latest version of a month always stays.  Only folders that this process
    wrote are deleted; those of earlier runs are named in the result, and
    nothing reads them any more.
    """
    found = versions(spark, table)
    gone = superseded(found, keep_since)
    if gone:
        _record(spark, table, [v for v in found if v not in gone])
    return [f"{table}/{v.folder}" for v in gone if not remove_made(spark, f"{table}/{v.folder}")]


def current_table(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    """What a job has stored for an input folder: all months, or its last complete run."""
    path = job_path(spark, data_dir, *parts)
    months = read_months(spark, path)
    if months is not None:
        return months
    whole = complete_versions(spark, path)
    if not whole:
        raise FileNotFoundError(f"no complete {'/'.join(parts)} for {data_dir}")
    return spark.read.parquet(whole[-1])
