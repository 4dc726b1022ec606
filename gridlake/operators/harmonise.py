"""Harmonisation steps for a grid: deliveries, axis names, longitudes, units, time.

Every step is a plain ``DataFrame -> DataFrame`` function, so a recipe is a chain
of ``DataFrame.transform`` calls and Catalyst sees one plan.  Steps are
row-wise except ``resolve_deliveries``, which shuffles once on the cell key.
"""

from __future__ import annotations

import datetime as _dt
import re
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions import units as U
from gridlake.operators.zonal import sized_broadcast
from gridlake.session import materialise

FINAL_EXPVER = "0001"
PRELIMINARY_EXPVER = "0005"

_UNITS = {"C": {"units": "C", "GRIB_units": "C"}, "mm": {"units": "mm", "GRIB_units": "mm"}}


def with_units(c: Column, name: str, unit: str) -> Column:
    """Alias a column and put its unit into the field metadata."""
    return c.alias(name, metadata=_UNITS.get(unit, {"units": unit}))


def nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: U.nan_to_null(c) for c in columns})


DELIVERY_KEY = ["source_file", "expver", "ingested_at"]
#: Delivered files up to this number are broadcast with their ranks; at some 200 bytes each they take 200 MB.
MAX_BROADCAST_FILES = 1_000_000


def delivery_ranks(df: DataFrame) -> DataFrame:
    """One row per delivered file with its precedence: ``source_file, expver, ingested_at, rank``.

    Final data (expver 0001) beat preliminary data (0005); among equals the
    latest ``ingested_at`` wins, then the greatest ``source_file``.  Ranks grow
    along a distributed sort, so no task sees all files.  They differ between
    computations: store the table before use.
    """
    files = df.select(*DELIVERY_KEY).distinct()
    return (files.orderBy(F.col("expver") == F.lit(FINAL_EXPVER), "ingested_at", "source_file")
                 .withColumn("rank", F.monotonically_increasing_id()))


def resolve_deliveries(df: DataFrame, key: list[str], values: list[str],
                       ranks: tuple[DataFrame, int] | None = None, deal: tuple[int, list[str]] | None = None) -> DataFrame:
    """Keep one row per cell and time out of several deliveries (the best-ranked file wins).

    ``ranks`` is the stored table of ``delivery_ranks`` and its row count; it
    may hold more files than ``df``, and is made from ``df`` if left out.  Each
    row gets its file's rank, by broadcast while there are few enough files;
    then one ``max_by(value, rank)`` per column.  The buffers are fixed-width,
    so Spark uses a hash aggregate with partial aggregation (identical copies
    of a file collapse before the shuffle), and columns a downstream job does
    not use are pruned from the scan.  ``deal`` = ``(tasks, columns)`` brings
    rows that agree in these key columns to one of so many tasks instead.
    """
    files, n = ranks or materialise(delivery_ranks(df), "work", "delivery-ranks")
    ranked = df.join(sized_broadcast(files, n, MAX_BROADCAST_FILES), DELIVERY_KEY)
    if deal:
        ranked = ranked.repartition(deal[0], *deal[1])
    return ranked.groupBy(*key).agg(*[F.max_by(F.col(c), F.col("rank")).alias(c) for c in values])


def rename_coords(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename axes in mapping order; unknown names warn, clashes raise."""
    if not isinstance(mapping, dict) or not mapping:
        raise ValueError("coordinate mapping must be a non-empty dict")
    cols = list(df.columns)
    for old, new in mapping.items():
        if not isinstance(old, str) or not isinstance(new, str):
            raise ValueError("coordinate mapping must map strings to strings")
        if old not in cols:
            warnings.warn(f"coordinate {old!r} not found; not renamed", stacklevel=2)
            continue
        if new in cols and new != old:
            raise ValueError(f"renaming {old!r} to {new!r} clashes with an existing column")
        cols[cols.index(old)] = new
        df = df.withColumnRenamed(old, new)
    return df


def adjust_longitude(df: DataFrame, lon: str = "longitude") -> DataFrame:
    """Wrap longitudes from [0, 360) into [-180, 180), keeping column metadata."""
    meta = dict(df.schema[lon].metadata)
    return df.withColumn(lon, U.wrap_longitude(lon).alias(lon, metadata=meta))


def kelvin_to_celsius(df: DataFrame, var: str = "t2m") -> DataFrame:
    if var not in df.columns:
        return df
    return df.withColumn(var, with_units(U.kelvin_to_celsius(var), var, "C"))


def metres_to_mm(df: DataFrame, var: str = "tp") -> DataFrame:
    if var not in df.columns:
        return df
    return df.withColumn(var, with_units(U.metres_to_mm(var), var, "mm"))


def require_month_start(time: Column, value: Column) -> Column:
    """``value``, or a job failure when ``time`` is not the first of a month.

    The check sits inside the computed value so that it cannot be pruned away
    while the value is used.
    """
    return F.when(U.is_month_start(time), value).otherwise(
        F.raise_error(F.concat(F.lit("time is not a month start: "), time.cast("string"))))


def monthly_total(df: DataFrame, var: str = "tp", time: str = "time") -> DataFrame:
    """Mean daily rate times the days of its month (29 in a leap February)."""
    if var not in df.columns:
        return df
    meta = dict(df.schema[var].metadata)
    value = require_month_start(F.col(time), F.col(var) * U.days_in_month(time))
    return df.withColumn(var, value.alias(var, metadata=meta))


def parse_date(value: str | _dt.datetime | None) -> _dt.datetime | None:
    """'YYYY-MM-DD' means midnight of that day."""
    if value is None or isinstance(value, _dt.datetime):
        return value
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        raise ValueError(f"date {value!r} must be YYYY-MM-DD")
    return _dt.datetime.strptime(value, "%Y-%m-%d")


def time_range(df: DataFrame, start: str | None, end: str | None = None, time: str = "time") -> DataFrame:
    """Keep start <= time <= end (inclusive, dates mean midnight); no end is open.

    Expressed as a plain comparison on the column, so Catalyst pushes it
    through projections and aggregates down to the Parquet scan.
    """
    a, b = parse_date(start), parse_date(end)
    if a is not None and b is not None and a > b:
        raise ValueError("start date is after end date")
    cond = F.lit(True)
    if a is not None:
        cond = cond & (F.col(time) >= F.lit(a).cast("timestamp_ntz"))
    if b is not None:
        cond = cond & (F.col(time) <= F.lit(b).cast("timestamp_ntz"))
    return df.filter(cond)


_SHIFT_UNITS = {"W": ("days", 7), "D": ("days", 1), "h": ("hours", 1), "m": ("mins", 1), "s": ("secs", 1)}


def shift_time(df: DataFrame, offset: int, unit: str = "D", time: str = "time") -> DataFrame:
    """Add a whole number of weeks, days, hours, minutes, seconds, ms or ns."""
    if not isinstance(offset, int):
        raise ValueError("offset must be an integer")
    if unit in _SHIFT_UNITS:
        field, mult = _SHIFT_UNITS[unit]
        interval = F.make_dt_interval(**{field: F.lit(offset * mult)})
    elif unit == "ms":
        interval = F.make_dt_interval(secs=F.lit(offset / 1000.0).cast("decimal(18,6)"))
    elif unit == "ns":
        if offset % 1000:
            raise ValueError("nanosecond shifts must be whole microseconds")
        interval = F.make_dt_interval(secs=F.lit(offset / 1e9).cast("decimal(18,6)"))
    else:
        raise ValueError(f"unknown time unit {unit!r}; months and years are not fixed shifts")
    return df.withColumn(time, F.col(time) + interval)


def normalize_time(df: DataFrame, time: str = "time") -> DataFrame:
    """Floor times to midnight so that grids of different sources line up."""
    return df.withColumn(time, U.midnight(time))
