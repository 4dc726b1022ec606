"""Scalar conversions on grid columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN marks a missing value in the delivered files; store it as NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def wrap_longitude(c: Column | str, decimals: int = 4) -> Column:
    """Map any longitude into [-180, 180); 180 becomes -180.

    ``pmod`` is the non-negative modulo, correct below -180 too.  Rounding
    removes the float noise that wrapping introduces (359.9 -> -0.1).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(F.pmod(c + F.lit(180.0), F.lit(360.0)) - F.lit(180.0), decimals)


def kelvin_to_celsius(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c - F.lit(273.15)


def metres_to_mm(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c * F.lit(1000.0)


def days_in_month(t: Column | str) -> Column:
    t = F.col(t) if isinstance(t, str) else t
    return F.dayofmonth(F.last_day(t))


def is_month_start(t: Column | str) -> Column:
    """True when the day of month is 1, whatever the hour."""
    t = F.col(t) if isinstance(t, str) else t
    return F.dayofmonth(t) == 1


def midnight(t: Column | str) -> Column:
    """Floor a timestamp to 00:00 of its day, keeping the zone-less type."""
    t = F.col(t) if isinstance(t, str) else t
    return F.to_date(t).cast("timestamp_ntz")


def season(t: Column | str) -> Column:
    """Meteorological season of the month: DJF, MAM, JJA or SON."""
    t = F.col(t) if isinstance(t, str) else t
    m = F.month(t)
    return (F.when(m.isin(12, 1, 2), "DJF").when(m.isin(3, 4, 5), "MAM")
            .when(m.isin(6, 7, 8), "JJA").otherwise("SON"))


def ts(value: str) -> Column:
    """A zone-less timestamp literal from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS'."""
    return F.to_timestamp_ntz(F.lit(value))
