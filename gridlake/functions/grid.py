"""Regular lat-lon grids: integer cell indices instead of float joins.

Coordinates are never joined on directly (wrapping 0.1 gives 0.09999999999999432).
A ``GridSpec`` maps a coordinate to the index of the nearest lattice centre and
back, so joins between grids, weights and regions are equi-joins on ints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridSpec:
    """A regular lattice: centres at ``origin + i * step`` on each axis."""

    step: float
    lat_origin: float = 0.0
    lon_origin: float = 0.0
    decimals: int = 4

    def iy(self, lat: Column | str) -> Column:
        lat = F.col(lat) if isinstance(lat, str) else lat
        return F.round((lat - F.lit(self.lat_origin)) / F.lit(self.step)).cast("int")

    def ix(self, lon: Column | str) -> Column:
        lon = F.col(lon) if isinstance(lon, str) else lon
        return F.round((lon - F.lit(self.lon_origin)) / F.lit(self.step)).cast("int")

    def lat(self, iy: Column | str) -> Column:
        iy = F.col(iy) if isinstance(iy, str) else iy
        return F.round(F.lit(self.lat_origin) + iy * F.lit(self.step), self.decimals)

    def lon(self, ix: Column | str) -> Column:
        ix = F.col(ix) if isinstance(ix, str) else ix
        return F.round(F.lit(self.lon_origin) + ix * F.lit(self.step), self.decimals)

    def with_index(self, df, lat: str = "latitude", lon: str = "longitude"):
        return df.withColumns({"iy": self.iy(lat), "ix": self.ix(lon)})


# The 0.1-degree land grid: centres on multiples of 0.1.
LAND_GRID = GridSpec(step=0.1, lat_origin=0.0, lon_origin=0.0)
# The 0.5-degree population and model grid: centres on .25 and .75.
HALF_DEGREE_GRID = GridSpec(step=0.5, lat_origin=0.25, lon_origin=0.25)
