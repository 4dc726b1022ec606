"""Filling of missing cells from their neighbours, tile by tile.

A value travels one cell per round, so a tile with ``halo`` cells around it
holds all that its own cells need for ``halo`` rounds.  One shuffle brings the
tiles together and serves that many rounds; only tiles near cells that gained a
value take part in the next one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.grid import GridSpec
from gridlake.session import materialise

TILE_KEY = ["time", "tile_y", "tile_x"]


def _in_tiles(cells: DataFrame, width: int, tile: int, halo: int) -> DataFrame:
    """Every cell once for each tile that it lies in or within ``halo`` cells of."""
    reach = (-halo, 0, halo)
    rows = F.array_distinct(F.array(*[F.floor((F.col("iy") + d) / tile).cast("int") for d in reach]))
    columns = F.array_distinct(F.array(*[F.floor(F.pmod(F.col("ix") + d, F.lit(width)) / tile).cast("int") for d in reach]))
    return cells.withColumn("tile_y", F.explode(rows)).withColumn("tile_x", F.explode(columns))


def _fill_tile(f: pd.DataFrame, width: int, tile: int, halo: int) -> pd.DataFrame:
    """The cells of one tile that gain a value within ``halo`` rounds."""
    top, left = f["tile_y"].iloc[0] * tile - halo, f["tile_x"].iloc[0] * tile - halo
    # One more cell on every side, always empty, spares the neighbours of the rim a case of their own.
    y, x = f["iy"].to_numpy() - top + 1, (f["ix"].to_numpy() - left) % width + 1
    side = tile + 2 * halo + 2
    values, empty = np.full((side, side), np.nan), np.zeros((side, side), bool)
    given = f["value"].notna().to_numpy()
    empty[y, x] = True
    values[y[given], x[given]] = f["value"].to_numpy()[given]
    empty &= np.isnan(values)
    gained = np.zeros_like(empty)
    for _ in range(halo):
        at_y, at_x = np.nonzero(empty)
        around = np.stack([values[at_y + 1, at_x], values[at_y - 1, at_x], values[at_y, at_x + 1], values[at_y, at_x - 1]])
        n = (~np.isnan(around)).sum(0)
        reached = n > 0
        if not reached.any():
            break
        at_y, at_x = at_y[reached], at_x[reached]
        values[at_y, at_x] = np.nansum(around[:, reached], 0) / n[reached]
        empty[at_y, at_x], gained[at_y, at_x] = False, True
    own = slice(halo + 1, halo + 1 + tile)
    at_y, at_x = np.nonzero(gained[own, own])
    ix = (at_x + halo + left + width // 2) % width - width // 2
    return pd.DataFrame({"time": f["time"].iloc[0], "iy": at_y + halo + top, "ix": ix, "value": values[own, own][at_y, at_x]})


def fill_from_neighbours(cells: DataFrame, grid: GridSpec, tile: int = 240, halo: int = 60) -> DataFrame:
    """Values for the empty cells of a grid, each time by itself: ``time, iy, ix, value``, filled cells only.

    ``cells`` has the same columns, with a null value for empty cells; a cell
    that comes repeatedly is empty if all its values are null.  It is read once
    per pass, so give a stored table.  In every round
    an empty cell takes the plain mean of those of its up to four neighbours
    that had a value before.  Rounds go on until no cell gains one.  The grid
    is closed at the date line; its columns must divide into tiles.
    """
    width = round(360 / grid.step)
    if width % tile or not 0 < halo <= tile or tile + 2 * halo > width:
        raise ValueError("tiles must divide the circle of latitude and be no smaller than the halo")
    known = cells.select("time", "iy", "ix", "value")
    filled = known.limit(0)
    near = None
    while True:
        tiles = _in_tiles(known.unionByName(filled), width, tile, halo)
        if near is not None:
            tiles = tiles.join(near, TILE_KEY, "left_semi")
        gained, n = materialise(tiles.groupBy(*TILE_KEY).applyInPandas(
            lambda f: _fill_tile(f, width, tile, halo), known.schema), "work", "filled-cells")
        if not n:
            return filled
        filled = filled.unionByName(gained)
        near = _in_tiles(gained, width, tile, halo).select(*TILE_KEY).distinct()
