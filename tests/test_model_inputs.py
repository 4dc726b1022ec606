"""Gap filling and the input table of disease models against plain recomputation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridlake.functions.grid import LAND_GRID
from gridlake.operators.fill import fill_from_neighbours
from gridlake.plans import regional, zonal
from gridlake.plans.climate import clean_climate_grid

JAN, FEB = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def filled_by_rounds(cells):
    """Cells of one time, ``{(iy, ix): value or None}``, filled round by round."""
    cells = dict(cells)
    while True:
        new = {}
        for (y, x), v in cells.items():
            if v is None:
                near = [cells.get((y + 1, x)), cells.get((y - 1, x)), cells.get((y, (x + 1801) % 3600 - 1800)),
                        cells.get((y, (x + 1799) % 3600 - 1800))]
                near = [n for n in near if n is not None]
                if near:
                    new[y, x] = sum(near) / len(near)
        if not new:
            return cells
        cells.update(new)


@pytest.mark.parametrize("tile, halo", [(5, 2), (4, 4), (240, 60)])
def test_filling_equals_plain_rounds(spark, tile, halo):
    """Over several tiles and the date line, with holes in the grid, few given values and repeated rows."""
    rng = random.Random(tile)
    columns = [(x + 1800) % 3600 - 1800 for x in range(1790, 1812)]
    months = {}
    for month, share in ((JAN, 0.02), (FEB, 0.3)):
        months[month] = {(y, x): rng.uniform(-5, 30) if rng.random() < share else None
                         for y in range(-7, 9) for x in columns if rng.random() < 0.85}
    rows = [(t, y, x, v) for t, cells in months.items() for (y, x), v in cells.items()]
    rows += [(t, y, x, None) for t, y, x, _ in rows[::3]] + rows[::5]
    got = fill_from_neighbours(spark.createDataFrame(rows, "time timestamp_ntz, iy int, ix int, value double"), LAND_GRID, tile, halo)
    got = {(r.time, r.iy, r.ix): r.value for r in got.collect()}
    want = {(t, *cell): v for t, cells in months.items() for cell, v in filled_by_rounds(cells).items()
            if v is not None and cells[cell] is None}
    assert want and got == pytest.approx(want)


def test_filling_nothing(spark):
    cells = spark.createDataFrame([(JAN, 1, 1, None), (JAN, 1, 2, None)], "time timestamp_ntz, iy int, ix int, value double")
    assert fill_from_neighbours(cells, LAND_GRID).count() == 0
    assert fill_from_neighbours(cells.limit(0), LAND_GRID).count() == 0
    with pytest.raises(ValueError, match="tiles"):
        fill_from_neighbours(cells, LAND_GRID, 7, 3)


def test_gap_free_panel(spark, sf01):
    """Regional means over given and filled cells, recomputed for two months."""
    got = {(r.NUTS_ID, r.time): (r.t2m, r.filled) for r in regional.gap_free_panel(spark, sf01).collect()}
    grid = LAND_GRID.with_index(clean_climate_grid(spark, sf01)).select("time", "iy", "ix", "t2m").collect()
    weights = zonal.RegionJob(spark, sf01).weights(LAND_GRID, zonal.climate_extent(spark, sf01))[0].collect()
    every = {(r.iy, r.ix) for r in grid}
    for month in (JAN, dt.datetime(2024, 12, 1)):
        given = dict.fromkeys(every) | {(r.iy, r.ix): r.t2m for r in grid if r.time == month}
        cells, sums = filled_by_rounds(given), {}
        for r in weights:
            v = cells.get((r.iy, r.ix))
            if v is not None:
                s = sums.setdefault(r.region_id, [0.0, 0.0, 0.0])
                s[0], s[1], s[2] = s[0] + r.weight * v, s[1] + r.weight, s[2] + r.weight * (given[r.iy, r.ix] is None)
        assert any(s[2] for s in sums.values())
        for (region, time), values in got.items():
            if time == month:
                s = sums.get(region)
                assert values == (pytest.approx((s[0] / s[1], s[2] / s[1])) if s else (None, None))
    panel = zonal.panel_frame(spark, sf01, climate_only=True).collect()
    assert len(panel) == len(got)
    for r in panel:
        t2m, filled = got[r.NUTS_ID, r.time]
        if filled == 0 or t2m is None:
            assert t2m == pytest.approx(r.t2m)


def test_earlier_months_and_population(spark):
    """A missing month has no value; the first month of a year reaches back into the last one."""
    months = [dt.datetime(2023, 11, 1), dt.datetime(2023, 12, 1), dt.datetime(2024, 2, 1)]
    panel = spark.createDataFrame([("A", t, float(i)) for i, t in enumerate(months)] + [("B", months[2], 9.0)],
                                  "NUTS_ID string, time timestamp_ntz, v double")
    got = {(r.NUTS_ID, r.time): (r.v_lag1, r.v_lag2, r.v_lag3) for r in regional.with_earlier_months(panel, ["v"]).collect()}
    assert got == {("A", months[0]): (None, None, None), ("A", months[1]): (0.0, None, None),
                   ("A", months[2]): (None, 1.0, 0.0), ("B", months[2]): (None, None, None)}
    counts = spark.createDataFrame([(dt.datetime(2023, 12, 1),), (dt.datetime(2024, 1, 1),), (dt.datetime(2025, 1, 1),)],
                                   "time timestamp_ntz")
    got = {r.time: r.counted for r in regional.latest_population(counts, panel.select("time").distinct()).collect()}
    assert got == {months[0]: None, months[1]: months[1], months[2]: JAN}
