"""Panels over any grids, seasons, medians, anomalies and exports against plain recomputation."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridlake.functions.grid import HALF_DEGREE_GRID, LAND_GRID, GridSpec
from gridlake.operators import slabs as S
from gridlake.plans import export, regional, regrid, zonal
from gridlake.plans.climate import clean_climate_grid

JAN, FEB = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def _grid(spark, rows, columns):
    return spark.createDataFrame(rows, f"time timestamp_ntz, latitude double, longitude double, {columns}")


@pytest.fixture(scope="module")
def covered(spark, sf01):
    """A region job, one of its regions and the half-degree cells that the region covers."""
    job = zonal.RegionJob(spark, sf01)
    rows = job.weights(HALF_DEGREE_GRID)[0].collect()
    region = max({r.region_id for r in rows}, key=lambda i: (sum(r.region_id == i for r in rows), i))
    cells = [(0.25 + r.iy / 2, 0.25 + r.ix / 2, r.weight) for r in rows if r.region_id == region]
    return job, region, cells


def test_panel_statistics_and_later_grids_win(spark, covered):
    job, region, cells = covered
    (y0, x0, c0), (y1, x1, c1) = cells[:2]
    first = _grid(spark, [(JAN, y0, x0, 2.0, 5.0, 1.0), (JAN + dt.timedelta(hours=6), y1, x1, 4.0, 7.0, 1.0),
                          (FEB, y0, x0, 8.0, float("nan"), 1.0)], "a double, b double, unlisted double")
    later = _grid(spark, [(JAN, y0, x0, 9.0), (FEB, y0, x0, None)], "a double")
    grids = [zonal.PanelGrid(first, HALF_DEGREE_GRID, {"a": "mean", "b": "max"}), zonal.PanelGrid(later, HALF_DEGREE_GRID)]
    got = {r.time: (r.a, r.b) for r in zonal.merged_panel(job, grids, floor_times=True)
           .filter(F.col("NUTS_ID") == region).collect()}
    assert got == {JAN: (pytest.approx(9.0), 7.0), FEB: (pytest.approx(8.0), None)}
    alone = zonal.merged_panel(job, grids[:1], floor_times=True).filter(F.col("NUTS_ID") == region).collect()
    assert {r.time: r.a for r in alone}[JAN] == pytest.approx((2 * c0 + 4 * c1) / (c0 + c1))


def test_panel_rejects_bad_requests(spark, covered):
    job, _, _ = covered
    grid = zonal.PanelGrid(_grid(spark, [(JAN, 50.25, 0.25, 1.0)], "a double"), HALF_DEGREE_GRID, {"a": "mode"})
    with pytest.raises(ValueError, match="at least one grid"):
        zonal.merged_panel(job, [])
    with pytest.raises(ValueError, match="zonal method"):
        zonal.merged_panel(job, [grid], "nearest")
    with pytest.raises(ValueError, match="zonal statistic"):
        zonal.merged_panel(job, [grid])


def test_seasons(spark):
    """A season crosses the new year, ends at a gap or a low month, and has its earliest greatest month as peak."""
    def month(k):
        return dt.datetime(2023 + k // 12, k % 12 + 1, 1)
    values = {9: 1.5, 10: 2.0, 11: 1.1, 12: 2.0, 13: 1.0, 14: 3.0, 16: 1.2, 17: None}
    rows = [("A", month(k), v, float(k)) for k, v in values.items()] + [("B", month(3), 0.9, 1.0)]
    monthly = spark.createDataFrame(rows, "NUTS_ID string, time timestamp_ntz, R0 double, people double")
    got = sorted(tuple(r) for r in regional.seasons_above(monthly).collect())
    assert got == [("A", month(9), month(12), 4, month(10), 2.0, 10.0), ("A", month(14), month(14), 1, month(14), 3.0, 14.0),
                   ("A", month(16), month(16), 1, month(16), 1.2, 16.0)]


def test_weighted_median_ties(spark):
    """Half of the weight exactly at a value makes it the median; equal values pool; empty levels get a row."""
    values = spark.createDataFrame([(1, JAN, 1.0, 1.0), (1, JAN, 2.0, 1.0), (1, FEB, 5.0, 1.0), (1, FEB, 5.0, 1.5),
                                    (1, FEB, 1.0, 2.0)], "LEVL_CODE int, time timestamp_ntz, v double, w double")
    levels = spark.createDataFrame([(1,), (2,)], "LEVL_CODE int")
    got = regional.weighted_median_by_level(values, levels, values.select("time").distinct()).collect()
    assert {(r.LEVL_CODE, r.time): (r.t2m_median, r.n_regions) for r in got} == {
        (1, JAN): (1.0, 2), (1, FEB): (5.0, 3), (2, JAN): (None, 0), (2, FEB): (None, 0)}


def test_anomalies_add_up_to_zero(spark, sf01):
    rows = regional.regional_anomalies(spark, sf01).filter("t2m is not null").collect()
    months = {}
    for r in rows:
        months.setdefault((r.NUTS_ID, r.time.month), []).append(r)
    assert months
    for group in months.values():
        assert abs(sum(r.t2m_anomaly for r in group)) < 1e-9
        assert {r.n_years for r in group} == {len(group)}


def test_exported_slabs_give_the_grid_back(spark, sf01):
    slabs = export.export_grid_slabs(spark, sf01)
    assert slabs.filter(F.size("values") != F.col("nx")).count() == 0
    back = S.pivot_variables(S.slab_cells(slabs), ["t2m", "d2m", "tp", "sp"]).select(
        "time", "latitude", "longitude", "t2m", "d2m", "tp", "sp")
    some = "coalesce(t2m, d2m, tp, sp) is not null"
    want = clean_climate_grid(spark, sf01).filter(some)
    back = back.filter(some)
    assert want.count() == back.count() == want.intersect(back).count()


def test_blocks_and_chosen_targets(spark):
    """Reductions over target cells, with the target given by least coordinates and sizes."""
    rows = [(JAN, round(50 + i / 10, 1), round(j / 10, 1), float(10 * i + j)) for i in range(4) for j in range(4)]
    grid = _grid(spark, rows, "a double")
    target = regrid.target_of_size(50.05, 0.05, 2, 3, 0.2)
    got = {(r.latitude, r.longitude): r.a for r in
           regrid.resample_grid(grid, LAND_GRID, 0.2, {"a": "max"}, target).collect()}
    assert got == {(50.05, 0.05): 11.0, (50.05, 0.25): 13.0, (50.05, 0.45): None,
                   (50.25, 0.05): 31.0, (50.25, 0.25): 33.0, (50.25, 0.45): None}
    for resolution, methods in ((0.1, {"a": "max"}), (-1, {"a": "max"}), (0.2, {"a": "mode"})):
        with pytest.raises(ValueError):
            regrid.resample_grid(grid, GridSpec(0.1), resolution, methods)


def test_target_grid_does_not_depend_on_its_extent(spark, sf01):
    """A wider target changes no value, and cell centres keep their own temperature."""
    got = regrid.harmonise_to_target_grid(spark, sf01).filter("t2m is not null").collect()
    clean = {(r.time, r.latitude, r.longitude): r.t2m for r in clean_climate_grid(spark, sf01).collect()}
    same = [(r.t2m, clean[r.time, r.latitude, r.longitude]) for r in got if (r.time, r.latitude, r.longitude) in clean]
    assert same and all(math.isclose(a, b, abs_tol=1e-9) for a, b in same)
    wide = regrid.resample_grid(clean_climate_grid(spark, sf01).filter("year(time) = 2024"), LAND_GRID, 0.25,
                                {"tp": "conservative_normed"}, regrid.target_of_size(43.0, -6.0, 49, 49, 0.25))
    wide = {(r.time, r.latitude, r.longitude): (r.t2m, r.tp) for r in wide.collect()}
    for r in got:
        assert wide[r.time, r.latitude, r.longitude] == pytest.approx((r.t2m, r.tp), nan_ok=True)
