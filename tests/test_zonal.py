"""Zonal statistics and panels against pandas recomputation from the weights tables."""

import math

import numpy as np
import pandas as pd
import pytest

from gridlake.plans import zonal
from gridlake.plans.climate import clean_climate_grid, clean_population_grid
from gridlake.plans.model import model_grid


@pytest.fixture(scope="module")
def inputs(spark, sf01):
    grid = clean_climate_grid(spark, sf01).toPandas()
    cov = zonal.cell_coverage(spark, sf01).toPandas()
    mem = zonal.cells_in_regions(spark, sf01).toPandas()
    ids = spark.read.parquet(f"{sf01}/nuts_regions.parquet").select("NUTS_ID").toPandas()["NUTS_ID"]
    return grid, cov, mem, sorted(ids)


def _weighted(df, var, how, w="coverage"):
    d = df[df[var].notna()]
    g = d.assign(wv=d[w] * d[var]).groupby(["NUTS_ID", "time"])
    s = g["wv"].sum()
    if how == "sum":
        return s
    return s / g[w].sum()


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(a, b, rel_tol=1e-9,
                                                                                          abs_tol=1e-9)


def test_regional_panel_climate_part(spark, sf01, inputs):
    grid, cov, _, ids = inputs
    j = grid.merge(cov, on=["latitude", "longitude"])
    mean = _weighted(j, "t2m", "mean")
    total = _weighted(j, "tp", "sum")
    panel = zonal.regional_panel(spark, sf01).toPandas()
    times = set(grid["time"])
    assert len(panel) == len(ids) * len(set(panel["time"]))
    for r in panel.itertuples():
        if r.time not in times:
            assert pd.isna(r.t2m) and pd.isna(r.tp)
            continue
        assert _close(r.t2m, mean.get((r.NUTS_ID, r.time)))
        assert _close(r.tp, total.get((r.NUTS_ID, r.time), 0.0))


def test_regional_panel_other_grids(spark, sf01):
    pop = clean_population_grid(spark, sf01).toPandas()
    mod = model_grid(spark, sf01).toPandas()
    job = zonal.RegionJob(spark, sf01)
    w, _ = job.weights(zonal.HALF_DEGREE_GRID)
    w = w.toPandas()
    w["latitude"] = (0.25 + w["iy"] * 0.5).round(4)
    w["longitude"] = (0.25 + w["ix"] * 0.5).round(4)
    w = w.rename(columns={"region_id": "NUTS_ID", "weight": "coverage"})
    popsum = _weighted(pop.merge(w, on=["latitude", "longitude"]), "total_population", "sum")
    r0 = _weighted(mod.merge(w, on=["latitude", "longitude"]), "R0", "mean")
    panel = zonal.panel_frame(spark, sf01, "coverage", job).toPandas()
    pt, mt = set(pop["time"]), set(mod["time"])
    for r in panel.itertuples():
        want_pop = popsum.get((r.NUTS_ID, r.time), 0.0) if r.time in pt else None
        want_r0 = r0.get((r.NUTS_ID, r.time)) if r.time in mt else None
        assert _close(r.total_population, want_pop)
        assert _close(r.R0, want_r0)


def test_points_panel_and_stats(spark, sf01, inputs):
    grid, _, mem, ids = inputs
    j = grid.merge(mem, on=["latitude", "longitude"])
    g = j.groupby(["NUTS_ID", "time"])["t2m"]
    panel = zonal.panel_frame(spark, sf01, "points", climate_only=True).toPandas()
    members = set(mem["NUTS_ID"])
    for r in panel.itertuples():
        if r.NUTS_ID not in members:
            assert pd.isna(r.t2m) and pd.isna(r.tp)
        else:
            assert _close(r.t2m, g.mean().get((r.NUTS_ID, r.time)))
    stats = zonal.zonal_points_stats(spark, sf01).toPandas()
    assert len(stats) == g.ngroups
    for r in stats.itertuples():
        vals = j[(j.NUTS_ID == r.NUTS_ID) & (j.time == r.time)]["t2m"].dropna().to_numpy()
        assert r.t2m_count == len(vals)
        if len(vals):
            assert _close(r.t2m_min, vals.min()) and _close(r.t2m_max, vals.max())
            assert _close(r.t2m_median, float(np.median(vals)))
            assert r.t2m_distinct == len(set(vals))
        if len(vals) >= 2:
            assert _close(r.t2m_var, float(np.var(vals, ddof=1)))


def test_quantiles_rank_bound(spark, sf01, inputs):
    grid, _, mem, _ = inputs
    j = grid.merge(mem, on=["latitude", "longitude"]).dropna(subset=["t2m"])
    got = zonal.zonal_quantiles_approx(spark, sf01).toPandas()
    for r in got.itertuples():
        vals = np.sort(j[(j.NUTS_ID == r.NUTS_ID) & (j.time == r.time)]["t2m"].to_numpy())
        assert r.n == len(vals)
        for q, v in ((0.1, r.t2m_p10), (0.5, r.t2m_p50), (0.9, r.t2m_p90)):
            rank = int(np.searchsorted(vals, v, side="left")) + 1
            assert abs(rank - math.ceil(q * len(vals))) <= 0.01 * len(vals) + 1e-9


def test_coverage_stats(spark, sf01, inputs):
    grid, cov, _, ids = inputs
    j = grid.merge(cov, on=["latitude", "longitude"]).dropna(subset=["t2m"])
    got = zonal.zonal_coverage_stats(spark, sf01).toPandas()
    assert len(got) == len(ids) * grid["time"].nunique()
    groups = dict(tuple(j.groupby(["NUTS_ID", "time"])))
    for r in got.itertuples():
        d = groups.get((r.NUTS_ID, r.time))
        if d is None:
            assert r.t2m_count == 0 and pd.isna(r.t2m_median)
            continue
        c, v = d["coverage"].to_numpy(), d["t2m"].to_numpy()
        m = (c * v).sum() / c.sum()
        assert _close(r.t2m_count, c.sum())
        assert math.isclose(r.t2m_var, (c * (v - m) ** 2).sum() / c.sum(), rel_tol=1e-6, abs_tol=1e-9)
        order = np.argsort(v, kind="stable")
        cum = np.cumsum(c[order])
        med = v[order][np.argmax(cum >= c.sum() / 2 - 1e-12 * c.sum())]
        assert _close(r.t2m_median, med)


def test_area_and_population_means(spark, sf01, inputs):
    grid, cov, _, _ = inputs
    j = grid.merge(cov, on=["latitude", "longitude"])
    a = (np.sin(np.radians(np.minimum(j.latitude + 0.05, 90))) - np.sin(np.radians(j.latitude - 0.05))) \
        * math.radians(0.1)
    j = j.assign(w=j.coverage * a)
    want = _weighted(j, "t2m", "mean", "w")
    for r in zonal.zonal_area_mean(spark, sf01).toPandas().itertuples():
        assert _close(r.t2m, want.get((r.NUTS_ID, r.time)))
    pop = spark.read.parquet(f"{sf01}/population_annual.parquet").toPandas()
    pop = pop[pop.time == pd.Timestamp("2017-01-01")]
    pop = pop.assign(py=np.floor(pop.lat * 2).astype(int), px=np.floor(pop.lon * 2).astype(int))
    pop = pop[["py", "px", "total_population"]].dropna()
    k = j.assign(py=np.floor(j.latitude * 2).astype(int), px=np.floor(j.longitude * 2).astype(int)).merge(pop)
    k = k.assign(w=k.coverage * k.total_population)
    d = k[k.t2m.notna()]
    g = d.assign(wv=d.w * d.t2m).groupby(["NUTS_ID", "time"])
    want = g["wv"].sum() / g["w"].sum()
    for r in zonal.zonal_population_weighted_mean(spark, sf01).toPandas().itertuples():
        exp = want.get((r.NUTS_ID, r.time))
        exp = None if exp is None or not np.isfinite(exp) else exp
        assert _close(r.t2m, exp)


def test_upsert_keeps_older_value_when_newer_is_missing(spark):
    from gridlake.operators import panel as P
    keys = ["NUTS_ID", "time"]
    old = spark.createDataFrame([("A", 1, 1.0, 10.0), ("B", 1, 2.0, None)], "NUTS_ID string, time int, t2m double, tp double")
    new = spark.createDataFrame([("A", 1, None, 11.0), ("C", 1, 3.0, 30.0)], "NUTS_ID string, time int, t2m double, tp double")
    got = {tuple(r) for r in P.upsert(old, new, keys, ["t2m", "tp"]).collect()}
    assert got == {("A", 1, 1.0, 11.0), ("B", 1, 2.0, None), ("C", 1, 3.0, 30.0)}
    dup = old.unionByName(old)
    with pytest.raises(Exception):
        P.assert_unique(dup, keys).collect()


def test_cells_outside_regions_dropped_at_scan(spark, sf01, monkeypatch):
    """Limiting the scan to cells the regions touch leaves every regional result unchanged."""
    from pyspark.sql import functions as F

    from gridlake.functions.grid import LAND_GRID
    job = zonal.RegionJob(spark, sf01)
    ext = zonal.climate_extent(spark, sf01)
    w, _ = job.weights(LAND_GRID, ext)
    some = w.select("iy", "ix").distinct().filter(F.col("ix") % 3 == 0)
    full = LAND_GRID.with_index(clean_climate_grid(spark, sf01))
    want = full.join(some, ["iy", "ix"], "left_semi")
    got = LAND_GRID.with_index(clean_climate_grid(spark, sf01, keep_cells=(some, some.count())))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))

    def panel(share):
        monkeypatch.setattr(zonal, "KEEP_FILTER_SHARE", share)
        rows = zonal.panel_frame(spark, sf01, "coverage", climate_only=True).collect()
        return sorted(rows, key=lambda r: (r.NUTS_ID, r.time))

    filtered, plain = panel(2.0), panel(0.0)
    assert len(filtered) == len(plain)
    for a, b in zip(filtered, plain):
        assert a.NUTS_ID == b.NUTS_ID and a.time == b.time
        assert _close(a.t2m, b.t2m) and _close(a.tp, b.tp)


def test_coverage_majority(spark, sf01, inputs):
    grid, cov, _, ids = inputs
    j = grid.merge(cov, on=["latitude", "longitude"]).dropna(subset=["t2m"])
    pooled = j.groupby(["NUTS_ID", "time", "t2m"])["coverage"].sum().reset_index()
    groups = dict(tuple(pooled.groupby(["NUTS_ID", "time"])))
    got = zonal.zonal_coverage_majority(spark, sf01).toPandas()
    assert len(got) == len(ids) * grid["time"].nunique()
    for r in got.itertuples():
        d = groups.get((r.NUTS_ID, r.time))
        if d is None:
            assert r.t2m_variety == 0 and pd.isna(r.t2m_majority) and pd.isna(r.t2m_minority)
            continue
        rows = list(zip(d["coverage"], d["t2m"]))
        assert r.t2m_variety == len(rows)
        assert r.t2m_majority == min(rows, key=lambda cv: (-cv[0], cv[1]))[1]
        assert r.t2m_minority == min(rows, key=lambda cv: (cv[0], cv[1]))[1]


def test_membership_set_queries(spark, sf01, inputs):
    """Regions without centres, centres without regions and contested centres follow from the membership."""
    grid, _, mem, ids = inputs
    regions = spark.read.parquet(f"{sf01}/nuts_regions.parquet").select("NUTS_ID", "LEVL_CODE", "CNTR_CODE") \
        .toPandas()
    cells = set(zip(grid.latitude, grid.longitude))
    members = mem[[(la, lo) in cells for la, lo in zip(mem.latitude, mem.longitude)]]

    got = {(r.NUTS_ID, r.LEVL_CODE) for r in zonal.regions_without_cells(spark, sf01).collect()}
    hit = set(members.NUTS_ID)
    assert got == {(r.NUTS_ID, r.LEVL_CODE) for r in regions.itertuples() if r.NUTS_ID not in hit}

    got = {(r.latitude, r.longitude) for r in zonal.cells_without_region(spark, sf01).collect()}
    assert got == cells - set(zip(members.latitude, members.longitude))

    country = dict(zip(regions.NUTS_ID, regions.CNTR_CODE))
    by_cell = {}
    for r in members.itertuples():
        by_cell.setdefault((r.latitude, r.longitude), []).append(country[r.NUTS_ID])
    want = {k: (sorted(set(v)), len(v)) for k, v in by_cell.items() if len(set(v)) >= 2}
    got = {(r.latitude, r.longitude): (list(r.countries), r.n_regions)
           for r in zonal.contested_cells(spark, sf01).collect()}
    assert got == want


def test_gap_queries_follow_the_panels(spark, sf01, inputs):
    """Gaps per variable, the coverage/points comparison of gaps and the causes of missing temperature."""
    grid, cov, _, _ = inputs
    panel = zonal.regional_panel(spark, sf01).toPandas()
    points = zonal.regional_panel_points(spark, sf01).toPandas()

    want = {}
    for v in zonal.PANEL_VARIABLES:
        miss = panel[panel[v].isna()]
        for rid, g in miss.groupby("NUTS_ID"):
            want[(rid, v)] = (len(g), g["time"].min())
    got = {(r.NUTS_ID, r.variable): (r.n_missing, pd.Timestamp(r.first_missing))
           for r in zonal.regions_with_gaps(spark, sf01).collect()}
    assert got == want

    a = set(panel[panel.t2m.isna() & panel.time.isin(grid["time"])].NUTS_ID)
    b = set(points[points.t2m.isna() & points.time.isin(grid["time"])].NUTS_ID)
    want = {i: "both" if i in a and i in b else "only_coverage" if i in a else "only_points" for i in a | b}
    assert {r.NUTS_ID: r.membership for r in zonal.region_set_ops(spark, sf01).collect()} == want

    times = set(grid["time"])
    j = grid.merge(cov[cov.coverage > 0], on=["latitude", "longitude"])
    nulls = j[j.t2m.isna()].groupby(["NUTS_ID", "time"]).size()
    gaps = panel[panel.t2m.isna() & panel.time.isin(times)]
    want = {}
    for r in gaps.itertuples():
        n = int(nulls.get((r.NUTS_ID, r.time), 0))
        want[(r.NUTS_ID, r.time)] = ("missing_source" if n > 0 else "no_coverage", n)
    got = {(r.NUTS_ID, pd.Timestamp(r.time)): (r.cause, r.n_missing_cells)
           for r in zonal.gap_causes(spark, sf01).collect()}
    assert got == want


def test_compare_and_upsert_follow_the_panels(spark, sf01, inputs):
    """Methods side by side, and the newer (coverage) panel upserted over the older (points) one."""
    grid, _, _, _ = inputs
    keys = ["NUTS_ID", "time"]
    cov = zonal.regional_panel(spark, sf01).toPandas().set_index(keys)
    pts = zonal.regional_panel_points(spark, sf01).toPandas().set_index(keys)
    area = zonal.zonal_area_mean(spark, sf01).toPandas().set_index(keys)
    times = set(grid["time"])

    def val(frame, k, v="t2m"):
        if k not in frame.index:
            return None
        x = frame.loc[k, v]
        return None if pd.isna(x) else float(x)

    want = {}
    for k in (set(cov.index) | set(pts.index) | set(area.index)):
        if k[1] not in times:
            continue
        p, a, c = val(pts, k), val(area, k), val(cov, k)
        want[k] = (p, a, c, None if p is None or c is None else c - p)
    got = {(r.NUTS_ID, pd.Timestamp(r.time)): (r.t2m_points, r.t2m_area, r.t2m_coverage, r.diff)
           for r in zonal.compare_methods(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert all(_close(x, y) for x, y in zip(got[k], w)), k

    got = {(r.NUTS_ID, pd.Timestamp(r.time)): (r.t2m, r.tp) for r in zonal.upsert_panels(spark, sf01).collect()}
    assert set(got) == set(cov.index) | set(pts.index)
    for k, (t2m, tp) in got.items():
        for v, x in (("t2m", t2m), ("tp", tp)):
            new, old = val(cov, k, v), val(pts, k, v)
            assert _close(x, new if new is not None else old), (k, v)


def test_attach_regions_keeps_panel_rows(spark, sf01):
    """Every panel row once, with the region's attributes and outline unchanged."""
    raw = {r.NUTS_ID: r for r in spark.read.parquet(f"{sf01}/nuts_regions.parquet").collect()}
    panel = {(r.NUTS_ID, r.time): r for r in zonal.regional_panel(spark, sf01).collect()}
    got = zonal.attach_regions(spark, sf01).collect()
    assert len(got) == len(panel) == len({(r.NUTS_ID, r.time) for r in got})
    for r in got:
        p, src = panel[(r.NUTS_ID, r.time)], raw[r.NUTS_ID]
        assert all(_close(getattr(r, v), getattr(p, v)) for v in zonal.PANEL_VARIABLES)
        assert (r.LEVL_CODE, r.CNTR_CODE, r.NAME_LATN, r.geometry) == \
            (src.LEVL_CODE, src.CNTR_CODE, src.NAME_LATN, src.geometry)
