"""Exact coverage and centre membership against brute-force geometry."""

import pytest
from pyspark.sql import functions as F

import brute
from gridlake.functions.grid import GridSpec, LAND_GRID
from gridlake.operators import regions as R
from gridlake.plans import zonal

UNIT = GridSpec(step=1.0, lat_origin=0.5, lon_origin=0.5)  # unit cells with edges on the integers
GEOM = "id string, geometry array<array<array<struct<x:double,y:double>>>>"


def _ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def _regions(spark, shapes):
    rows = [(rid, geom) for rid, geom in shapes.items()]
    df = spark.createDataFrame(rows, GEOM)
    return df.select(F.col("id").alias("region_id"), R.load_regions(
        df.select(F.col("id").alias("NUTS_ID"), F.lit(0).alias("LEVL_CODE"), F.lit("X").alias("CNTR_CODE"),
                  F.lit("n").alias("NAME_LATN"), "geometry"))["geometry"])


def _coverage(spark, shapes, grid=UNIT):
    raw = spark.createDataFrame(list(shapes.items()), GEOM)
    regs = R.load_regions(raw.select(F.col("id").alias("NUTS_ID"), F.lit(0).alias("LEVL_CODE"),
                                     F.lit("X").alias("CNTR_CODE"), F.lit("n").alias("NAME_LATN"), "geometry"))
    edges = R.region_edges(regs)
    cov = {(r.region_id, r.iy, r.ix): r.coverage for r in R.coverage_weights(edges, grid).collect()}
    mem = {(r.region_id, r.iy, r.ix) for r in R.centre_membership(edges, grid).collect()}
    return cov, mem


def test_triangle_either_winding(spark):
    tri = [[_ring((0, 0), (2, 0), (0, 2), (0, 0))]]
    tri_cw = [[_ring((0, 0), (0, 2), (2, 0))]]  # clockwise, not closed
    cov, _ = _coverage(spark, {"a": tri, "b": tri_cw})
    for rid in "ab":
        got = {(iy, ix): c for (r, iy, ix), c in cov.items() if r == rid}
        assert got == pytest.approx({(0, 0): 1.0, (0, 1): 0.5, (1, 0): 0.5})


def test_square_with_hole(spark):
    sq = [[_ring((0, 0), (3, 0), (3, 3), (0, 3), (0, 0)), _ring((1, 1), (2, 1), (2, 2), (1, 2), (1, 1))]]
    cov, mem = _coverage(spark, {"h": sq})
    assert len(cov) == 8 and all(c == 1.0 for c in cov.values())
    assert ("h", 1, 1) not in cov
    # The centre (1.5, 1.5) lies in the hole; the other eight centres are inside.
    assert ("h", 1, 1) not in mem and len(mem) == 8


def test_small_square_has_coverage_but_no_centre(spark):
    small = [[_ring((0.1, 0.1), (0.3, 0.1), (0.3, 0.3), (0.1, 0.3))]]
    cov, mem = _coverage(spark, {"s": small})
    assert cov == pytest.approx({("s", 0, 0): 0.04})
    assert mem == set()


def test_centre_on_shared_border_belongs_to_both(spark):
    left = [[_ring((0, 0), (1.5, 0), (1.5, 1), (0, 1))]]
    right = [[_ring((1.5, 0), (3, 0), (3, 1), (1.5, 1))]]
    cov, mem = _coverage(spark, {"l": left, "r": right})
    assert ("l", 0, 1) in mem and ("r", 0, 1) in mem
    assert cov[("l", 0, 1)] == pytest.approx(0.5) and cov[("r", 0, 1)] == pytest.approx(0.5)


def test_coverage_and_membership_match_brute_force(spark, sf01):
    regions = {r["NUTS_ID"]: r["geometry"] for r in spark.read.parquet(f"{sf01}/nuts_regions.parquet")
               .select("NUTS_ID", "geometry").collect()}
    cells = [(r.latitude, r.longitude) for r in
             zonal.R.grid_cells(zonal.clean_climate_grid(spark, sf01), LAND_GRID).collect()]
    want_cov, want_mem = {}, set()
    for rid, g in regions.items():
        pts = [(p["x"], p["y"]) for part in g for ring in part for p in ring]
        x0, x1 = min(p[0] for p in pts), max(p[0] for p in pts)
        y0, y1 = min(p[1] for p in pts), max(p[1] for p in pts)
        segs = brute._segments(g)
        cross = brute._crossing_xs(segs)
        for lat, lon in cells:
            if lon + 0.05 < x0 or lon - 0.05 > x1 or lat + 0.05 < y0 or lat - 0.05 > y1:
                continue
            c = brute.coverage(g, lat, lon, 0.05, segs, cross)
            if c > 1e-9:
                want_cov[(rid, lat, lon)] = c
            if brute.contains(g, lon, lat):
                want_mem.add((rid, lat, lon))
    got_cov = {(r[0], r[1], r[2]): r[3] for r in zonal.cell_coverage(spark, sf01).collect()}
    assert set(got_cov) == set(want_cov)
    for k, c in want_cov.items():
        assert got_cov[k] == pytest.approx(c, abs=1e-9)
    assert any(c < 0.999 for c in want_cov.values())  # fractional cells are exercised
    got_mem = {tuple(r) for r in zonal.cells_in_regions(spark, sf01).collect()}
    assert got_mem == want_mem


def test_children_coverage_adds_up_to_parent(spark, sf01):
    cov = zonal.cell_coverage(spark, sf01)
    kids = (cov.filter(F.length("NUTS_ID") > 2)
               .groupBy(F.expr("substring(NUTS_ID, 1, length(NUTS_ID) - 1)").alias("NUTS_ID"),
                        "latitude", "longitude").agg(F.sum("coverage").alias("kids")))
    parents = kids.select("NUTS_ID").distinct()
    j = (kids.join(cov.join(parents, "NUTS_ID"), ["NUTS_ID", "latitude", "longitude"], "full")
             .fillna(0.0, ["kids", "coverage"]))
    assert j.count() > 0
    worst = j.agg(F.max(F.abs(F.col("kids") - F.col("coverage")))).first()[0]
    assert worst < 1e-9


@pytest.mark.parametrize("extent", [(480, 500, -40, -20), (500, 520, -25, -10), (430, 700, 100, 130)])
def test_extent_clipping_is_exact(spark, sf01, extent):
    job = zonal.RegionJob(spark, sf01)
    edges = job.edges()
    y0, y1, x0, x1 = extent
    inside = (F.col("iy").between(y0, y1)) & (F.col("ix").between(x0, x1))
    full = {(r.region_id, r.iy, r.ix): r.coverage for r in R.coverage_weights(edges, LAND_GRID).filter(inside).collect()}
    clip = {(r.region_id, r.iy, r.ix): r.coverage for r in R.coverage_weights(edges, LAND_GRID, extent).collect()}
    assert set(full) == set(clip) and len(full) > 0
    for k, v in full.items():
        assert clip[k] == pytest.approx(v, abs=1e-9)
    full_m = {tuple(r) for r in R.centre_membership(edges, LAND_GRID).filter(inside).collect()}
    clip_m = {tuple(r) for r in R.centre_membership(edges, LAND_GRID, extent).collect()}
    assert full_m == clip_m


def test_region_load_normalises_every_region(spark, sf01):
    """Hierarchy fields, clean names, closed rings oriented shell-CCW / hole-CW and boxes, region by region."""
    import re

    from gridlake.plans import hierarchy

    def signed(ring):
        return sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(ring, ring[1:])) / 2

    raw = {r.NUTS_ID: r for r in spark.read.parquet(f"{sf01}/nuts_regions.parquet").collect()}
    got = {r.NUTS_ID: r for r in hierarchy.region_load(spark, sf01).collect()}
    assert set(got) == set(raw)
    for rid, r in got.items():
        src = raw[rid]
        assert r.level == src.LEVL_CODE and r.country == src.CNTR_CODE
        assert r.parent_id == (rid[:-1] if src.LEVL_CODE > 0 else None)
        assert r.name == re.sub(r"\s+", " ", src.NAME_LATN).strip()
        pts = [p for part in src.geometry for ring in part for p in ring]
        assert (r.min_x, r.min_y, r.max_x, r.max_y) == (min(p.x for p in pts), min(p.y for p in pts),
                                                        max(p.x for p in pts), max(p.y for p in pts))
        assert len(r.geometry) == len(src.geometry)
        for part, src_part in zip(r.geometry, src.geometry):
            assert len(part) == len(src_part)
            for j, (ring, src_ring) in enumerate(zip(part, src_part)):
                assert ring[0] == ring[-1]
                open_src = [(p.x, p.y) for p in src_ring]
                if open_src[0] == open_src[-1]:
                    open_src = open_src[:-1]
                open_got = [(p.x, p.y) for p in ring[:-1]]
                assert open_got in (open_src, open_src[:1] + open_src[1:][::-1])
                area = signed(ring)
                assert area >= 0 if j == 0 else area <= 0
