"""Region relations: hand-made shapes and sampled checks on the region table."""

import random

import pytest
from pyspark.sql import functions as F

import brute
from gridlake.functions import geometry as G
from gridlake.operators import overlay as O
from gridlake.operators import regions as R

GEOM = "NUTS_ID string, geometry array<array<array<struct<x:double,y:double>>>>"


def _sq(x0, y0, x1, y1, hole=None):
    ring = [{"x": float(x), "y": float(y)} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1))]
    rings = [ring]
    if hole:
        hx0, hy0, hx1, hy1 = hole
        rings.append([{"x": float(x), "y": float(y)} for x, y in ((hx0, hy0), (hx0, hy1), (hx1, hy1), (hx1, hy0))])
    return [rings]


def _measure(spark, shapes):
    raw = spark.createDataFrame(list(shapes.items()), GEOM)
    regs = R.load_regions(raw.select("NUTS_ID", F.lit(0).alias("LEVL_CODE"), F.lit("X").alias("CNTR_CODE"),
                                     F.lit("n").alias("NAME_LATN"), "geometry"))
    regs = regs.withColumn("area", G.geometry_area("geometry"))
    edges = R.region_edges(regs)
    boxes = regs.select(F.col("NUTS_ID").alias("region_id"), "min_x", "min_y", "max_x", "max_y")
    pairs = O.candidate_pairs(boxes)
    meets = O.boundary_meets(O._pair_edges(pairs, edges))
    inter = O.intersection_areas(pairs, edges, meets)
    contact = {(r.a, r.b) for r in meets.select("a", "b").distinct().collect()}
    return {(r.a, r.b): r.area for r in inter.collect()}, contact


def test_pairs_areas_and_contact(spark):
    shapes = {
        "A": _sq(0, 0, 2, 2),
        "B": _sq(2, 0, 4, 2),            # shares A's right edge
        "C": _sq(4, 2, 5, 3),            # touches B at a single corner
        "D": _sq(0.5, 0.5, 1.5, 1.5),    # inside A
        "E": _sq(1, 1, 3, 3),            # overlaps A and B
        "H": _sq(-1, -1, 3, 3, hole=(0, 0, 2, 2)),  # A sits in H's hole
        "F": _sq(10, 10, 11, 11),        # far away
    }
    area, contact = _measure(spark, shapes)
    assert area[("A", "B")] == pytest.approx(0.0, abs=1e-12) and ("A", "B") in contact
    assert area[("B", "C")] == pytest.approx(0.0, abs=1e-12) and ("B", "C") in contact
    assert area[("D", "A")] == pytest.approx(1.0) and ("D", "A") not in contact
    assert area[("A", "E")] == pytest.approx(1.0)
    assert area[("B", "E")] == pytest.approx(1.0)
    assert area[("A", "H")] == pytest.approx(0.0, abs=1e-12) and ("A", "H") in contact
    assert area[("D", "H")] == pytest.approx(0.0, abs=1e-12) and ("D", "H") not in contact
    assert area[("E", "H")] == pytest.approx(3.0)
    assert not any("F" in k for k in area)


def _sample_outside(geom_in, geom_out, n=60):
    """Share of sample points of ``geom_in`` that fall outside ``geom_out``."""
    pts = [(p["x"], p["y"]) for part in geom_in for ring in part for p in ring]
    x0, x1 = min(p[0] for p in pts), max(p[0] for p in pts)
    y0, y1 = min(p[1] for p in pts), max(p[1] for p in pts)
    inside = outside = 0
    for i in range(n):
        for j in range(n):
            x, y = x0 + (i + 0.5) * (x1 - x0) / n, y0 + (j + 0.5) * (y1 - y0) / n
            if brute.contains(geom_in, x, y):
                inside += 1
                outside += not brute.contains(geom_out, x, y)
    return outside / max(inside, 1)


def test_candidate_pairs_with_fitted_tiles(spark, monkeypatch):
    """Box pairs equal a direct comparison of all boxes, with the default tiles and with tiles fitted to
    hold at most three boxes (made-up boxes, some touching only at an edge or corner)."""
    import random

    from gridlake.operators import overlay as O
    rnd = random.Random(3)
    boxes = []
    for i in range(60):
        x, y = rnd.uniform(0, 3), rnd.uniform(0, 3)
        boxes.append((f"r{i}", x, y, x + rnd.uniform(0.05, 0.5), y + rnd.uniform(0.05, 0.5)))
    boxes += [("e1", 5.0, 5.0, 5.5, 5.5), ("e2", 5.5, 5.0, 6.0, 5.5), ("e3", 6.0, 5.5, 6.5, 6.0)]
    df = spark.createDataFrame(boxes, "region_id string, min_x double, min_y double, max_x double, max_y double")
    want = {(a[0], b[0]) for a in boxes for b in boxes
            if a[0] != b[0] and max(a[1], b[1]) <= min(a[3], b[3]) and max(a[2], b[2]) <= min(a[4], b[4])}
    assert {(r.a, r.b) for r in O.candidate_pairs(df).collect()} == want
    monkeypatch.setattr(O, "MAX_PER_TILE", 3)
    c = F.col
    assert O.fit_tile(df, [], c("min_x"), c("min_y"), c("max_x"), c("max_y"), 1.0) < 1.0
    got = O.candidate_pairs(df).collect()
    assert len(got) == len(want) and {(r.a, r.b) for r in got} == want


def test_fit_tile_stops_when_items_crowd_one_point(spark):
    """Boxes that all cover one point cannot be split by smaller tiles; the search stops at once."""
    from gridlake.operators import overlay as O
    df = spark.createDataFrame([(f"r{i}", 1.0, 1.0, 1.2, 1.2) for i in range(50)],
                               "region_id string, min_x double, min_y double, max_x double, max_y double")
    c = F.col
    assert O.fit_tile(df, [], c("min_x"), c("min_y"), c("max_x"), c("max_y"), 1.0, max_per_tile=3) == 1.0
