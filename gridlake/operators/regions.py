"""Regions on a grid: exact cell coverage and cell-centre membership.

Both operators work on the polygon *edges*, never on whole polygons, so the
work grows with the perimeter plus the number of covered cells, and no cell is
ever tested against a whole polygon (no nested-loop join).

Coverage follows Green's theorem.  In grid units (cell ``(ix, iy)`` spans
``[ix, ix+1] x [iy, iy+1]``) every edge is cut at the grid lines it crosses.
A piece inside cell ``(ix, iy)`` adds ``-dx * (mean height above the cell's
floor)`` to that cell and ``-dx`` to every cell below it in the same column.
The second term is a running sum down each column (a window partitioned by
region and column), and the rows between two pieces that carry a non-zero
running sum are wholly covered; ``sequence`` fills them in.

Membership of cell centres is the winding number of the centre: the signed
crossings of the region's edges above it on its column's centre line.  Again
a running sum down the column, with the rows between crossings filled in, and
centres lying on an edge are added as boundary points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions import geometry as G
from gridlake.functions.grid import GridSpec
from gridlake.operators.overlay import fit_tile

EPS = 1e-9


def load_regions(regions: DataFrame) -> DataFrame:
    """Validated, normalised regions: hierarchy fields, clean names, closed CCW shells, bbox.

    Fails the job on a null or repeated id and on a null or empty geometry.
    The checks sit inside the id column, so they cannot be pruned away.
    """
    dup = F.count(F.lit(1)).over(Window.partitionBy("NUTS_ID"))
    bad_geom = F.col("geometry").isNull() | (F.size("geometry") == 0)
    checked_id = (F.when(F.col("NUTS_ID").isNull(), F.raise_error(F.lit("region with a null NUTS_ID")))
                  .when(dup > 1, F.raise_error(F.concat(F.lit("repeated NUTS_ID "), F.col("NUTS_ID"))))
                  .when(bad_geom, F.raise_error(F.concat(F.lit("null or empty geometry for "), F.col("NUTS_ID"))))
                  .otherwise(F.col("NUTS_ID")))
    geom = G.normalise_geometry("geometry")
    b = G.bounds("geometry")
    return regions.select(
        checked_id.alias("NUTS_ID"),
        F.col("LEVL_CODE").cast("int").alias("level"),
        F.when(F.col("LEVL_CODE") > 0, F.expr("substring(NUTS_ID, 1, length(NUTS_ID) - 1)")).alias("parent_id"),
        F.col("CNTR_CODE").alias("country"),
        G.clean_name("NAME_LATN").alias("name"),
        geom.alias("geometry"),
        *[c.alias(k) for k, c in b.items()],
    )


def ring_edges(regions: DataFrame, id_col: str = "NUTS_ID", geom: str = "geometry") -> DataFrame:
    """One row per edge of a *normalised* geometry, as stored: ``region_id, part, ring, i, n, x1, y1, x2, y2``."""
    parts = regions.select(F.col(id_col).alias("region_id"), F.posexplode(geom).alias("part", "rings"))
    rings = parts.select("region_id", "part", F.posexplode("rings").alias("ring", "v"))
    rings = rings.filter(F.size("v") >= 2)
    v = F.col("v")
    edge = F.transform(F.sequence(F.lit(0), F.size(v) - 2), lambda i: F.struct(
        i.alias("i"), F.get(v, i)["x"].alias("x1"), F.get(v, i)["y"].alias("y1"),
        F.get(v, i + 1)["x"].alias("x2"), F.get(v, i + 1)["y"].alias("y2")))
    return (rings.select("region_id", "part", "ring", (F.size(v) - 1).alias("n"), F.explode(edge).alias("e"))
                 .select("region_id", "part", "ring", "e.i", "n", "e.x1", "e.y1", "e.x2", "e.y2"))


RING_KEY = ["region_id", "part", "ring"]


def _sign(d: Column) -> Column:
    return F.when(F.abs(d) <= 1e-12, F.lit(0)).when(d > 0, F.lit(1)).otherwise(F.lit(-1))


def self_crossings(edges: DataFrame, tile: float | None = None) -> DataFrame:
    """Points where a ring crosses itself: ``region_id, part, ring, i, t, x, y`` (once per edge).

    Edges of a ring are paired on square tiles; without a ``tile``, its size is
    fitted to the edges of each ring, starting at 0.5 degrees.
    """
    if tile is None:
        x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
        tile = fit_tile(edges, RING_KEY, F.least(x1, x2), F.least(y1, y2), F.greatest(x1, x2),
                        F.greatest(y1, y2), 0.5)
    def tiles(lo, hi):
        return F.sequence(F.floor(lo / tile).cast("int"), F.floor(hi / tile).cast("int"))

    t = (edges.withColumn("tx", F.explode(tiles(F.least("x1", "x2"), F.greatest("x1", "x2"))))
              .withColumn("ty", F.explode(tiles(F.least("y1", "y2"), F.greatest("y1", "y2")))))
    p = t.select(*RING_KEY, "tx", "ty", "n", *[F.col(c).alias(f"p{c}") for c in ("i", "x1", "y1", "x2", "y2")])
    q = t.select(*RING_KEY, "tx", "ty", *[F.col(c).alias(f"q{c}") for c in ("i", "x1", "y1", "x2", "y2")])
    j = p.join(q, [*RING_KEY, "tx", "ty"]).filter(
        (F.col("pi") < F.col("qi")) & (F.col("qi") != F.col("pi") + 1)
        & ~((F.col("pi") == 0) & (F.col("qi") == F.col("n") - 1)))
    px1, py1, px2, py2 = (F.col(f"p{c}") for c in ("x1", "y1", "x2", "y2"))
    qx1, qy1, qx2, qy2 = (F.col(f"q{c}") for c in ("x1", "y1", "x2", "y2"))
    rx = F.greatest(F.least(px1, px2), F.least(qx1, qx2))
    ry = F.greatest(F.least(py1, py2), F.least(qy1, qy2))
    j = j.filter((F.floor(rx / tile) == F.col("tx")) & (F.floor(ry / tile) == F.col("ty")))

    def orient(ax, ay, bx, by, cx, cy):
        return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)

    d1, d2 = orient(qx1, qy1, qx2, qy2, px1, py1), orient(qx1, qy1, qx2, qy2, px2, py2)
    d3, d4 = orient(px1, py1, px2, py2, qx1, qy1), orient(px1, py1, px2, py2, qx2, qy2)
    proper = (_sign(d1) * _sign(d2) < 0) & (_sign(d3) * _sign(d4) < 0)
    tp, tq = d1 / (d1 - d2), d3 / (d3 - d4)
    j = j.filter(proper).select(*RING_KEY, "pi", "qi", tp.alias("tp"), tq.alias("tq"),
                                (px1 + tp * (px2 - px1)).alias("x"), (py1 + tp * (py2 - py1)).alias("y"))
    return (j.select(*RING_KEY, F.col("pi").alias("i"), F.col("tp").alias("t"), "x", "y")
             .unionByName(j.select(*RING_KEY, F.col("qi").alias("i"), F.col("tq").alias("t"), "x", "y")))


def _split_loops(points: Column) -> Column:
    """Split a closed vertex sequence at repeated points into simple closed loops.

    A stack walk: when a point already on the stack comes back, the stretch
    since its first visit is a loop of its own.
    """
    pt_type = "array<struct<x:double,y:double>>"
    init = F.struct(F.array().cast(pt_type).alias("stack"), F.array().cast(f"array<{pt_type}>").alias("loops"))

    def step(acc: Column, p: Column) -> Column:
        stack = acc["stack"]
        pos = F.array_position(stack, p)
        loop = F.concat(F.slice(stack, F.greatest(pos, F.lit(1)), F.size(stack) - pos + 1), F.array(p))
        return F.when(pos > 0, F.struct(F.slice(stack, 1, F.greatest(pos, F.lit(1))).alias("stack"),
                                        F.concat(acc["loops"], F.array(loop)).alias("loops"))) \
                .otherwise(F.struct(F.concat(stack, F.array(p)).alias("stack"), acc["loops"].alias("loops")))

    return F.aggregate(points, init, step)["loops"]


def region_edges(regions: DataFrame, id_col: str = "NUTS_ID", geom: str = "geometry") -> DataFrame:
    """Edges of valid rings: ``region_id, part, ring, x1, y1, x2, y2``.

    A region is the set its outlines enclose.  A ring that crosses itself is
    split at its crossings into simple loops, each oriented like its ring
    (counter-clockwise for shells, clockwise for holes), so that signed-area
    and winding-number methods both see every lobe as inside.  Rings without
    crossings (nearly all) pass through untouched.
    """
    from gridlake.session import materialise
    edges, _ = materialise(ring_edges(regions, id_col, geom), "work", "ring_edges")
    cross = self_crossings(edges)
    bad = cross.select(*RING_KEY).distinct()
    cols = [*RING_KEY, "x1", "y1", "x2", "y2"]
    good = edges.join(bad, RING_KEY, "left_anti").select(*cols)
    verts = (edges.join(bad, RING_KEY).select(*RING_KEY, "i", F.lit(0.0).alias("t"),
                                              F.col("x1").alias("x"), F.col("y1").alias("y"))
                  .unionByName(cross))
    seq = verts.groupBy(*RING_KEY).agg(F.array_sort(F.collect_list(F.struct("i", "t", "x", "y"))).alias("v"))
    pts = F.transform("v", lambda r: F.struct(r["x"].alias("x"), r["y"].alias("y")))
    seq = seq.select(*RING_KEY, F.concat(pts, F.array(F.get(pts, 0))).alias("pts"))
    loops = seq.select(*RING_KEY, F.explode(_split_loops(F.col("pts"))).alias("loop")).filter(F.size("loop") >= 4)
    area = G.ring_signed_area(F.col("loop"))
    flip = F.when(F.col("ring") == 0, area < 0).otherwise(area > 0)
    loops = loops.withColumn("loop", F.when(flip, F.reverse("loop")).otherwise(F.col("loop")))
    lp = F.col("loop")
    split = (loops.select(*RING_KEY, F.explode(F.transform(F.sequence(F.lit(0), F.size(lp) - 2), lambda i: F.struct(
                 F.get(lp, i)["x"].alias("x1"), F.get(lp, i)["y"].alias("y1"),
                 F.get(lp, i + 1)["x"].alias("x2"), F.get(lp, i + 1)["y"].alias("y2")))).alias("e"))
                  .select(*RING_KEY, "e.*"))
    return good.unionByName(split)


def edge_area(edges: DataFrame) -> DataFrame:
    """Area of each region from its valid edges (shoelace over all rings): ``region_id, area``."""
    return edges.groupBy("region_id").agg(
        (F.sum(F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")) / 2).alias("area"))


def _crossings(lo: Column, hi: Column, a: Column, b: Column) -> Column:
    """Edge parameters t in [0, 1] where a + t (b - a) meets an integer in [lo, hi]."""
    return F.when((b != a) & (F.ceil(lo) <= F.floor(hi)), F.transform(
        F.sequence(F.ceil(lo), F.floor(hi)),
        lambda k: F.try_divide(k.cast("double") - a, b - a))).otherwise(F.array().cast("array<double>"))


Extent = tuple[int, int, int, int]  # iy_min, iy_max, ix_min, ix_max of a grid


def coverage_weights(edges: DataFrame, grid: GridSpec, extent: Extent | None = None) -> DataFrame:
    """Fraction of each grid cell covered by each region: ``region_id, iy, ix, coverage``.

    Exact planar coverage (area of cell ∩ region / cell area), for regions made of
    non-overlapping parts whose holes lie inside their shells.  Rows with coverage
    at or below 1e-9 are dropped; rounding noise near 1 is snapped to 1.

    With an ``extent`` only cells of that index box are produced.  Columns are
    independent, so other columns are dropped outright; pieces north of the box
    collapse into one carry row (they matter only through the running sum) and
    pieces south of it into one floor row, so fills still reach the box's edge.
    """
    s = grid.step
    X1 = (F.col("x1") - F.lit(grid.lon_origin)) / F.lit(s) + F.lit(0.5)
    X2 = (F.col("x2") - F.lit(grid.lon_origin)) / F.lit(s) + F.lit(0.5)
    Y1 = (F.col("y1") - F.lit(grid.lat_origin)) / F.lit(s) + F.lit(0.5)
    Y2 = (F.col("y2") - F.lit(grid.lat_origin)) / F.lit(s) + F.lit(0.5)
    e = (edges.select("region_id", X1.alias("X1"), Y1.alias("Y1"), X2.alias("X2"), Y2.alias("Y2"))
              .filter(F.col("X1") != F.col("X2")))  # vertical edges add no area
    X1, Y1, X2, Y2 = (F.col(c) for c in ("X1", "Y1", "X2", "Y2"))
    ts = F.array_sort(F.array_distinct(F.concat(
        F.array(F.lit(0.0), F.lit(1.0)),
        _crossings(F.least(X1, X2), F.greatest(X1, X2), X1, X2),
        _crossings(F.least(Y1, Y2), F.greatest(Y1, Y2), Y1, Y2))))
    pieces = F.transform(F.sequence(F.lit(0), F.size(ts) - 2),
                         lambda j: F.struct(F.get(ts, j).alias("ta"), F.get(ts, j + 1).alias("tb")))
    p = e.select("region_id", "X1", "Y1", "X2", "Y2", F.explode(pieces).alias("p"))
    ta, tb = F.col("p.ta"), F.col("p.tb")
    ax, bx = X1 + ta * (X2 - X1), X1 + tb * (X2 - X1)
    ay, by = Y1 + ta * (Y2 - Y1), Y1 + tb * (Y2 - Y1)
    p = p.filter(tb > ta).select(
        "region_id",
        F.floor((ax + bx) / 2).cast("int").alias("ix"),
        F.floor((ay + by) / 2).cast("int").alias("iy"),
        (bx - ax).alias("dx"), ((ay + by) / 2).alias("ym"))
    trap = -F.col("dx") * (F.col("ym") - F.col("iy"))
    if extent is not None:
        y0, y1, x0, x1 = extent
        p = p.filter(F.col("ix").between(x0, x1))
        outside = (F.col("iy") > y1) | (F.col("iy") < y0)
        trap = F.when(outside, F.lit(0.0)).otherwise(trap)
        p = p.withColumn("iy", F.when(F.col("iy") > y1, F.lit(y1 + 1))
                                .when(F.col("iy") < y0, F.lit(y0 - 1)).otherwise(F.col("iy")))
    cells = p.groupBy("region_id", "ix", "iy").agg(F.sum(trap).alias("trap"), F.sum(-F.col("dx")).alias("below"))
    col_w = Window.partitionBy("region_id", "ix").orderBy(F.col("iy").desc())
    above = F.coalesce(F.sum("below").over(col_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    cells = cells.select(
        "region_id", "ix", "iy",
        (F.col("trap") + above).alias("coverage"),
        (above + F.col("below")).alias("fill"),
        F.lead("iy").over(col_w).alias("next_iy"))
    edge_cells = cells.select("region_id", "ix", "iy", "coverage")
    inner = (cells.filter((F.col("next_iy") < F.col("iy") - 1) & (F.abs("fill") > EPS))
                  .select("region_id", "ix",
                          F.explode(F.sequence(F.col("next_iy") + 1, F.col("iy") - 1)).alias("iy"),
                          F.col("fill").alias("coverage")))
    c = F.col("coverage")
    snapped = F.when(F.abs(c - 1.0) < 1e-12, F.lit(1.0)).otherwise(F.least(c, F.lit(1.0)))
    out = edge_cells.unionByName(inner).filter(c > EPS)
    if extent is not None:
        out = out.filter(F.col("iy").between(extent[0], extent[1]))
    return out.select("region_id", "iy", "ix", snapped.alias("coverage"))


def centre_membership(edges: DataFrame, grid: GridSpec, extent: Extent | None = None) -> DataFrame:
    """Cells whose centre lies inside a region or on its boundary: ``region_id, iy, ix``.

    Interior: non-zero winding number from the crossings above the centre.
    Boundary: centres within 1e-9 degrees of an edge.
    """
    s, lat0, lon0 = grid.step, grid.lat_origin, grid.lon_origin
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    lo_x, hi_x = F.least(x1, x2), F.greatest(x1, x2)
    # Candidate centre columns of each edge (one extra on each side, then exact tests).
    ix_lo = F.floor((lo_x - F.lit(lon0)) / F.lit(s)).cast("int")
    ix_hi = F.ceil((hi_x - F.lit(lon0)) / F.lit(s)).cast("int")
    if extent is not None:
        ix_lo, ix_hi = F.greatest(ix_lo, F.lit(extent[2])), F.least(ix_hi, F.lit(extent[3]))
    cols = (edges.filter(ix_lo <= ix_hi)
                 .select("region_id", "x1", "y1", "x2", "y2", F.explode(F.sequence(ix_lo, ix_hi)).alias("ix"))
                 .withColumn("xc", grid.lon(F.col("ix"))))
    xc = F.col("xc")
    slanted = x2 != x1
    yc = y1 + F.try_divide((xc - x1) * (y2 - y1), x2 - x1)

    # Crossings of the centre line x = xc, half-open in x so a vertex counts once.
    cross = (cols.filter(slanted & (xc >= lo_x) & (xc < hi_x))
                 .select("region_id", "ix", yc.alias("yc"),
                         F.when(x2 < x1, F.lit(1)).otherwise(F.lit(-1)).alias("w")))
    w = Window.partitionBy("region_id", "ix").orderBy(F.col("yc").desc())
    runs = cross.select(
        "region_id", "ix", "yc",
        F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("winding"),
        F.lead("yc").over(w).alias("y_below"))
    iy_lo = F.floor((F.col("y_below") - F.lit(lat0)) / F.lit(s)).cast("int")
    iy_hi = F.ceil((F.col("yc") - F.lit(lat0)) / F.lit(s)).cast("int")
    if extent is not None:
        iy_lo, iy_hi = F.greatest(iy_lo, F.lit(extent[0])), F.least(iy_hi, F.lit(extent[1]))
    interior = (runs.filter((F.col("winding") != 0) & F.col("y_below").isNotNull() & (iy_lo <= iy_hi))
                    .select("region_id", "ix", "yc", "y_below",
                            F.explode(F.sequence(iy_lo, iy_hi)).alias("iy"))
                    .filter((grid.lat(F.col("iy")) > F.col("y_below")) & (grid.lat(F.col("iy")) < F.col("yc")))
                    .select("region_id", "iy", "ix"))

    # Centres on a slanted or horizontal edge.
    on_slanted = (cols.filter(slanted & (xc >= lo_x) & (xc <= hi_x))
                      .withColumn("iy", grid.iy(yc))
                      .filter(F.abs(grid.lat(F.col("iy")) - yc) <= EPS)
                      .select("region_id", "iy", "ix"))
    # Centres on a vertical edge.
    lo_y, hi_y = F.least(y1, y2), F.greatest(y1, y2)
    vert = (edges.filter(x1 == x2)
                 .withColumn("ix", grid.ix(x1))
                 .filter(F.abs(grid.lon(F.col("ix")) - x1) <= EPS)
                 .select("region_id", "ix", lo_y.alias("lo_y"), hi_y.alias("hi_y"),
                         F.explode(F.sequence(F.floor((lo_y - F.lit(lat0)) / F.lit(s)).cast("int"),
                                              F.ceil((hi_y - F.lit(lat0)) / F.lit(s)).cast("int"))).alias("iy"))
                 .filter((grid.lat(F.col("iy")) >= F.col("lo_y") - EPS)
                         & (grid.lat(F.col("iy")) <= F.col("hi_y") + EPS))
                 .select("region_id", "iy", "ix"))
    out = interior.unionByName(on_slanted).unionByName(vert)
    if extent is not None:
        out = out.filter(F.col("iy").between(extent[0], extent[1]) & F.col("ix").between(extent[2], extent[3]))
    return out.distinct()


def grid_cells(grid_df: DataFrame, grid: GridSpec, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Distinct cells of a grid with their indices: ``iy, ix, latitude, longitude``.

    Only the two coordinate columns are read; the distinct runs partially on
    each partition before the shuffle.
    """
    return (grid_df.select(F.col(lat).alias("latitude"), F.col(lon).alias("longitude")).distinct()
                   .withColumns({"iy": grid.iy("latitude"), "ix": grid.ix("longitude")}))
