"""Pairwise polygon overlay: intersection areas and boundary contact of region pairs.

Candidate pairs come from an equi-join on bounding-box tiles; a pair is kept
only in the tile holding the lower-left corner of the two boxes' overlap, so
no ``distinct`` is needed.  Edges of the two regions of a pair are matched the
same way on narrow x-stripes, giving the points where boundaries meet.

The intersection area uses vertical slabs: between consecutive event
abscissae (vertices of either region and boundary crossings) no two edges
cross, so the length of ``A ∩ B`` on a vertical line is linear in x and the
midpoint rule is exact.  The length at the slab's midpoint comes from one
sweep (``aggregate``) over the sorted crossings of both regions' edges with
winding counts, so holes and islands are handled by the winding rule.

Regions must be normalised (closed rings, shells counter-clockwise, holes
clockwise) with non-overlapping parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORIENT_EPS = 1e-10


def _tiles(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(F.floor(lo / size).cast("int"), F.floor(hi / size).cast("int"))


# Tile joins pair every two items of one tile; the tile is halved until no tile
# holds more than this many items of one group, which bounds the pairs per tile.
MAX_PER_TILE = 256


def fit_tile(items: DataFrame, group: list[str], lo_x: Column, lo_y: Column, hi_x: Column, hi_y: Column,
             tile: float, max_per_tile: int | None = None) -> float:
    """Tile size for a tile join over ``items`` (boxes ``lo..hi``), starting at ``tile``.

    The tile is halved while some tile holds more than ``max_per_tile`` items of
    one ``group`` and halving still thins the densest tile (items crowding one
    point cannot be split further).  Each probe is one aggregate over the item
    table, which is small next to the grids (edges or boxes of the regions).
    """
    def worst(size: float) -> int:
        t = (items.select(*group, lo_x.alias("_lx"), lo_y.alias("_ly"), hi_x.alias("_hx"), hi_y.alias("_hy"))
                  .withColumn("tx", F.explode(_tiles(F.col("_lx"), F.col("_hx"), size)))
                  .withColumn("ty", F.explode(_tiles(F.col("_ly"), F.col("_hy"), size))))
        n = t.groupBy(*group, "tx", "ty").count().agg(F.max("count")).first()[0]
        return int(n or 0)

    limit = MAX_PER_TILE if max_per_tile is None else max_per_tile
    current = worst(tile)
    while current > limit:
        finer = worst(tile / 2)
        if finer > 0.9 * current:
            break
        tile, current = tile / 2, finer
    return tile


def candidate_pairs(boxes: DataFrame, tile: float | None = None) -> DataFrame:
    """Ordered pairs ``a != b`` of regions whose closed bounding boxes meet.

    ``boxes``: ``region_id, min_x, min_y, max_x, max_y``.  Without a ``tile``,
    the size is fitted to the boxes, starting at 1 degree.
    """
    if tile is None:
        tile = fit_tile(boxes, [], F.col("min_x"), F.col("min_y"), F.col("max_x"), F.col("max_y"), 1.0)
    t = (boxes.withColumn("tx", F.explode(_tiles(F.col("min_x"), F.col("max_x"), tile)))
              .withColumn("ty", F.explode(_tiles(F.col("min_y"), F.col("max_y"), tile))))
    a = t.select(*[F.col(c).alias(f"a_{c}") for c in ("region_id", "min_x", "min_y", "max_x", "max_y")], "tx", "ty")
    b = t.select(*[F.col(c).alias(f"b_{c}") for c in ("region_id", "min_x", "min_y", "max_x", "max_y")], "tx", "ty")
    rx = F.greatest("a_min_x", "b_min_x")
    ry = F.greatest("a_min_y", "b_min_y")
    j = a.join(b, ["tx", "ty"]).filter(
        (F.col("a_region_id") != F.col("b_region_id"))
        & (rx <= F.least("a_max_x", "b_max_x")) & (ry <= F.least("a_max_y", "b_max_y"))
        & (F.floor(rx / tile) == F.col("tx")) & (F.floor(ry / tile) == F.col("ty")))
    return j.select(F.col("a_region_id").alias("a"), F.col("b_region_id").alias("b"),
                    F.greatest("a_min_x", "b_min_x").alias("lo"), F.least("a_max_x", "b_max_x").alias("hi"))


def _pair_edges(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges of both regions of each pair, tagged with the side (``s`` = 0 for a, 1 for b)."""
    e = edges.select("region_id", "x1", "y1", "x2", "y2")
    ea = pairs.join(e.withColumnRenamed("region_id", "a"), "a").withColumn("s", F.lit(0))
    eb = pairs.join(e.withColumnRenamed("region_id", "b"), "b").withColumn("s", F.lit(1))
    cols = ["a", "b", "lo", "hi", "s", "x1", "y1", "x2", "y2"]
    return ea.select(*cols).unionByName(eb.select(*cols))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _sign(d: Column) -> Column:
    return F.when(F.abs(d) <= ORIENT_EPS, F.lit(0)).when(d > 0, F.lit(1)).otherwise(F.lit(-1))


def boundary_meets(pair_edges: DataFrame, tile: float | None = None) -> DataFrame:
    """Points where an edge of ``a`` meets an edge of ``b`` (closed segments).

    Edges are matched on square tiles of their bounding boxes and each edge
    pair is kept only in the tile holding the lower-left corner of the
    overlap of their boxes.  Without a ``tile``, the size is fitted to the
    edges of each side of each pair, starting at 0.5 degrees.  Output
    ``a, b, x``: ``x`` is the abscissa of a transversal meeting (NULL for a
    collinear overlap); a pair with any row has boundary contact.
    """
    if tile is None:
        x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
        tile = fit_tile(pair_edges, ["a", "b", "s"], F.least(x1, x2), F.least(y1, y2),
                        F.greatest(x1, x2), F.greatest(y1, y2), 0.5)

    def side(s: int, p: str) -> DataFrame:
        e = pair_edges.filter(F.col("s") == s)
        e = (e.withColumn("tx", F.explode(_tiles(F.least("x1", "x2"), F.greatest("x1", "x2"), tile)))
              .withColumn("ty", F.explode(_tiles(F.least("y1", "y2"), F.greatest("y1", "y2"), tile))))
        return e.select("a", "b", "tx", "ty", *[F.col(c).alias(f"{p}{c}") for c in ("x1", "y1", "x2", "y2")])

    j = side(0, "p").join(side(1, "q"), ["a", "b", "tx", "ty"])
    px1, py1, px2, py2 = (F.col(f"p{c}") for c in ("x1", "y1", "x2", "y2"))
    qx1, qy1, qx2, qy2 = (F.col(f"q{c}") for c in ("x1", "y1", "x2", "y2"))
    rx = F.greatest(F.least(px1, px2), F.least(qx1, qx2))
    ry = F.greatest(F.least(py1, py2), F.least(qy1, qy2))
    boxes = ((rx <= F.least(F.greatest(px1, px2), F.greatest(qx1, qx2)))
             & (ry <= F.least(F.greatest(py1, py2), F.greatest(qy1, qy2)))
             & (F.floor(rx / tile) == F.col("tx")) & (F.floor(ry / tile) == F.col("ty")))
    j = j.filter(boxes)
    d1, d2 = _orient(qx1, qy1, qx2, qy2, px1, py1), _orient(qx1, qy1, qx2, qy2, px2, py2)
    d3, d4 = _orient(px1, py1, px2, py2, qx1, qy1), _orient(px1, py1, px2, py2, qx2, qy2)
    s1, s2, s3, s4 = _sign(d1), _sign(d2), _sign(d3), _sign(d4)
    collinear = (s1 == 0) & (s2 == 0)
    meets = collinear | ((s1 * s2 <= 0) & (s3 * s4 <= 0))
    x = F.when(~collinear & (s1 != s2), px1 + F.try_divide(d1, d1 - d2) * (px2 - px1))
    return j.filter(meets).select("a", "b", x.alias("x"))


def intersection_areas(pairs: DataFrame, edges: DataFrame, meets: DataFrame) -> DataFrame:
    """Planar area of ``a ∩ b`` for each pair: ``a, b, area``."""
    pe = _pair_edges(pairs, edges)
    lo, hi = F.col("lo"), F.col("hi")
    # Event abscissae inside the common x-range: its ends, vertices, boundary crossings.
    ev = (pe.select("a", "b", "lo", "hi", F.explode(F.array("x1", "x2")).alias("x"))
            .unionByName(pairs.select("a", "b", "lo", "hi", F.col("lo").alias("x")))
            .unionByName(pairs.select("a", "b", "lo", "hi", F.col("hi").alias("x")))
            .unionByName(meets.filter(F.col("x").isNotNull()).join(pairs, ["a", "b"]).select("a", "b", "lo", "hi", "x"))
            .filter((F.col("x") >= lo) & (F.col("x") <= hi))
            .select("a", "b", "x").distinct())
    w = Window.partitionBy("a", "b").orderBy("x")
    ranked = ev.select("a", "b", "x", (F.row_number().over(w) - 1).alias("k"),
                       F.lead("x").over(w).alias("x_next"))
    slabs = (ranked.filter(F.col("x_next").isNotNull())
                   .select("a", "b", "k", ((F.col("x") + F.col("x_next")) / 2).alias("xm"),
                           (F.col("x_next") - F.col("x")).alias("width")))
    # Each edge, clipped to the common x-range, starts and ends on an event;
    # it spans exactly the slabs between those two events' ranks.
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    ends = ranked.select("a", "b", "x", "k")
    e = (pe.filter(x1 != x2)
           .withColumns({"xl": F.greatest(F.least(x1, x2), lo), "xr": F.least(F.greatest(x1, x2), hi)})
           .filter(F.col("xl") < F.col("xr")))
    e = (e.join(ends.withColumnsRenamed({"x": "xl", "k": "kl"}), ["a", "b", "xl"])
          .join(ends.withColumnsRenamed({"x": "xr", "k": "kr"}), ["a", "b", "xr"]))
    spans = e.select("a", "b", "s", "x1", "y1", "x2", "y2",
                     F.explode(F.sequence(F.col("kl"), F.col("kr") - 1)).alias("k"))
    cross = (spans.join(slabs, ["a", "b", "k"])
                  .select("a", "b", "xm", "width",
                          (y1 + (F.col("xm") - x1) * (y2 - y1) / (x2 - x1)).alias("y"),
                          F.when(x2 > x1, 1).otherwise(-1).alias("d"), "s"))
    per_slab = cross.groupBy("a", "b", "xm", "width").agg(
        F.array_sort(F.collect_list(F.struct("y", "d", "s"))).alias("c"))
    init = F.struct(F.lit(0).alias("wa"), F.lit(0).alias("wb"), F.lit(None).cast("double").alias("y"),
                    F.lit(0.0).alias("len"))

    def step(acc: Column, c: Column) -> Column:
        inside = (acc["wa"] > 0) & (acc["wb"] > 0)
        add = F.when(inside, c["y"] - acc["y"]).otherwise(F.lit(0.0))
        return F.struct((acc["wa"] + F.when(c["s"] == 0, c["d"]).otherwise(0)).alias("wa"),
                        (acc["wb"] + F.when(c["s"] == 1, c["d"]).otherwise(0)).alias("wb"),
                        c["y"].alias("y"), (acc["len"] + add).alias("len"))

    length = F.aggregate("c", init, step)["len"]
    areas = per_slab.groupBy("a", "b").agg(F.sum(F.col("width") * length).alias("area"))
    return pairs.select("a", "b").join(areas, ["a", "b"], "left").fillna(0.0, ["area"])
