"""Column expressions on polygon outlines.

A geometry is ``array<array<array<struct<x,y>>>>``: parts, then rings, then
vertices (x = longitude, y = latitude).  Ring 0 of a part is its shell, later
rings are holes.  Everything here is a built-in higher-order function, so it
runs inside the JVM next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def close_ring(ring: Column) -> Column:
    """The ring with its first vertex repeated at the end, if it is not already."""
    return F.when(F.get(ring, 0) == F.element_at(ring, -1), ring).otherwise(
        F.concat(ring, F.array(F.get(ring, 0))))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a closed ring: positive when counter-clockwise."""
    n = F.size(ring)
    twice = F.aggregate(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), F.lit(0.0),
        lambda acc, i: acc + (F.get(ring, i)["x"] * F.get(ring, i + 1)["y"]
                              - F.get(ring, i + 1)["x"] * F.get(ring, i)["y"]))
    return F.when(n >= 2, twice / F.lit(2.0)).otherwise(F.lit(0.0))


def normalise_geometry(geom: Column | str) -> Column:
    """Close every ring; shells counter-clockwise, holes clockwise."""
    geom = _col(geom)

    def fix_ring(ring: Column, j: Column) -> Column:
        closed = close_ring(ring)
        area = ring_signed_area(closed)
        flip = F.when(j == 0, area < 0).otherwise(area > 0)
        return F.when(flip, F.reverse(closed)).otherwise(closed)

    return F.transform(geom, lambda part: F.transform(part, fix_ring))


def geometry_area(geom: Column | str) -> Column:
    """Planar area of a normalised geometry (shells minus holes), in degrees squared."""
    geom = _col(geom)
    return F.aggregate(
        F.flatten(F.transform(geom, lambda part: F.transform(part, ring_signed_area))),
        F.lit(0.0), lambda acc, a: acc + a)


def all_vertices(geom: Column | str) -> Column:
    return F.flatten(F.flatten(_col(geom)))


def bounds(geom: Column | str) -> dict[str, Column]:
    """Bounding box of every vertex (holes and islands included)."""
    v = all_vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return {"min_x": F.array_min(xs), "min_y": F.array_min(ys),
            "max_x": F.array_max(xs), "max_y": F.array_max(ys)}


def clean_name(name: Column | str) -> Column:
    """Trim and collapse inner runs of white space; case and accents are kept."""
    return F.trim(F.regexp_replace(_col(name), r"\s+", " "))
