"""Brute-force geometry in plain Python, used only to check the Spark operators.

Cell coverage by clipping every ring against the cell rectangle
(Sutherland-Hodgman; the signed area of a clipped simple ring is the signed
area of its intersection), and point membership by testing every edge.
"""

from __future__ import annotations

import math


def close(ring):
    ring = [(p["x"], p["y"]) if isinstance(p, dict) else tuple(p) for p in ring]
    if ring[0] != ring[-1]:
        ring = ring + [ring[0]]
    return ring


def signed_area(ring):
    return sum(ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1] for i in range(len(ring) - 1)) / 2


def oriented(geometry):
    """Closed rings, shells CCW and holes CW."""
    out = []
    for part in geometry:
        rings = []
        for j, ring in enumerate(part):
            r = close(ring)
            a = signed_area(r)
            if (j == 0 and a < 0) or (j > 0 and a > 0):
                r = r[::-1]
            rings.append(r)
        out.append(rings)
    return out


def _clip(poly, inside, cross):
    out = []
    if not poly:
        return out
    prev = poly[-1]
    for cur in poly:
        if inside(cur):
            if not inside(prev):
                out.append(cross(prev, cur))
            out.append(cur)
        elif inside(prev):
            out.append(cross(prev, cur))
        prev = cur
    return out


def clip_rect(ring, x0, y0, x1, y1):
    poly = ring[:-1]

    def cx(xv):
        return lambda p, q: (xv, p[1] + (xv - p[0]) * (q[1] - p[1]) / (q[0] - p[0]))

    def cy(yv):
        return lambda p, q: (p[0] + (yv - p[1]) * (q[0] - p[0]) / (q[1] - p[1]), yv)

    poly = _clip(poly, lambda p: p[0] >= x0, cx(x0))
    poly = _clip(poly, lambda p: p[0] <= x1, cx(x1))
    poly = _clip(poly, lambda p: p[1] >= y0, cy(y0))
    poly = _clip(poly, lambda p: p[1] <= y1, cy(y1))
    if len(poly) < 3:
        return 0.0
    return signed_area(poly + [poly[0]])


def _segments(geometry):
    return [(a, b) for part in oriented(geometry) for ring in part for a, b in zip(ring[:-1], ring[1:])]


def _crossing_xs(segs):
    xs = set()
    for i, (a, b) in enumerate(segs):
        for c, d in segs[i + 1:]:
            den = (b[0] - a[0]) * (d[1] - c[1]) - (b[1] - a[1]) * (d[0] - c[0])
            if den == 0:
                continue
            t = ((c[0] - a[0]) * (d[1] - c[1]) - (c[1] - a[1]) * (d[0] - c[0])) / den
            u = ((c[0] - a[0]) * (b[1] - a[1]) - (c[1] - a[1]) * (b[0] - a[0])) / den
            if 0 <= t <= 1 and 0 <= u <= 1:
                xs.add(a[0] + t * (b[0] - a[0]))
    return xs


def enclosed_area_in_box(geometry, x0, y0, x1, y1, segs=None, cross=None):
    """Area of the box inside the set the outlines enclose (even-odd rule), by vertical slabs."""
    segs = segs if segs is not None else _segments(geometry)
    cross = cross if cross is not None else _crossing_xs(segs)
    # Also where an edge crosses the box's top or bottom: the clipped length bends there.
    at_sides = {a[0] + (yv - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                for a, b in segs if a[1] != b[1] for yv in (y0, y1) if min(a[1], b[1]) <= yv <= max(a[1], b[1])}
    events = ({x0, x1} | {p[0] for s in segs for p in s if x0 < p[0] < x1} | {x for x in cross if x0 < x < x1}
              | {x for x in at_sides if x0 < x < x1})
    events = sorted(events)
    total = 0.0
    for xa, xb in zip(events[:-1], events[1:]):
        xm = (xa + xb) / 2
        ys = sorted(a[1] + (xm - a[0]) * (b[1] - a[1]) / (b[0] - a[0])
                    for a, b in segs if min(a[0], b[0]) < xm < max(a[0], b[0]))
        length = 0.0
        for lo, hi in zip(ys[0::2], ys[1::2]):
            length += max(0.0, min(hi, y1) - max(lo, y0))
        total += (xb - xa) * length
    return total


def coverage(geometry, lat, lon, half, segs=None, cross=None):
    """Fraction of the cell (centre +- half) inside the geometry."""
    x0, x1, y0, y1 = lon - half, lon + half, lat - half, lat + half
    return enclosed_area_in_box(geometry, x0, y0, x1, y1, segs, cross) / ((2 * half) ** 2)


def on_segment(px, py, a, b, eps=1e-9):
    (ax, ay), (bx, by) = a, b
    dx, dy = bx - ax, by - ay
    L2 = dx * dx + dy * dy
    if L2 == 0:
        return math.hypot(px - ax, py - ay) <= eps
    t = max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / L2))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy)) <= eps


def contains(geometry, px, py):
    """Inside or on the boundary of the union of parts (shell minus holes)."""
    wind = 0
    for part in oriented(geometry):
        for ring in part:
            for a, b in zip(ring[:-1], ring[1:]):
                if on_segment(px, py, a, b):
                    return True
                (ax, ay), (bx, by) = a, b
                if ax == bx:
                    continue
                if min(ax, bx) <= px < max(ax, bx):
                    yc = ay + (px - ax) * (by - ay) / (bx - ax)
                    if yc > py:
                        wind += 1 if bx < ax else -1
    return wind != 0
