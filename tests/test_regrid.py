"""Regridding jobs against direct evaluation of each method's definition."""

import bisect
import math
import re

import numpy as np
import pytest

from gridlake.plans import regrid
from gridlake.plans.climate import apply_climate_recipe, clean_climate_grid
from gridlake.plans.model import model_grid


@pytest.fixture(scope="module")
def climate(spark, sf01):
    rows = clean_climate_grid(spark, sf01).select("time", "latitude", "longitude", "t2m", "tp").collect()
    vals = {(r.time, r.latitude, r.longitude): (r.t2m, r.tp) for r in rows}
    lats = sorted({r.latitude for r in rows})
    lons = sorted({r.longitude for r in rows})
    times = sorted({r.time for r in rows})
    return vals, lats, lons, times


def _targets_down(lats, lons, step=0.5):
    ty = [round(lats[-1] - step * k, 4) for k in range(int((lats[-1] - lats[0] + 0.001) // step) + 1)]
    tx = [round(lons[0] + step * k, 4) for k in range(int((lons[-1] - lons[0] + 0.001) // step) + 1)]
    return ty, tx


def _linear_taps(axis, v):
    if v < axis[0] - 1e-9 or v > axis[-1] + 1e-9:
        return None
    j = bisect.bisect_right(axis, v + 1e-9) - 1
    if abs(axis[j] - v) < 1e-9:
        return [(axis[j], 1.0)]
    s = (v - axis[j]) / (axis[j + 1] - axis[j])
    return [(axis[j], 1 - s), (axis[j + 1], s)]


def _kernel(d, a=-0.5):
    d = abs(d)
    if d <= 1:
        return (a + 2) * d ** 3 - (a + 3) * d ** 2 + 1
    if d < 2:
        return a * d ** 3 - 5 * a * d ** 2 + 8 * a * d - 4 * a
    return 0.0


def _cubic_taps(axis, v, step):
    if v < axis[0] - 1e-9 or v > axis[-1] + 1e-9:
        return None
    j = bisect.bisect_right(axis, v + 1e-9) - 1
    s = (v - axis[j]) / step
    if s < 1e-9:
        s = 0.0
    taps = [(round(axis[j] + k * step, 4), _kernel(s - k)) for k in (-1, 0, 1, 2)]
    return [(c, w) for c, w in taps if abs(w) > 1e-12]


def _interp(vals, times, ty, tx, taps_y, taps_x, nvar):
    out = {}
    for t in times:
        for y in ty:
            for x in tx:
                ry, rx = taps_y(y), taps_x(x)
                res = []
                for k in range(nvar):
                    if ry is None or rx is None:
                        res.append(None)
                        continue
                    acc, ok = 0.0, True
                    for cy, wy in ry:
                        for cx, wx in rx:
                            v = vals.get((t, cy, cx))
                            v = None if v is None else v[k]
                            if v is None:
                                ok = False
                            else:
                                acc += wy * wx * v
                    res.append(acc if ok else None)
                out[(t, y, x)] = tuple(res)
    return out


def _compare(df, want, nvar):
    got = {(r[0], r[1], r[2]): tuple(r[3:3 + nvar]) for r in df.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for a, b in zip(got[k], w):
            assert (a is None) == (b is None), (k, a, b)
            if a is not None:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9), k


def test_target_grid(spark, sf01, climate):
    _, lats, lons, _ = climate
    ty, tx = _targets_down(lats, lons)
    got = {(r.latitude, r.longitude) for r in regrid.target_grid(spark, sf01).collect()}
    assert got == {(y, x) for y in ty for x in tx}


def test_bilinear(spark, sf01, climate):
    vals, lats, lons, times = climate
    ty, tx = _targets_down(lats, lons)
    want = _interp(vals, times, ty, tx, lambda y: _linear_taps(lats, y), lambda x: _linear_taps(lons, x), 2)
    _compare(regrid.regrid_bilinear(spark, sf01), want, 2)


def test_bicubic(spark, sf01, climate):
    vals, lats, lons, times = climate
    ty, tx = _targets_down(lats, lons)
    want = _interp(vals, times, ty, tx, lambda y: _cubic_taps(lats, y, 0.1), lambda x: _cubic_taps(lons, x, 0.1), 2)
    _compare(regrid.regrid_bicubic(spark, sf01), want, 2)


def _conservative(vals, lats, lons, times, normed):
    ty, tx = _targets_down(lats, lons)
    rad = math.radians

    def ov(a0, a1, b0, b1):
        return max(0.0, min(a1, b1) - max(a0, b0))

    out = {}
    for t in times:
        for y in ty:
            for x in tx:
                res = []
                for k in range(2):
                    num = den = 0.0
                    n = 0
                    for sy in lats:
                        oy = ov(sy - 0.05, sy + 0.05, y - 0.25, y + 0.25)
                        if oy <= 1e-12:
                            continue
                        lo, hi = max(sy - 0.05, y - 0.25), min(sy + 0.05, y + 0.25)
                        wy = math.sin(rad(hi)) - math.sin(rad(lo))
                        for sx in lons:
                            ox = ov(sx - 0.05, sx + 0.05, x - 0.25, x + 0.25)
                            if ox <= 1e-12:
                                continue
                            v = vals.get((t, sy, sx))
                            v = None if v is None else v[k]
                            if v is None:
                                continue
                            w = wy * rad(ox)
                            num += w * v
                            den += w
                            n += 1
                    full = (math.sin(rad(y + 0.25)) - math.sin(rad(y - 0.25))) * rad(0.5)
                    res.append(None if n == 0 else (num / den if normed else num / full))
                out[(t, y, x)] = tuple(res)
    return out


def test_conservative(spark, sf01, climate):
    vals, lats, lons, times = climate
    _compare(regrid.regrid_conservative(spark, sf01), _conservative(vals, lats, lons, times, False), 2)


def test_conservative_normed(spark, sf01, climate):
    vals, lats, lons, times = climate
    _compare(regrid.regrid_conservative_normed(spark, sf01), _conservative(vals, lats, lons, times, True), 2)


def _gc(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * math.asin(math.sqrt(min(h, 1.0)))


def test_nearest_and_d2s(spark, sf01, climate):
    vals, lats, lons, times = climate
    ty, tx = _targets_down(lats, lons)
    cells = sorted({(k[1], k[2]) for k in vals})
    targets = [(y, x) for y in ty for x in tx]
    pick = {tg: min(cells, key=lambda c: (round(_gc(tg[0], tg[1], *c), 15), c[0], c[1])) for tg in targets}
    want = {(t, y, x): tuple(None if vals.get((t, *pick[(y, x)])) is None else vals[(t, *pick[(y, x)])][k]
                             for k in range(2)) for t in times for (y, x) in targets}
    _compare(regrid.regrid_nearest(spark, sf01), want, 2)
    home = {c: min(targets, key=lambda tg: (round(_gc(c[0], c[1], *tg), 15), tg[0], tg[1])) for c in cells}
    want = {}
    for t in times:
        for tg in targets:
            res = []
            for k in range(2):
                xs = [vals[(t, *c)][k] for c in cells if home[c] == tg and (t, *c) in vals
                      and vals[(t, *c)][k] is not None]
                res.append(sum(xs) if xs else None)
            want[(t, *tg)] = tuple(res)
    _compare(regrid.regrid_nearest_d2s(spark, sf01), want, 2)


@pytest.fixture(scope="module")
def model(spark, sf01):
    rows = model_grid(spark, sf01).collect()
    vals = {(r.time, r.latitude, r.longitude): (r.R0,) for r in rows}
    lats = sorted({r.latitude for r in rows})
    lons = sorted({r.longitude for r in rows})
    return vals, lats, lons, sorted({r.time for r in rows})


def _refine(axis, step=0.25):
    n = math.ceil((axis[-1] - axis[0]) / step - 1e-9)
    return [round(axis[0] + step * k, 4) for k in range(n + 1)]


def test_upsampling(spark, sf01, model):
    vals, lats, lons, times = model
    ty, tx = _refine(lats), _refine(lons)
    want = _interp(vals, times, ty, tx, lambda y: _linear_taps(lats, y), lambda x: _linear_taps(lons, x), 1)
    _compare(regrid.upsample_linear(spark, sf01), want, 1)
    want = _interp(vals, times, ty, tx, lambda y: _cubic_taps(lats, y, 0.5), lambda x: _cubic_taps(lons, x, 0.5), 1)
    _compare(regrid.upsample_cubic(spark, sf01), want, 1)

    def nearest(axis, v):
        if v < axis[0] - 1e-9 or v > axis[-1] + 1e-9:
            return None
        return [(min(axis, key=lambda a: (round(abs(a - v), 9), a)), 1.0)]

    want = _interp(vals, times, ty, tx, lambda y: nearest(lats, y), lambda x: nearest(lons, x), 1)
    _compare(regrid.upsample_nearest(spark, sf01), want, 1)


def test_coarsen(spark, sf01):
    rows = clean_climate_grid(spark, sf01).collect()
    cells = {(r.time, round((90 - r.latitude) * 10), round((r.longitude + 180) * 10)): r for r in rows}
    iys = [k[1] for k in cells]
    ixs = [k[2] for k in cells]
    blocks = {(t, iy // 5, ix // 5) for t, iy, ix in cells}
    want = {}
    for t, by, bx in blocks:
        if by * 5 < min(iys) or by * 5 + 4 > max(iys) or bx * 5 < min(ixs) or bx * 5 + 4 > max(ixs):
            continue
        members = [cells.get((t, by * 5 + i, bx * 5 + j)) for i in range(5) for j in range(5)]
        lat = round(sum(90 - (by * 5 + i) / 10 for i in range(5)) / 5, 4)
        lon = round(sum((bx * 5 + j) / 10 - 180 for j in range(5)) / 5, 4)

        def red(var, f):
            xs = [getattr(m, var) if m is not None else None for m in members]
            return None if any(x is None for x in xs) else f(xs)

        want[(t, lat, lon)] = (red("t2m", lambda xs: sum(xs) / 25), red("d2m", min), red("tp", sum), red("sp", max))
    _compare(regrid.coarsen(spark, sf01), want, 4)


def test_resample_rejects_bad_requests():
    with pytest.raises(ValueError):
        regrid.check_resample_request(0.1, 0.1, {"t2m": "bilinear"}, ["t2m"])
    with pytest.raises(ValueError):
        regrid.check_resample_request(0.1, -1.0, {"t2m": "bilinear"}, ["t2m"])
    with pytest.raises(ValueError):
        regrid.check_resample_request(0.1, 0.5, {}, ["t2m"])
    with pytest.raises(ValueError):
        regrid.check_resample_request(0.1, 0.5, {"t2m": "spline"}, ["t2m"])
    assert regrid.check_resample_request(0.1, 0.5, {"t2m": "conservative"}, ["t2m", "tp"]) == {
        "t2m": "conservative", "tp": "bilinear"}


def test_location_time_series_matches_axis_search(spark, sf01, climate):
    from gridlake.plans import select
    vals, lats, lons, times = climate
    locs = spark.read.parquet(f"{sf01}/locations.parquet").collect()
    want = {}
    for r in locs:
        if r.latitude is None or r.longitude is None:
            continue
        lon = ((r.longitude + 180) % 360) - 180

        def pick(axis, v):
            if v <= axis[0]:
                return axis[0]
            if v >= axis[-1]:
                return axis[-1]
            return min(axis, key=lambda a: (round(abs(a - v), 9), a))

        y, x = pick(lats, r.latitude), pick(lons, lon)
        for t in times:
            if (t, y, x) in vals:
                want[(r.location_id, t)] = (y, x, *vals[(t, y, x)])
    got = {(r.location_id, r.time): (r.latitude, r.longitude, r.t2m, r.tp)
           for r in select.location_time_series(spark, sf01).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][:2] == want[k][:2], k
        for a, b in zip(got[k][2:], want[k][2:]):
            assert (a is None and b is None) or a == pytest.approx(b)


def test_grid_profile(spark, sf01):
    from gridlake.plans import quality
    g = clean_climate_grid(spark, sf01).toPandas()
    got = {r.column_name: r for r in quality.grid_profile(spark, sf01).collect()}
    n_cells = len(g[["latitude", "longitude"]].drop_duplicates())
    for c in ("latitude", "longitude", "t2m", "d2m", "tp", "sp"):
        s = g[c].dropna()
        r = got[c]
        assert r.min_value == pytest.approx(s.min()) and r.max_value == pytest.approx(s.max())
        assert r.n_distinct == s.nunique() and r.n_null == g[c].isna().sum() and r.n_cells == n_cells
        if c in ("latitude", "longitude"):
            d = sorted(s.unique())
            diffs = [b - a for a, b in zip(d[:-1], d[1:])]
            assert r.step == pytest.approx(round(diffs[0], 4)) and max(diffs) - min(diffs) <= 1e-6
        else:
            assert r.step is None


def test_grid_profile_takes_more_tasks_for_more_rows(spark, sf01, monkeypatch):
    from gridlake.plans import quality
    from gridlake.sources.tables import read_table
    want = sorted(map(tuple, quality.grid_profile(spark, sf01).collect()), key=str)
    monkeypatch.setattr(quality, "PROFILED", 1000)
    got = quality.grid_profile(spark, sf01)
    assert sorted(map(tuple, got.collect()), key=str) == want
    tasks = -(-read_table(spark, sf01, "land_monthly").count() // 1000)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert tasks > 8 and re.search(rf"RepartitionByExpression \[column_name#.*\], {tasks}\b", plan)


def test_nearest_source_exact_with_holes(spark):
    """Nearest existing centre on a high-latitude grid with a large hole, against a search over all centres."""
    from gridlake.functions.grid import GridSpec
    from gridlake.operators import regrid as RG
    grid = GridSpec(step=1.0, lat_origin=60.5, lon_origin=0.5)
    hole = {(iy, ix) for iy in range(5, 16) for ix in range(5, 21)} | {(0, 0), (24, 29), (3, 3), (20, 25)}
    cells = [(iy, ix, 60.5 + iy, 0.5 + ix) for iy in range(25) for ix in range(30) if (iy, ix) not in hole]
    src = spark.createDataFrame(cells, "iy int, ix int, latitude double, longitude double")
    pts = [(i, j, 60.2 + 1.3 * i, 0.1 + 1.7 * j) for i in range(19) for j in range(18)]
    pts += [(100, 0, 70.5, 12.5), (101, 0, 84.9, 29.9), (102, 0, 60.0, 0.0), (103, 0, 72.0, 13.0)]
    targets = spark.createDataFrame(pts, "ty int, tx int, latitude double, longitude double")

    def gc(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * math.asin(math.sqrt(min(h, 1.0)))

    want = {}
    for ty, tx, la, lo in pts:
        best = min(cells, key=lambda c: (round(gc(la, lo, c[2], c[3]), 15), c[2], c[3]))
        want[(ty, tx)] = (best[0], best[1])
    got = {(r.ty, r.tx): (r.iy, r.ix) for r in RG.nearest_source_map(targets, src, grid).collect()}
    assert got == want


def test_location_lookup_across_axis_gaps(spark, tmp_path):
    """Locations inside gaps of the latitude and longitude axes still find the nearest grid coordinate."""
    import datetime as dt

    from gridlake.plans import select
    from gridlake.sources.tables import SCHEMAS
    lats = [round(40.0 + 0.1 * i, 1) for i in range(30) if not 8 <= i <= 20]
    lons = [round(10.0 + 0.1 * j, 1) for j in range(30) if not 3 <= j <= 17]
    t = dt.datetime(2024, 1, 1)
    rows = [(t, la, lo % 360, 0, "0001", 280.0 + la - lo, 270.0, 1e-3, 1e5, "f1.nc", t) for la in lats for lo in lons]
    spark.createDataFrame(rows, SCHEMAS["land_monthly"]).write.parquet(str(tmp_path / "land_monthly.parquet"))
    # Made-up points: inside both gaps, on a gap edge, beyond the grid, and a NULL coordinate.
    pts = [(1, "a", 41.4, 11.0), (2, "b", 41.46, 10.3), (3, "c", 41.45, 11.0), (4, "d", 39.0, 13.9),
           (5, "e", 42.5, 10.0), (6, "f", None, 10.0)]
    spark.createDataFrame(pts, SCHEMAS["locations"]).write.parquet(str(tmp_path / "locations.parquet"))

    def pick(axis, v):
        return min(axis, key=lambda a: (round(abs(a - v), 9), a))

    want = {i: (pick(lats, la), pick(lons, lo)) for i, _, la, lo in pts if la is not None}
    got = {r.location_id: (r.latitude, r.longitude)
           for r in select.location_time_series(spark, str(tmp_path)).collect()}
    assert got == want


def test_second_order_conservative_linear_field(spark):
    """A field linear in latitude and longitude (radians), given as exact cell means, is reproduced exactly
    on every target cell inside the source domain; a missing cell drops exactly its own share."""
    import datetime as dt

    from gridlake.functions.grid import LAND_GRID
    from gridlake.operators import regrid as RG
    a, b, c = 3.0, 40.0, -25.0
    rad = math.radians

    def sin_(x):
        return math.sin(rad(x))

    def prim(x):
        return rad(x) * math.sin(rad(x)) + math.cos(rad(x))

    def centroid(lo, hi):
        return (prim(hi) - prim(lo)) / (sin_(hi) - sin_(lo))

    def mean(lat_lo, lat_hi, lon_lo, lon_hi):
        return a + b * centroid(lat_lo, lat_hi) + c * rad((lon_lo + lon_hi) / 2)

    def area(lat_lo, lat_hi, lon_lo, lon_hi):
        return (sin_(lat_hi) - sin_(lat_lo)) * rad(lon_hi - lon_lo)

    t = dt.datetime(2024, 1, 1)
    missing = (410, 110)
    rows = []
    for iy in range(400, 421):
        for ix in range(100, 121):
            la, lo = round(iy * 0.1, 4), round(ix * 0.1, 4)
            v = None if (iy, ix) == missing else mean(la - 0.05, la + 0.05, lo - 0.05, lo + 0.05)
            rows.append((t, iy, ix, v))
    cells = spark.createDataFrame(rows, "time timestamp_ntz, iy int, ix int, f double")
    # Target cells cut through source cells, so the gradient terms matter.
    lat_axis, lon_axis = RG.down_axis(41.97, 40.0, 0.5), RG.up_axis(10.03, 12.0, 0.5)
    lat_src = RG.SourceAxis(LAND_GRID.lat_origin, 0.1, 400, 420)
    lon_src = RG.SourceAxis(LAND_GRID.lon_origin, 0.1, 100, 120)
    got = {(r.ty, r.tx): r.f for r in RG.second_order_conservative(
        spark, cells, lat_axis, lon_axis, lat_src, lon_src, ["f"]).collect()}
    checked = 0
    for ty, la in enumerate(lat_axis.coords()):
        for tx, lo in enumerate(lon_axis.coords()):
            box = (la - 0.25, la + 0.25, lo - 0.25, lo + 0.25)
            if not (box[0] >= 39.95 and box[1] <= 42.05 and box[2] >= 9.95 and box[3] <= 12.05):
                continue
            want = mean(*box)
            ml, mo = missing[0] * 0.1, missing[1] * 0.1
            if box[0] < ml < box[1] and box[2] < mo < box[3]:
                cell = (ml - 0.05, ml + 0.05, mo - 0.05, mo + 0.05)
                want -= mean(*cell) * area(*cell) / area(*box)
            assert got[(ty, tx)] == pytest.approx(want, rel=1e-9, abs=1e-9), (la, lo)
            checked += 1
    assert checked == 9
    first = RG.apply_separable(cells, RG.conservative_taps(spark, lat_axis, lat_src, True, True),
                               RG.conservative_taps(spark, lon_axis, lon_src, False, True), ["f"], "sum")
    plain = {(r.ty, r.tx): r.f for r in first.collect()}
    assert max(abs(plain[k] - got[k]) for k in got if got[k] is not None) > 1e-4


def test_patch_recovery_against_least_squares(spark):
    """Patch recovery equals blending four least-squares quadratic patches fitted directly with numpy;
    quadratic fields come back exactly, and a missing centre blanks the targets whose stencil holds it."""
    import datetime as dt

    import numpy as np

    from gridlake.functions.grid import LAND_GRID
    from gridlake.operators import regrid as RG

    def quad(la, lo):
        return 2.0 + 0.3 * la - 0.7 * lo + 0.05 * la * la + 0.02 * la * lo - 0.04 * lo * lo

    def wavy(la, lo):
        return math.sin(3 * la) * math.cos(2 * lo) + 0.1 * la

    t = dt.datetime(2024, 1, 1)
    missing = (414, 110)
    field = {(iy, ix): (quad(iy * 0.1, ix * 0.1), wavy(iy * 0.1, ix * 0.1))
             for iy in range(400, 421) for ix in range(100, 121)}
    rows = [(t, iy, ix, q, None if (iy, ix) == missing else w) for (iy, ix), (q, w) in field.items()]
    cells = spark.createDataFrame(rows, "time timestamp_ntz, iy int, ix int, q double, w double")
    lat_axis, lon_axis = RG.down_axis(41.97, 40.0, 0.5), RG.up_axis(10.03, 12.0, 0.5)
    lat_src = RG.SourceAxis(LAND_GRID.lat_origin, 0.1, 400, 420)
    lon_src = RG.SourceAxis(LAND_GRID.lon_origin, 0.1, 100, 120)
    got = {(r.ty, r.tx): (r.q, r.w) for r in RG.patch_recovery(
        spark, cells, lat_axis, lon_axis, lat_src, lon_src, ["q", "w"]).collect()}

    offsets = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]
    design = np.array([[1, a, b, a * a, a * b, b * b] for a, b in offsets], dtype=float)

    def patch(fy, fx, k):
        i0, j0 = math.floor(fy + 1e-9), math.floor(fx + 1e-9)
        s, r = fy - i0, fx - j0
        total = 0.0
        for di in (0, 1):
            for dj in (0, 1):
                cy, cx = i0 + di, j0 + dj
                vals = [field.get((cy + a, cx + b), (None, None))[k] for a, b in offsets]
                if any(v is None for v in vals) or any((cy + a, cx + b) == missing and k == 1 for a, b in offsets):
                    return None
                coef = np.linalg.lstsq(design, np.array(vals), rcond=None)[0]
                u, v = s - di, r - dj
                value = coef @ np.array([1, u, v, u * u, u * v, v * v])
                total += ((1 - s) if di == 0 else s) * ((1 - r) if dj == 0 else r) * value
        return total

    checked = 0
    for ty, la in enumerate(lat_axis.coords()):
        for tx, lo in enumerate(lon_axis.coords()):
            fy, fx = la / 0.1, lo / 0.1
            want_q, want_w = patch(fy, fx, 0), patch(fy, fx, 1)
            q, w = got.get((ty, tx), (None, None))
            if want_q is None:
                assert q is None
                continue
            assert q == pytest.approx(quad(la, lo), rel=1e-9, abs=1e-9)
            assert q == pytest.approx(want_q, rel=1e-9, abs=1e-9)
            assert (w is None) == (want_w is None)
            if w is not None:
                assert w == pytest.approx(want_w, rel=1e-9, abs=1e-9)
            checked += 1
    assert checked >= 9 and any(got[k][1] is None and got[k][0] is not None for k in got)


def test_population_grid_and_heat_exposure(spark, sf01):
    """5 x 5 block means snapped onto the population grid with the 2017 population, and the population
    living in hot cells per region, recomputed from the clean grid and the 0.5-degree coverage weights."""
    import datetime as dt

    from gridlake.functions.grid import HALF_DEGREE_GRID
    from gridlake.plans import zonal
    rows = clean_climate_grid(spark, sf01).collect()
    cells = {(r.time, round((90 - r.latitude) * 10), round((r.longitude + 180) * 10)): r for r in rows}
    iys, ixs = [k[1] for k in cells], [k[2] for k in cells]
    pop = {}
    for r in spark.read.parquet(f"{sf01}/population_annual.parquet").collect():
        if r.time == dt.datetime(2017, 1, 1):
            v = r.total_population
            pop[(round(r.lat, 2), round(r.lon, 2))] = None if v is None or math.isnan(v) else v
    want = {}
    for t, by, bx in {(t, iy // 5, ix // 5) for t, iy, ix in cells}:
        if by * 5 < min(iys) or by * 5 + 4 > max(iys) or bx * 5 < min(ixs) or bx * 5 + 4 > max(ixs):
            continue
        members = [cells.get((t, by * 5 + i, bx * 5 + j)) for i in range(5) for j in range(5)]
        lat = round(sum(90 - (by * 5 + i) / 10 for i in range(5)) / 5 - 0.05, 2)
        lon = round(sum((bx * 5 + j) / 10 - 180 for j in range(5)) / 5 + 0.05, 2)

        def mean(var):
            xs = [getattr(m, var) if m is not None else None for m in members]
            return None if any(x is None for x in xs) else sum(xs) / 25

        want[(t, lat, lon)] = (mean("t2m"), mean("tp"), pop.get((lat, lon)))
    got = {(r.time, r.latitude, r.longitude): (r.t2m, r.tp, r.total_population)
           for r in regrid.coarsen_to_population_grid(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for a, b in zip(got[k], w):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9), k

    assert any(w[2] for w in want.values())

    weights = {}
    for r in zonal.RegionJob(spark, sf01).weights(HALF_DEGREE_GRID)[0].collect():
        weights.setdefault((r.iy, r.ix), []).append((r.region_id, r.weight))
    ids = [r.NUTS_ID for r in spark.read.parquet(f"{sf01}/nuts_regions.parquet").select("NUTS_ID").collect()]
    times = {k[0] for k in want}
    totals = {(i, t): [0.0, 0.0] for i in ids for t in times}
    for (t, lat, lon), (t2m, _, p) in want.items():
        if p is None:
            continue
        for rid, c in weights.get((round((lat - 0.25) / 0.5), round((lon - 0.25) / 0.5)), []):
            totals[(rid, t)][0] += c * p
            if t2m is not None and t2m >= 10.0:
                totals[(rid, t)][1] += c * p
    got = {(r.NUTS_ID, r.time): (r.population, r.exposed) for r in zonal.heat_exposure(spark, sf01, 10.0).collect()}
    assert set(got) == set(totals) and any(0 < e < p for p, e in totals.values())
    for k, (p, e) in totals.items():
        assert got[k][0] == pytest.approx(p, rel=1e-9, abs=1e-6) and got[k][1] == pytest.approx(e, rel=1e-9, abs=1e-6)


def test_regrid_to_points_direct(spark, sf01):
    """Bilinear values at the named locations, from a direct evaluation over the clean grid."""
    rows = clean_climate_grid(spark, sf01).collect()
    vals = {(r.time, round(r.latitude * 10), round(r.longitude * 10)): (r.t2m, r.tp) for r in rows}
    times = sorted({k[0] for k in vals})
    iys, ixs = [k[1] for k in vals], [k[2] for k in vals]
    eps = 1e-9

    def taps(f, lo, hi):
        if f < lo - eps or f > hi + eps:
            return None
        i0 = math.floor(f + eps)
        s = f - i0
        s = 0.0 if s < eps else s
        return [(i, w) for i, w in ((i0, 1 - s), (i0 + 1, s)) if w > 1e-12]

    want = {}
    for loc in spark.read.parquet(f"{sf01}/locations.parquet").collect():
        if loc.latitude is None or loc.longitude is None:
            continue
        lon = round(((loc.longitude + 180) % 360) - 180, 4)
        ty, tx = taps(loc.latitude * 10, min(iys), max(iys)), taps(lon * 10, min(ixs), max(ixs))
        for t in times:
            out = []
            for k in range(2):
                if ty is None or tx is None:
                    out.append(None)
                    continue
                parts = [(wy * wx, vals.get((t, iy, ix), (None, None))[k]) for iy, wy in ty for ix, wx in tx]
                out.append(None if any(v is None for _, v in parts) else sum(w * v for w, v in parts))
            want[(loc.location_id, t)] = tuple(out)
    got = {(r.location_id, r.time): (r.t2m, r.tp) for r in regrid.regrid_to_points(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for a, b in zip(got[k], w):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9), k


def test_regional_daily_precip(spark, sf01):
    """Coverage-weighted daily totals per region, from the DuckDB daily totals and the coverage weights."""
    from conftest import duck

    from gridlake.functions.grid import LAND_GRID
    from gridlake.plans import daily, zonal
    days = duck(sf01, daily.DAILY_PRECIP_SQL)
    weights = {}
    for r in zonal.RegionJob(spark, sf01).weights(LAND_GRID)[0].collect():
        weights.setdefault((r.iy, r.ix), []).append((r.region_id, r.weight))
    ids = [r.NUTS_ID for r in spark.read.parquet(f"{sf01}/nuts_regions.parquet").select("NUTS_ID").collect()]
    sums = {(i, t): [0.0, 0.0] for i in ids for t in {d[0] for d in days}}
    for t, lat, lon, tp in days:
        if tp is None or math.isnan(tp):
            continue
        lon = round(((lon + 180) % 360) - 180, 4)
        for rid, c in weights.get((round(lat * 10), round(lon * 10)), []):
            sums[(rid, t)][0] += c * tp
            sums[(rid, t)][1] += c
    got = {(r.NUTS_ID, r.time): (r.tp_mm, r.covered) for r in daily.regional_daily_precip(spark, sf01).collect()}
    assert set(got) == set(sums)
    for k, (cv, c) in sums.items():
        assert got[k][1] == pytest.approx(c, rel=1e-9, abs=1e-9)
        if c == 0:
            assert got[k][0] is None
        else:
            assert got[k][0] == pytest.approx(1000 * cv / c, rel=1e-9, abs=1e-9)


def test_resample_dispatch_matches_direct_methods(spark, sf01):
    """The dispatcher gives t2m as bilinear and tp as conservative regridding would."""
    got = {(r.time, r.latitude, r.longitude): (r.t2m, r.tp) for r in regrid.resample_dispatch(spark, sf01).collect()}
    bil = {(r.time, r.latitude, r.longitude): r.t2m for r in regrid.regrid_bilinear(spark, sf01).collect()}
    con = {(r.time, r.latitude, r.longitude): r.tp for r in regrid.regrid_conservative(spark, sf01).collect()}
    assert set(got) == set(bil) == set(con)
    for k, (t2m, tp) in got.items():
        for a, b in ((t2m, bil[k]), (tp, con[k])):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, abs=1e-12), k


def test_nearest_around_the_globe(spark):
    """Both nearest methods against a search over all centres, across the date line and at the poles."""
    from gridlake.functions.grid import GridSpec
    from gridlake.operators import regrid as RG
    grid = GridSpec(step=10.0, lat_origin=5.0, lon_origin=0.0)
    cells = [(iy, ix, 5.0 + 10 * iy, 10.0 * ix) for iy in range(-9, 9) for ix in range(-18, 18) if (iy + ix) % 5]
    src = spark.createDataFrame(cells, "iy int, ix int, latitude double, longitude double")
    lat_axis, lon_axis = RG.Axis(88.0, -22.0, 9), RG.Axis(-178.0, 25.0, 15)
    points = [(i, j, a, b) for i, a in enumerate(lat_axis.coords()) for j, b in enumerate(lon_axis.coords())]

    def nearest(a, b, others):
        def angle(c, d):
            h = (math.sin(math.radians(c - a) / 2) ** 2
                 + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2)
            return 2 * math.asin(math.sqrt(min(h, 1.0)))
        return min(others, key=lambda o: (round(angle(o[2], o[3]), 14), o[2], o[3]))[:2]

    targets = RG.target_points(spark, lat_axis, lon_axis)
    got = {(r.ty, r.tx): (r.iy, r.ix) for r in RG.nearest_source_map(targets, src, grid).collect()}
    assert got == {p[:2]: nearest(*p[2:], cells) for p in points}
    back = {(r.iy, r.ix): (r.ty, r.tx) for r in RG.nearest_target_map(src, lat_axis, lon_axis).collect()}
    assert back == {c[:2]: nearest(*c[2:], points) for c in cells}


def test_gaussian_axes():
    """Zeros of the Legendre polynomials of degree 2 and 4; cells tile the globe."""
    from gridlake.operators import regrid as RG
    two, lon = RG.gaussian_axes(2)
    assert two.values == pytest.approx([-math.degrees(math.asin(3 ** -0.5)), math.degrees(math.asin(3 ** -0.5))])
    assert lon.values == (-180.0, -90.0, 0.0, 90.0)
    zeros = [math.sqrt(3 / 7 + s * 2 / 7 * math.sqrt(6 / 5)) for s in (1, -1)]
    four, _ = RG.gaussian_axes(4)
    assert four.values == pytest.approx([math.degrees(math.asin(z)) for z in (-zeros[0], -zeros[1], zeros[1], zeros[0])])
    assert four.low[0] == -90 and four.high[-1] == 90 and four.low[1:] == four.high[:-1]


def test_linear_and_constant_fields_on_a_gaussian_grid(spark):
    from gridlake.functions.grid import GridSpec
    from gridlake.operators import regrid as RG
    cells = [(1, float(a), float(b), 2.0 * a - 3 * b, 7.0) for a in range(-30, 31) for b in range(-20, 21)]
    df = spark.createDataFrame(cells, "time int, latitude double, longitude double, t2m double, tp double")
    grid = GridSpec(step=1.0)
    lat, lon = RG.gaussian_axes(64)
    target = lat.within(-30, 30), lon.within(-20, 20)
    got = regrid.regrid_by_method(df, grid, {"t2m": "bilinear", "tp": "conservative_normed"}, target,
                                  grid.with_index(df.select("latitude", "longitude")), df.select("time").distinct()).collect()
    assert len(got) == target[0].n * target[1].n > 200
    for r in got:
        assert r.t2m == pytest.approx(2 * r.latitude - 3 * r.longitude, abs=1e-5)
        assert r.tp == pytest.approx(7.0, rel=1e-12)


def test_climate_on_the_gaussian_grid(spark, sf01):
    """Temperature from the four centres around a point, precipitation from all overlaps with its cell."""
    got = regrid.regrid_gaussian(spark, sf01).toPandas()
    clean = clean_climate_grid(spark, sf01).toPandas()
    when = clean.time.min()
    now = clean[clean.time == when]
    t2m, tp = ({(round(a, 1), round(b, 1)): v for a, b, v in zip(now.latitude, now.longitude, now[c])} for c in ("t2m", "tp"))
    lats = np.degrees(np.arcsin(np.polynomial.legendre.leggauss(640)[0]))
    edges = np.concatenate([[-90], (lats[1:] + lats[:-1]) / 2, [90]])
    want_lat = [i for i, a in enumerate(lats) if now.latitude.min() <= a <= now.latitude.max()]
    rows = got[got.time == when].set_index(["latitude", "longitude"])[["t2m", "tp"]].astype(float)
    assert len(got) == len(rows) * clean.time.nunique() and rows.index.get_level_values(0).nunique() == len(want_lat)
    seen = 0
    for (la, lo), r in rows.iterrows():
        i = min(want_lat, key=lambda i: abs(lats[i] - la))
        a, b = lats[i], round(lo / 0.28125) * 0.28125
        y, x = math.floor(a * 10 + 1e-9), math.floor(b * 10 + 1e-9)
        s, t = a * 10 - y, max(b * 10 - x, 0)
        taps = [((y + j) / 10, (x + k) / 10, (s if j else 1 - s) * (t if k else 1 - t)) for j in (0, 1) for k in (0, 1)]
        around = [(w, t2m.get((p, q), math.nan)) for p, q, w in taps if w > 1e-9]
        value = sum(w * v for w, v in around)
        assert (math.isnan(value) and math.isnan(r.t2m)) or r.t2m == pytest.approx(value, rel=1e-6)
        total = area = 0.0
        for p in range(y - 4, y + 6):
            for q in range(x - 4, x + 6):
                low, high = max(edges[i], p / 10 - 0.05), min(edges[i + 1], p / 10 + 0.05)
                wide = min(b + 0.140625, q / 10 + 0.05) - max(b - 0.140625, q / 10 - 0.05)
                v = tp.get((p / 10, q / 10), math.nan)
                if high > low and wide > 0 and not math.isnan(v):
                    w = (math.sin(math.radians(high)) - math.sin(math.radians(low))) * wide
                    total, area = total + w * v, area + w
        assert math.isnan(r.tp) if not area else r.tp == pytest.approx(total / area, rel=1e-9)
        seen += area > 0 and not math.isnan(value)
    assert seen > 10


def test_recipe_with_resampling_needs_a_way_to_resample(spark):
    grid = spark.createDataFrame([], "time timestamp_ntz, latitude double, longitude double, tp double")
    with pytest.raises(ValueError, match="resamples"):
        apply_climate_recipe(grid, {"resample_grid": {"resolution": 0.5}})
