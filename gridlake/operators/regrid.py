"""Regridding as weights tables joined to cells, followed by a weighted ``groupBy``.

Interpolation and conservative remapping on regular lat-lon grids are
separable: a target's 2-D weights are products of one weight per axis.  So
each method is described by two small *axis tap tables*
``(target index, source index, weight, taps)`` whose size is bounded by the
axis length times a few taps, and applied in two passes (longitude, then
latitude).  Each pass is a broadcast equi-join on an integer index followed by
one aggregate with partial aggregation; no 2-D weights table and no cartesian
product is ever built.

Missing values: interpolation propagates (a target is NULL when a tap with
non-zero weight is absent or NULL), conservative remapping skips them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.grid import GridSpec

EPS = 1e-9


@dataclass(frozen=True)
class Axis:
    """A regular axis: coordinates ``first + k * step`` for ``k = 0 .. n - 1``."""

    first: float
    step: float
    n: int

    def coords(self) -> list[float]:
        return [round(self.first + k * self.step, 4) for k in range(self.n)]

    def coord(self, k: Column) -> Column:
        return F.round(F.lit(self.first) + k * F.lit(self.step), 4)

    def cells(self, spark: SparkSession) -> DataFrame:
        """Index ``t``, coordinate ``c`` and cell edges ``low, high`` of every target."""
        half, c = abs(self.step) / 2, self.coord(F.col("id"))
        return spark.range(self.n).select(F.col("id").cast("int").alias("t"), c.alias("c"), (c - half).alias("low"),
                                          (c + half).alias("high"))


@dataclass(frozen=True)
class PointAxis:
    """An axis with coordinates of any spacing, and the edges of the cells around them."""

    values: tuple[float, ...]
    low: tuple[float, ...]
    high: tuple[float, ...]

    @property
    def n(self) -> int:
        return len(self.values)

    @property
    def step(self) -> float:
        """The widest cell."""
        return max(b - a for a, b in zip(self.low, self.high))

    def coords(self) -> list[float]:
        return [round(v, 6) for v in self.values]

    def coord(self, k: Column) -> Column:
        return F.get(F.lit(self.coords()), k.cast("int"))

    def cells(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(range(self.n), self.values, self.low, self.high))
        return spark.createDataFrame(rows, "t int, c double, low double, high double")

    def within(self, least: float, greatest: float) -> PointAxis:
        """The coordinates between two ends, which are included, with their cells as they are."""
        kept = [i for i, v in enumerate(self.values) if least - EPS <= v <= greatest + EPS]
        return PointAxis(*[tuple(column[i] for i in kept) for column in (self.values, self.low, self.high)])


def gaussian_axes(n: int) -> tuple[PointAxis, PointAxis]:
    """The regular Gaussian grid of ``n`` latitudes and ``2 n`` longitudes.

    Its latitudes are the arcsines of the zeros of the Legendre polynomial of
    degree ``n``; a cell reaches halfway to the next latitude, the outermost
    ones to the poles.
    """
    latitudes = np.degrees(np.arcsin(np.polynomial.legendre.leggauss(n)[0]))
    edges = np.concatenate([[-90.0], (latitudes[1:] + latitudes[:-1]) / 2, [90.0]])
    step = 180.0 / n
    longitudes = np.arange(-n, n) * step
    return (PointAxis(*[tuple(x.tolist()) for x in (latitudes, edges[:-1], edges[1:])]),
            PointAxis(*[tuple(x.tolist()) for x in (longitudes, longitudes - step / 2, longitudes + step / 2)]))


@dataclass(frozen=True)
class SourceAxis:
    """The source grid along one axis: lattice ``origin + i * step`` for ``i_min <= i <= i_max``."""

    origin: float
    step: float
    i_min: int
    i_max: int
    periodic: bool = False

    @property
    def n(self) -> int:
        return self.i_max - self.i_min + 1


def down_axis(hi: float, lo: float, step: float) -> Axis:
    """Target axis from ``hi`` down to ``lo - 0.001``."""
    return Axis(hi, -step, int(math.floor((hi - lo + 0.001) / step)) + 1)


def up_axis(lo: float, hi: float, step: float) -> Axis:
    """Target axis from ``lo`` up to ``hi + 0.001``."""
    return Axis(lo, step, int(math.floor((hi - lo + 0.001) / step)) + 1)


def refine_axis(lo: float, hi: float, step: float) -> Axis:
    """Target axis ``lo + step * k`` for ``k = 0 .. ceil((hi - lo) / step)``."""
    return Axis(lo, step, int(math.ceil((hi - lo) / step - EPS)) + 1)


def _wrap(i: Column, src: SourceAxis) -> Column:
    if not src.periodic:
        return i
    return F.pmod(i - F.lit(src.i_min), F.lit(src.n)) + F.lit(src.i_min)


def _explode_taps(df: DataFrame, taps: Column, inside: Column, src: SourceAxis) -> DataFrame:
    """Keep non-zero taps of targets inside the source extent; add the tap count."""
    kept = F.filter(taps, lambda x: F.abs(x["w"]) > 1e-12)
    df = df.filter(inside).select("t", F.size(kept).alias("n"), F.explode(kept).alias("x"))
    return df.select("t", _wrap(F.col("x.s"), src).alias("s"), F.col("x.w").alias("w"), "n")


def _frac(c: Column, src: SourceAxis) -> Column:
    return (c - F.lit(src.origin)) / F.lit(src.step)


def _inside(f: Column, src: SourceAxis) -> Column:
    if src.periodic:
        return F.lit(True)
    return (f >= F.lit(src.i_min - EPS)) & (f <= F.lit(src.i_max + EPS))


def linear_taps(spark: SparkSession, axis: Axis | PointAxis, src: SourceAxis) -> DataFrame:
    """Two taps per target: ``(i0, 1 - s)`` and ``(i0 + 1, s)``; an exact match keeps one."""
    f = _frac(F.col("c"), src)
    i0 = F.floor(f + F.lit(EPS)).cast("int")
    s = f - i0
    s = F.when(s < F.lit(EPS), F.lit(0.0)).otherwise(s)
    taps = F.array(F.struct(i0.alias("s"), (1 - s).alias("w")), F.struct((i0 + 1).alias("s"), s.alias("w")))
    return _explode_taps(axis.cells(spark), taps, _inside(f, src), src)


def cubic_kernel(d: Column, a: float = -0.5) -> Column:
    """Cubic convolution kernel W(d) with parameter ``a``."""
    d = F.abs(d)
    near = (a + 2) * d * d * d - (a + 3) * d * d + 1
    far = a * d * d * d - 5 * a * d * d + 8 * a * d - 4 * a
    return F.when(d <= 1, near).when(d < 2, far).otherwise(F.lit(0.0))


def cubic_taps(spark: SparkSession, axis: Axis | PointAxis, src: SourceAxis) -> DataFrame:
    """Four taps per target, ``i0 - 1 .. i0 + 2``, with cubic convolution weights."""
    f = _frac(F.col("c"), src)
    i0 = F.floor(f + F.lit(EPS)).cast("int")
    s = f - i0
    s = F.when(s < F.lit(EPS), F.lit(0.0)).otherwise(s)
    taps = F.array(*[F.struct((i0 + k).alias("s"), cubic_kernel(s - k).alias("w")) for k in (-1, 0, 1, 2)])
    return _explode_taps(axis.cells(spark), taps, _inside(f, src), src)


def nearest_taps(spark: SparkSession, axis: Axis | PointAxis, src: SourceAxis) -> DataFrame:
    """One tap per target: the nearest source coordinate, an exact tie going to the smaller one."""
    f = _frac(F.col("c"), src)
    # Along a descending-index direction "smaller coordinate" is the smaller index too (step > 0).
    i = F.ceil(f - F.lit(0.5) - F.lit(EPS)).cast("int")
    taps = F.array(F.struct(i.alias("s"), F.lit(1.0).alias("w")))
    return _explode_taps(axis.cells(spark), taps, _inside(f, src), src)


def conservative_taps(spark: SparkSession, axis: Axis | PointAxis, src: SourceAxis, latitude: bool,
                      normalise: bool) -> DataFrame:
    """Overlap weights: longitude overlap in radians, or overlap of sin(latitude).

    With ``normalise`` each weight is divided by the whole target cell's
    extent on that axis, so the 2-D product divides by the whole target area.
    """
    half_s, t_lo, t_hi = src.step / 2, F.col("low"), F.col("high")
    if latitude:
        t_lo, t_hi = F.greatest(t_lo, F.lit(-90.0)), F.least(t_hi, F.lit(90.0))
    i_lo = F.floor((t_lo - F.lit(src.origin)) / F.lit(src.step)).cast("int")
    i_hi = F.ceil((t_hi - F.lit(src.origin)) / F.lit(src.step)).cast("int")

    def weight(i: Column) -> Column:
        sc = F.lit(src.origin) + i * F.lit(src.step)
        s_lo, s_hi = sc - half_s, sc + half_s
        if latitude:
            s_lo, s_hi = F.greatest(s_lo, F.lit(-90.0)), F.least(s_hi, F.lit(90.0))
        lo, hi = F.greatest(s_lo, t_lo), F.least(s_hi, t_hi)
        if latitude:
            w = F.sin(F.radians(hi)) - F.sin(F.radians(lo))
            full = F.sin(F.radians(t_hi)) - F.sin(F.radians(t_lo))
        else:
            w, full = F.radians(hi - lo), F.radians(t_hi - t_lo)
        w = F.when(hi - lo > F.lit(1e-12), w).otherwise(F.lit(0.0))
        return w / full if normalise else w

    taps = F.transform(F.sequence(i_lo, i_hi), lambda i: F.struct(i.alias("s"), weight(i).alias("w")))
    return _explode_taps(axis.cells(spark), taps, F.lit(True), src)


def _pass(cells: DataFrame, taps: DataFrame, src_col: str, tgt_col: str, keys: list[str],
          variables: list[str], mode: str) -> DataFrame:
    """Apply one axis: join the broadcast taps on the source index, aggregate per target."""
    t = taps.select(F.col("s").alias(src_col), F.col("t").alias(tgt_col), F.col("w").alias("_w"),
                    F.col("n").alias("_n"))
    j = cells.join(F.broadcast(t), src_col)
    aggs = [F.max("_n").alias("_n")]
    for v in variables:
        ok = F.col(v).isNotNull() & ~F.isnan(F.col(v))
        aggs.append(F.sum(F.when(ok, F.col("_w") * F.col(v))).alias(v))
        aggs.append(F.count(F.when(ok, F.lit(1))).alias(f"_c_{v}"))
        if mode == "normed":
            wcol = f"_W_{v}"
            wv = F.col(wcol) if wcol in cells.columns else F.lit(1.0)
            aggs.append(F.sum(F.when(ok, F.col("_w") * wv)).alias(wcol))
    out = j.groupBy(*keys, tgt_col).agg(*aggs)
    fix = {}
    for v in variables:
        if mode == "all":
            fix[v] = F.when(F.col(f"_c_{v}") == F.col("_n"), F.col(v))
        else:
            fix[v] = F.when(F.col(f"_c_{v}") > 0, F.col(v))
    return out.withColumns(fix).drop("_n", *[f"_c_{v}" for v in variables])


def apply_separable(cells: DataFrame, lat_taps: DataFrame, lon_taps: DataFrame, variables: list[str],
                    mode: str, time: str = "time") -> DataFrame:
    """``cells(time, iy, ix, vars)`` -> ``(time, ty, tx, vars)``.

    ``mode``: ``all`` (NULL unless every non-zero tap has a value: interpolation),
    ``sum`` (Σ w v over available values, NULL if none) or ``normed`` (Σ w v / Σ w).
    """
    base = cells.select(time, "iy", "ix", *variables)
    lon_pass = _pass(base, lon_taps, "ix", "tx", [time, "iy"], variables, mode)
    lat_pass = _pass(lon_pass, lat_taps, "iy", "ty", [time, "tx"], variables, mode)
    if mode == "normed":
        lat_pass = lat_pass.withColumns({v: F.try_divide(F.col(v), F.col(f"_W_{v}")) for v in variables}) \
                           .drop(*[f"_W_{v}" for v in variables])
    return lat_pass


def _lat_primitives(x: Column) -> tuple[Column, Column]:
    """For a latitude in degrees: ``sin(phi)`` and ``phi sin(phi) + cos(phi)`` (phi in radians),
    the antiderivatives of ``cos(phi)`` and ``phi cos(phi)``."""
    r = F.radians(x)
    return F.sin(r), r * F.sin(r) + F.cos(r)


def source_centroid_lat(sc: Column, half: float) -> Column:
    """Area-weighted centroid latitude (radians) of the source cell centred at ``sc`` degrees."""
    lo, hi = F.greatest(sc - half, F.lit(-90.0)), F.least(sc + half, F.lit(90.0))
    (s_lo, p_lo), (s_hi, p_hi) = _lat_primitives(lo), _lat_primitives(hi)
    return (p_hi - p_lo) / (s_hi - s_lo)


def conservative2_taps(spark: SparkSession, axis: Axis | PointAxis, src: SourceAxis, latitude: bool) -> DataFrame:
    """Overlap weight ``w`` and first moment ``m`` of each target-source overlap, per target extent.

    Latitude: ``w = Δsin(phi)`` over the overlap and ``m = ∫ (phi - phi_c) cos(phi) dphi``
    about the source cell's area centroid ``phi_c``.  Longitude: ``w = Δlambda`` and
    ``m = ∫ (lambda - lambda_c) dlambda`` about the cell centre.  Both are divided by
    the whole target cell's extent on that axis (radians throughout).
    Output ``t, s, w, m``.
    """
    half_s, t_lo, t_hi = src.step / 2, F.col("low"), F.col("high")
    if latitude:
        t_lo, t_hi = F.greatest(t_lo, F.lit(-90.0)), F.least(t_hi, F.lit(90.0))
    i_lo = F.floor((t_lo - F.lit(src.origin)) / F.lit(src.step)).cast("int")
    i_hi = F.ceil((t_hi - F.lit(src.origin)) / F.lit(src.step)).cast("int")

    def tap(i: Column) -> Column:
        sc = F.lit(src.origin) + i * F.lit(src.step)
        s_lo, s_hi = sc - half_s, sc + half_s
        if latitude:
            s_lo, s_hi = F.greatest(s_lo, F.lit(-90.0)), F.least(s_hi, F.lit(90.0))
        lo, hi = F.greatest(s_lo, t_lo), F.least(s_hi, t_hi)
        if latitude:
            (sin_lo, p_lo), (sin_hi, p_hi) = _lat_primitives(lo), _lat_primitives(hi)
            w = sin_hi - sin_lo
            m = (p_hi - p_lo) - source_centroid_lat(sc, half_s) * w
            full = F.sin(F.radians(t_hi)) - F.sin(F.radians(t_lo))
        else:
            rc = F.radians(sc)
            w = F.radians(hi - lo)
            m = (F.pow(F.radians(hi) - rc, 2) - F.pow(F.radians(lo) - rc, 2)) / 2
            full = F.radians(t_hi - t_lo)
        some = hi - lo > F.lit(1e-12)
        return F.struct(i.alias("s"), F.when(some, w / full).otherwise(F.lit(0.0)).alias("w"),
                        F.when(some, m / full).otherwise(F.lit(0.0)).alias("m"))

    taps = F.filter(F.transform(F.sequence(i_lo, i_hi), tap), lambda x: x["w"] > 1e-12)
    return (axis.cells(spark).select("t", F.explode(taps).alias("x"))
            .select("t", _wrap(F.col("x.s"), src).alias("s"), "x.w", "x.m"))


def with_gradients(cells: DataFrame, variables: list[str], lat_src: SourceAxis, lon_src: SourceAxis,
                   time: str = "time") -> DataFrame:
    """Add ``_gy_v`` and ``_gx_v``: the gradient of each variable per radian of latitude and longitude.

    Differences between the two neighbouring cells along the axis, over the
    distance of their centroids; one-sided where one neighbour is absent or
    NULL; 0 where both are.  Each window holds one column (or row) of one
    time, so its size is bounded by the axis length.  Longitude neighbours are
    not wrapped across the antimeridian.
    """
    by_col = Window.partitionBy(time, "ix").orderBy("iy")
    by_row = Window.partitionBy(time, "iy").orderBy("ix")
    half = lat_src.step / 2

    def centroid(iy: Column) -> Column:
        return source_centroid_lat(F.lit(lat_src.origin) + iy * F.lit(lat_src.step), half)

    def ok(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c)

    def gradient(v: str, w: Window, idx: str, pos) -> Column:
        me, nxt, prv = F.col(v), F.lead(v).over(w), F.lag(v).over(w)
        up = F.when(F.lead(idx).over(w) == F.col(idx) + 1, nxt)
        dn = F.when(F.lag(idx).over(w) == F.col(idx) - 1, prv)
        here, above, below = pos(F.col(idx)), pos(F.col(idx) + 1), pos(F.col(idx) - 1)
        return (F.when(ok(up) & ok(dn), (up - dn) / (above - below))
                 .when(ok(up), (up - me) / (above - here))
                 .when(ok(dn), (me - dn) / (here - below))
                 .otherwise(F.lit(0.0)))

    def lon_pos(ix: Column) -> Column:
        return F.radians(F.lit(lon_src.origin) + ix * F.lit(lon_src.step))

    cols = {}
    for v in variables:
        cols[f"_gy_{v}"] = gradient(v, by_col, "iy", centroid)
        cols[f"_gx_{v}"] = gradient(v, by_row, "ix", lon_pos)
    return cells.select(time, "iy", "ix", *variables).withColumns(cols)


def second_order_conservative(spark: SparkSession, cells: DataFrame, lat_axis: Axis | PointAxis, lon_axis: Axis | PointAxis,
                              lat_src: SourceAxis, lon_src: SourceAxis, variables: list[str],
                              time: str = "time") -> DataFrame:
    """Second-order conservative regridding: ``cells(time, iy, ix, vars)`` -> ``(time, ty, tx, vars)``.

    Inside each source cell the field is ``f + g_phi (phi - phi_c) + g_lambda (lambda - lambda_c)``
    (gradients from ``with_gradients``, expanded about the cell's area centroid, so
    the correction integrates to zero over a whole source cell and totals are
    kept).  A target's value is the integral of that field over its overlap with
    every available source cell, divided by the whole target area; NULL when no
    source value is available.  The integral of a product of per-axis factors
    splits per axis, so the method is two broadcast-join passes like the other
    regular-grid methods: longitude then latitude, with weights and moments.
    """
    ty_taps = conservative2_taps(spark, lat_axis, lat_src, True)
    tx_taps = conservative2_taps(spark, lon_axis, lon_src, False)
    g = with_gradients(cells, variables, lat_src, lon_src, time)

    def ok(v: str) -> Column:
        return F.col(v).isNotNull() & ~F.isnan(F.col(v))

    lon = tx_taps.select(F.col("s").alias("ix"), F.col("t").alias("tx"), F.col("w").alias("_wx"),
                         F.col("m").alias("_mx"))
    aggs = []
    for v in variables:
        aggs += [F.sum(F.when(ok(v), F.col("_wx") * F.col(v))).alias(f"_a_{v}"),
                 F.sum(F.when(ok(v), F.col("_wx") * F.col(f"_gy_{v}"))).alias(f"_b_{v}"),
                 F.sum(F.when(ok(v), F.col("_mx") * F.col(f"_gx_{v}"))).alias(f"_c_{v}"),
                 F.count(F.when(ok(v), F.lit(1))).alias(f"_n_{v}")]
    rows = g.join(F.broadcast(lon), "ix").groupBy(time, "iy", "tx").agg(*aggs)
    lat = ty_taps.select(F.col("s").alias("iy"), F.col("t").alias("ty"), F.col("w").alias("_wy"),
                         F.col("m").alias("_my"))
    aggs = []
    for v in variables:
        term = (F.col("_wy") * (F.col(f"_a_{v}") + F.col(f"_c_{v}")) + F.col("_my") * F.col(f"_b_{v}"))
        aggs += [F.sum(F.when(F.col(f"_n_{v}") > 0, term)).alias(v), F.sum(f"_n_{v}").alias(f"_n_{v}")]
    out = rows.join(F.broadcast(lat), "iy").groupBy(time, "ty", "tx").agg(*aggs)
    return out.select(time, "ty", "tx", *[F.when(F.col(f"_n_{v}") > 0, F.col(v)).alias(v) for v in variables])


# Discrete orthogonal polynomials on the three points -1, 0, 1 and their squared norms:
# p0 = 1 (norm 3), p1 = x (norm 2), p2 = x^2 - 2/3 (norm 2/3).
_PATCH_NORMS = (3.0, 2.0, 2.0 / 3.0)


def _patch_poly(i: int, x: Column) -> Column:
    if i == 0:
        return F.lit(1.0)
    if i == 1:
        return x
    return x * x - F.lit(2.0 / 3.0)


def patch_taps(spark: SparkSession, axis: Axis | PointAxis, src: SourceAxis) -> DataFrame:
    """Per-axis factors of patch recovery: ``t, s, w0, w1, w2`` for the four source indices around each target.

    ``w_i = sum over the two bracketing centres d of beta_d * p_i(a) p_i(u) / |p_i|^2``, where
    ``beta_d`` is the linear weight of centre d, ``a`` the source's offset from d and ``u``
    the target's offset from d (index units).  Targets outside the source extent get no taps.
    """
    f = _frac(F.col("c"), src)
    i0 = F.floor(f + F.lit(EPS)).cast("int")
    s = f - i0
    s = F.when(s < F.lit(EPS), F.lit(0.0)).otherwise(s)
    taps = []
    for k in (-1, 0, 1, 2):
        ws = []
        for i in range(3):
            total = F.lit(0.0)
            for d in (0, 1):
                a = k - d
                if a not in (-1, 0, 1):
                    continue
                beta = (1 - s) if d == 0 else s
                total = total + beta * _patch_poly(i, F.lit(float(a))) * _patch_poly(i, s - d) / _PATCH_NORMS[i]
            ws.append(total.alias(f"w{i}"))
        taps.append(F.struct((i0 + k).alias("s"), *ws))
    df = axis.cells(spark).filter(_inside(f, src)).select("t", F.explode(F.array(*taps)).alias("x"))
    return df.select("t", _wrap(F.col("x.s"), src).alias("s"), "x.w0", "x.w1", "x.w2")


def patch_recovery(spark: SparkSession, cells: DataFrame, lat_axis: Axis | PointAxis, lon_axis: Axis | PointAxis,
                   lat_src: SourceAxis, lon_src: SourceAxis, variables: list[str],
                   time: str = "time") -> DataFrame:
    """Patch-recovery regridding: ``cells(time, iy, ix, vars)`` -> ``(time, ty, tx, vars)``.

    Each of the four source centres around a target carries a patch: the
    least-squares quadratic ``1, u, v, u^2, uv, v^2`` (index units) through the
    3 x 3 centres around it.  The target's value blends the four patches
    evaluated at the target with bilinear weights, so quadratic fields are
    reproduced exactly.  With orthogonal polynomials the weights split into
    ``sum over i + j <= 2 of Y_i(latitude) X_j(longitude)``, so the method is two
    broadcast-join passes carrying three sums each.  A target is NULL unless all
    16 source values of its 4 x 4 stencil are present.
    """
    ty_taps, tx_taps = patch_taps(spark, lat_axis, lat_src), patch_taps(spark, lon_axis, lon_src)

    def ok(v: str) -> Column:
        return F.col(v).isNotNull() & ~F.isnan(F.col(v))

    lon = tx_taps.select(F.col("s").alias("ix"), F.col("t").alias("tx"),
                         *[F.col(f"w{j}").alias(f"_x{j}") for j in range(3)])
    aggs = []
    for v in variables:
        aggs += [F.sum(F.when(ok(v), F.col(f"_x{j}") * F.col(v))).alias(f"_a{j}_{v}") for j in range(3)]
        aggs.append(F.count(F.when(ok(v), F.lit(1))).alias(f"_n_{v}"))
    rows = cells.select(time, "iy", "ix", *variables).join(F.broadcast(lon), "ix").groupBy(time, "iy", "tx").agg(*aggs)
    lat = ty_taps.select(F.col("s").alias("iy"), F.col("t").alias("ty"),
                         *[F.col(f"w{i}").alias(f"_y{i}") for i in range(3)])
    aggs = []
    for v in variables:
        a0, a1, a2 = (F.col(f"_a{j}_{v}") for j in range(3))
        term = F.col("_y0") * (a0 + a1 + a2) + F.col("_y1") * (a0 + a1) + F.col("_y2") * a0
        aggs += [F.sum(term).alias(v), F.sum(f"_n_{v}").alias(f"_n_{v}")]
    out = rows.join(F.broadcast(lat), "iy").groupBy(time, "ty", "tx").agg(*aggs)
    return out.select(time, "ty", "tx", *[F.when(F.col(f"_n_{v}") == 16, F.col(v)).alias(v) for v in variables])


def target_points(spark: SparkSession, lat_axis: Axis | PointAxis, lon_axis: Axis | PointAxis) -> DataFrame:
    """All target points ``ty, tx, latitude, longitude``, from one ``range`` (no join)."""
    n = lon_axis.n
    ids = spark.range(lat_axis.n * n)
    ty, tx = F.floor(F.col("id") / n).cast("int"), F.pmod(F.col("id"), F.lit(n)).cast("int")
    return ids.select(ty.alias("ty"), tx.alias("tx")).select(
        "ty", "tx", lat_axis.coord(F.col("ty")).alias("latitude"), lon_axis.coord(F.col("tx")).alias("longitude"))


def on_targets(values: DataFrame, targets: DataFrame, times: DataFrame, variables: list[str],
               time: str = "time") -> DataFrame:
    """One row per target point and time, NULL where nothing was computed."""
    listed = times.agg(F.array_sort(F.collect_set(time))).scalar()
    dense = targets.select("*", F.explode(listed).alias(time))
    return dense.join(values, [time, "ty", "tx"], "left").select(time, "latitude", "longitude", *variables)


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Central angle between two points (haversine), in radians."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _closest(df: DataFrame, key: list[str], pick: list[str], lat: str, lon: str) -> DataFrame:
    """Per ``key``, the candidate with the least distance ``d``; ties to smaller lat, then lon."""
    order = F.struct(F.round("d", 15).alias("d"), F.col(lat), F.col(lon))
    best = F.min_by(F.struct(*[F.col(c) for c in pick]), order).alias("b")
    return df.groupBy(*key).agg(best).select(*key, *[F.col("b")[c].alias(c) for c in pick])


def _in_cubes(points: DataFrame, side: float, lat: str, lon: str, around: bool) -> DataFrame:
    """Points with the cube of the given side, around the centre of the unit sphere, that holds them.

    With ``around`` a point has a row for each of the 27 cubes around it.
    """
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    place = {"qx": F.cos(phi) * F.cos(lam), "qy": F.cos(phi) * F.sin(lam), "qz": F.sin(phi)}
    for q, c in place.items():
        cube = F.floor(c / side).cast("int")
        points = points.withColumn(q, F.explode(F.sequence(cube - 1, cube + 1)) if around else cube)
    return points


def nearest_on_sphere(asking: DataFrame, others: DataFrame, key: list[str], pick: list[str], reach: float,
                      copy_asking: bool) -> DataFrame:
    """For each of ``asking`` the one of ``others`` with the least great-circle distance: ``key`` and ``pick``.

    Ties go to the smaller latitude, then longitude.  ``asking`` has
    ``latitude, longitude``; ``others`` has ``olat, olon``.  Points on the unit
    sphere lie in cubes, which know neither a date line nor poles.  Whatever is
    nearer than a cube's side lies in one of the 27 cubes around a point, so a
    point is settled once its best candidate is that near; the rest goes on
    with cubes of twice the side.  ``reach`` in degrees is the first side and
    should be about the spacing of ``others``.  The rows of ``asking`` are the ones
    copied to neighbouring cubes if ``copy_asking``, else those of ``others``.
    """
    from gridlake.session import materialise
    if others.isEmpty():
        raise ValueError("the grid to search has no cells")
    side, settled = math.radians(reach), None
    pending, left = materialise(asking, "work", "nearest-pending")
    while left or settled is None:
        near = (_in_cubes(pending, side, "latitude", "longitude", copy_asking)
                .join(_in_cubes(others, side, "olat", "olon", not copy_asking), ["qx", "qy", "qz"])
                .withColumn("d", great_circle(F.col("latitude"), F.col("longitude"), F.col("olat"), F.col("olon"))))
        best = _closest(near, key, [*pick, "d"], "olat", "olon")
        done, _ = materialise(best.filter(2 * F.sin(F.col("d") / 2) < side * (1 - 1e-9)).select(*key, *pick), "work", "nearest-settled")
        settled = done if settled is None else settled.unionByName(done)
        pending, left = materialise(pending.join(done, key, "left_anti"), "work", "nearest-pending")
        side *= 2
    return settled


def nearest_source_map(targets: DataFrame, src_cells: DataFrame, grid: GridSpec) -> DataFrame:
    """For each target point the nearest existing source centre: ``ty, tx, iy, ix``."""
    centres = src_cells.select("iy", "ix", F.col("latitude").alias("olat"), F.col("longitude").alias("olon"))
    return nearest_on_sphere(targets.select("ty", "tx", "latitude", "longitude"), centres, ["ty", "tx"], ["iy", "ix"],
                             grid.step, copy_asking=True)


def nearest_target_map(src_cells: DataFrame, lat_axis: Axis | PointAxis, lon_axis: Axis | PointAxis) -> DataFrame:
    """For each source centre the nearest target point: ``iy, ix, ty, tx``."""
    points = target_points(src_cells.sparkSession, lat_axis, lon_axis).select(
        "ty", "tx", F.col("latitude").alias("olat"), F.col("longitude").alias("olon"))
    return nearest_on_sphere(src_cells.select("iy", "ix", "latitude", "longitude"), points, ["iy", "ix"], ["ty", "tx"],
                             max(abs(lat_axis.step), abs(lon_axis.step)), copy_asking=False)


def coarsen_blocks(cells: DataFrame, k: int, reducers: dict[str, str], iy_range: tuple[int, int],
                   ix_range: tuple[int, int], time: str = "time") -> DataFrame:
    """Reduce k x k blocks of cells indexed ``iy, ix``: ``time, by, bx, vars``.

    A block is kept when all k*k positions lie inside the index ranges; a value
    is NULL when any of its k*k cells is absent or NULL (``count == k*k``).
    Block coordinates are the means of the member cell coordinates.
    """
    by, bx = F.floor(F.col("iy") / k).cast("int"), F.floor(F.col("ix") / k).cast("int")
    fns = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max}
    aggs = []
    for v, how in reducers.items():
        if how not in fns:
            raise ValueError(f"unknown reduction {how!r} for {v}; use mean, sum, min or max")
        aggs.append(F.when(F.count(v) == k * k, fns[how](v)).alias(v))
    g = cells.withColumns({"by": by, "bx": bx}).groupBy(time, "by", "bx").agg(*aggs)
    (y0, y1), (x0, x1) = iy_range, ix_range
    whole = ((F.col("by") * k >= y0) & (F.col("by") * k + k - 1 <= y1)
             & (F.col("bx") * k >= x0) & (F.col("bx") * k + k - 1 <= x1))
    return g.filter(whole)
