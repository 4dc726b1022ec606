"""Harmonisation steps on small hand-made grids."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridlake.functions import units as U
from gridlake.operators import harmonise as H
from gridlake.operators import slabs as S
from gridlake.plans import daily


def _grid(spark, rows, schema="time timestamp_ntz, latitude double, longitude double, t2m double, tp double"):
    return spark.createDataFrame(rows, schema)


def test_wrap_longitude(spark):
    df = spark.createDataFrame([(180.0,), (360.0,), (-200.0,), (359.9,), (0.0,)], "lon double")
    got = [r[0] for r in df.select(U.wrap_longitude("lon")).collect()]
    assert got == [-180.0, 0.0, 160.0, -0.1, 0.0]


def test_units_and_metadata(spark):
    df = _grid(spark, [(dt.datetime(2024, 2, 1), 0.0, 0.0, 273.15, 0.001)])
    out = H.metres_to_mm(H.kelvin_to_celsius(df, "t2m"), "tp")
    assert out.schema["t2m"].metadata["units"] == "C" and out.schema["tp"].metadata["units"] == "mm"
    r = H.monthly_total(out, "tp", "time").first()
    assert r.t2m == pytest.approx(0.0) and r.tp == pytest.approx(29.0)  # leap February


def test_monthly_total_fails_off_month_start(spark):
    df = _grid(spark, [(dt.datetime(2024, 1, 15), 0.0, 0.0, 1.0, 0.001)])
    with pytest.raises(Exception):
        H.monthly_total(df, "tp", "time").collect()


def test_time_range_end_day_means_midnight(spark):
    df = _grid(spark, [(dt.datetime(2024, 7, 17), 0.0, 0.0, 1.0, 1.0), (dt.datetime(2025, 1, 1), 0.0, 0.0, 1.0, 1.0),
                       (dt.datetime(2025, 1, 1, 12), 0.0, 0.0, 1.0, 1.0)])
    got = [r.time for r in H.time_range(df, "2024-07-18", "2025-01-01").collect()]
    assert got == [dt.datetime(2025, 1, 1)]
    with pytest.raises(ValueError):
        H.time_range(df, "2025-01-02", "2025-01-01")
    with pytest.raises(ValueError):
        H.time_range(df, "2025/01/01")


def test_time_range_reaches_the_scan(spark, sf01):
    from gridlake.sources.tables import read_table
    df = H.time_range(read_table(spark, sf01, "population_annual"), "2016-01-01", "2017-12-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(time" in plan


def test_shift_time_and_normalise(spark):
    df = _grid(spark, [(dt.datetime(2024, 1, 1), 0.0, 0.0, 1.0, 1.0)])
    assert H.shift_time(df, -2, "h").first().time.hour == 22
    with pytest.raises(ValueError):
        H.shift_time(df, 1, "M")
    noon = _grid(spark, [(dt.datetime(2024, 1, 1, 12), 0.0, 0.0, 1.0, 1.0)])
    assert H.normalize_time(noon).first().time == dt.datetime(2024, 1, 1)


def test_rename_coords(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "valid_time int, lat double, lon double")
    out = H.rename_coords(df, {"lat": "latitude", "lon": "longitude", "valid_time": "time"})
    assert out.columns == ["time", "latitude", "longitude"]
    with pytest.raises(ValueError):
        H.rename_coords(df, {})
    with pytest.raises(ValueError):
        H.rename_coords(df, {"lat": "lon"})


def test_resolve_deliveries_prefers_final_then_latest(spark):
    rows = [  # made-up deliveries of one cell-month
        (dt.datetime(2024, 12, 1), 0.0, 0.0, "0005", 1.0, "prelim", dt.datetime(2025, 1, 6)),
        (dt.datetime(2024, 12, 1), 0.0, 0.0, "0001", 2.0, "final", dt.datetime(2025, 3, 7)),
        (dt.datetime(2024, 12, 1), 0.0, 0.0, "0001", 3.0, "reissue", dt.datetime(2025, 3, 21)),
        (dt.datetime(2024, 12, 1), 0.0, 0.0, "0005", 4.0, "late prelim", dt.datetime(2025, 4, 1)),
    ]
    df = spark.createDataFrame(rows, "valid_time timestamp_ntz, latitude double, longitude double, expver string, "
                                     "t2m double, source_file string, ingested_at timestamp_ntz")
    key = ["valid_time", "latitude", "longitude"]
    r = H.resolve_deliveries(df, key, ["expver", "t2m", "source_file", "ingested_at"]).first()
    assert (r.t2m, r.source_file) == (3.0, "reissue")
    same_instant = df.withColumn("ingested_at", F.lit(dt.datetime(2025, 1, 6)).cast("timestamp_ntz")).repartition(4)
    r = H.resolve_deliveries(same_instant, key, ["source_file"]).first()
    assert r.source_file == "reissue"


def test_slabs_quarantine_and_conflict(spark):
    schema = ("variable string, time timestamp_ntz, lat0 double, dlat double, lon0 double, dlon double, "
              "nx int, values array<double>")
    t = dt.datetime(2023, 1, 1)
    good = ("R0", t, 50.25, -0.5, 0.25, 0.5, 2, [1.0, float("nan"), 3.0, 4.0])
    short = ("R0", t, 50.25, -0.5, 0.25, 0.5, 2, [1.0, 2.0, 3.0])
    df = spark.createDataFrame([good, good, short], schema)
    ok, bad = S.split_slabs(df)
    assert bad.count() == 1
    cells = {(r.latitude, r.longitude): r.R0 for r in S.pivot_variables(S.slab_cells(ok), ["R0"]).collect()}
    assert cells == {(50.25, 0.25): 1.0, (50.25, 0.75): None, (49.75, 0.25): 3.0, (49.75, 0.75): 4.0}
    other = ("R0", t, 50.25, -0.5, 0.25, 0.5, 2, [9.0, 2.0, 3.0, 4.0])
    clash = spark.createDataFrame([good, other], schema)
    with pytest.raises(Exception):
        S.pivot_variables(S.slab_cells(clash), ["R0"]).collect()


def test_daily_totals_from_midnight_readings(spark):
    rows = [  # made-up accumulations of one cell
        (dt.datetime(2024, 12, 30, 12), 0.0, 0.0, 0.002),
        (dt.datetime(2024, 12, 31, 0), 0.0, 0.0, 0.005),
        (dt.datetime(2024, 12, 31, 0), 0.0, 0.0, 0.005),
        (dt.datetime(2025, 1, 1, 0), 0.0, 0.0, float("nan")),
        (dt.datetime(2025, 1, 3, 0), 0.0, 0.0, 0.001),
    ]
    df = spark.createDataFrame(rows, "valid_time timestamp_ntz, latitude double, longitude double, tp double")
    got = sorted((r.time, r.tp) for r in daily.daily_totals(df, "2024-12-30", "2025-01-01").collect())
    assert got == [(dt.datetime(2024, 12, 30), 0.005), (dt.datetime(2024, 12, 31), None)]


def test_model_slabs_flatten_directly(spark, sf01):
    """The model grid equals a direct flattening of the well-formed slabs (repeats once, NaN as NULL)."""
    from gridlake.plans import model
    want = {}
    for r in spark.read.parquet(f"{sf01}/model_slabs.parquet").collect():
        n = len(r["values"])
        if r.nx <= 0 or n == 0 or n % r.nx:
            continue
        for i, v in enumerate(r["values"]):
            key = (r.time, round(r.lat0 + (i // r.nx) * r.dlat, 4), round(r.lon0 + (i % r.nx) * r.dlon, 4))
            want[key] = None if v is None or math.isnan(v) else v
    got = {(x.time, x.latitude, x.longitude): x.R0 for x in model.ingest_model_slabs(spark, sf01).collect()}
    assert got == want


def test_model_slabs_conflict_fails(spark):
    """Two well-formed slabs with different values for one cell fail the job (made-up slabs)."""
    from gridlake.sources.tables import SCHEMAS
    t = dt.datetime(2024, 1, 1)
    rows = [("R0", t, 50.25, -0.5, 1.25, 0.5, 2, [1.0, 2.0, 3.0, 4.0]),
            ("R0", t, 50.25, -0.5, 1.25, 0.5, 2, [1.0, 2.0, 3.0, 4.0]),
            ("R0", t, 49.75, -0.5, 1.25, 0.5, 2, [3.0, 9.0])]
    slabs = spark.createDataFrame(rows, SCHEMAS["model_slabs"])
    with pytest.raises(Exception):
        S.pivot_variables(S.slab_cells(slabs), ["R0"]).collect()
    ok = S.pivot_variables(S.slab_cells(slabs.limit(2)), ["R0"]).collect()
    assert len(ok) == 4


def test_harmonise_with_resample_and_manifest(spark, sf01):
    """Block means of 2023 from the clean grid; the manifest row describes the clean grid."""
    from gridlake.plans import climate, regrid
    rows = climate.clean_climate_grid(spark, sf01).collect()
    cells = {(r.time, round((90 - r.latitude) * 10), round((r.longitude + 180) * 10)): r for r in rows}
    iys, ixs = [k[1] for k in cells], [k[2] for k in cells]
    want = {}
    for t, by, bx in {(t, iy // 5, ix // 5) for t, iy, ix in cells}:
        if t.year != 2023:
            continue
        if by * 5 < min(iys) or by * 5 + 4 > max(iys) or bx * 5 < min(ixs) or bx * 5 + 4 > max(ixs):
            continue
        members = [cells.get((t, by * 5 + i, bx * 5 + j)) for i in range(5) for j in range(5)]
        lat = round(sum(90 - (by * 5 + i) / 10 for i in range(5)) / 5, 4)
        lon = round(sum((bx * 5 + j) / 10 - 180 for j in range(5)) / 5, 4)
        out = []
        for v in ("t2m", "d2m", "tp", "sp"):
            xs = [getattr(m, v) if m is not None else None for m in members]
            out.append(None if any(x is None for x in xs) else sum(xs) / 25)
        want[(t, lat, lon)] = tuple(out)
    got = {(r.time, r.latitude, r.longitude): (r.t2m, r.d2m, r.tp, r.sp)
           for r in regrid.harmonise_with_resample(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for a, b in zip(got[k], w):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9), k

    m = climate.run_manifest(spark, sf01).collect()
    assert len(m) == 1
    times = [r.time for r in rows]
    assert m[0].dataset == "land_monthly" and m[0].row_count == len(rows)
    assert (m[0].time_min, m[0].time_max) == (min(times), max(times))
    assert m[0].steps == ["unify_coords", "adjust_longitude", "convert_kelvin_to_celsius",
                          "convert_m_to_mm_precipitation", "cal_monthly_tp"]
