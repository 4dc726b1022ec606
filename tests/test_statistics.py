"""Statistics by name against their definitions, per region and in a panel of all grids."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_rows_close
from gridlake.operators.statistics import check_statistic, statistics_by_name
from gridlake.plans import zonal

HOW = ["mean", "sum", "min", "max", "count", "variety", "majority", "minority", "variance", "stdev", "median",
       "upper median", "quantile(0.1)", "quantile(0.9)", "quantile(0)", "quantile(1)"]


def direct(values, weights, how):
    """One statistic of weighted values from its definition."""
    fine = ~np.isnan(values) & (weights > 0)
    v, w = values[fine], weights[fine]
    if not len(v):
        return None
    distinct = np.unique(v)
    held = np.array([w[v == x].sum() for x in distinct])
    mean = (w * v).sum() / w.sum()
    if how.startswith("quantile") or how == "median":
        share = 0.5 if how == "median" else float(how[9:-1])
        return distinct[np.argmax(held.cumsum() >= share * w.sum() * (1 - 1e-9))]
    return {"mean": lambda: mean, "sum": lambda: (w * v).sum(), "min": v.min, "max": v.max, "count": w.sum,
            "variety": lambda: float(len(distinct)), "majority": lambda: distinct[held.argmax()],
            "minority": lambda: distinct[held.argmin()], "variance": lambda: (w * (v - mean) ** 2).sum() / w.sum(),
            "stdev": lambda: np.sqrt((w * (v - mean) ** 2).sum() / w.sum()),
            "upper median": lambda: distinct[np.argmax(held.cumsum() > w.sum() / 2 * (1 + 1e-9))]}[how]()


def test_every_statistic(spark):
    """Two variables; one region holds most cells, one a single cell, one only missing values."""
    rng = np.random.default_rng(2)
    region = np.array(["big"] * 900 + ["small"] * 7 + ["one"] + ["none"] * 2)
    a = 1e5 + rng.integers(0, 60, len(region)) / 7
    a[rng.random(len(region)) < 0.1] = np.nan
    a[907], a[908:] = 1e5 + 0.1, np.nan
    b, w = rng.standard_normal(len(region)), rng.integers(1, 4, len(region)) / 4
    rows = [(r, 1, *map(float, x)) for r, *x in zip(region, a, b, w)]
    df = spark.createDataFrame(rows, "region_id string, time int, a double, b double, weight double")
    wanted = {f"s{i}_{v}": (v, how) for i, how in enumerate(HOW) for v in "ab"}
    got = statistics_by_name(df, wanted, F.col("weight")).collect()
    want = [(r, 1, *[direct({"a": a, "b": b}[v][region == r], w[region == r], how) for v, how in wanted.values()])
            for r in ("big", "small", "one", "none")]
    assert_rows_close([tuple(r) for r in got], want, rel=1e-8)
    single = next(r for r in got if r["region_id"] == "one")
    assert single[f"s{HOW.index('stdev')}_a"] == 0


def test_unknown_statistics_fail_before_reading(spark):
    for how in ("mode", "quantile(1.5)", "quantile(x)", "quantile"):
        with pytest.raises(ValueError, match="unknown zonal statistic"):
            check_statistic(how)
    with pytest.raises(ValueError, match="unknown zonal statistic"):
        zonal.panel_named_statistics(spark, "/no/such/folder", statistics={"t2m": "mode"})


@pytest.mark.parametrize("method", ["coverage", "points"])
def test_panel_of_named_statistics(spark, sf01, method):
    """Panel values against the plain ones of the cells of each region; variables are missing at other grids' times."""
    got = zonal.panel_named_statistics(spark, sf01, method).toPandas()
    assert list(got.columns) == ["NUTS_ID", "time", "t2m", "d2m", "tp", "total_population", "R0"]
    job, ext = zonal.RegionJob(spark, sf01), zonal.climate_extent(spark, sf01)
    table = (job.weights if method == "coverage" else job.members)(zonal.LAND_GRID, ext)[0].toPandas()
    cells = zonal.LAND_GRID.with_index(zonal.clean_climate_grid(spark, sf01)).toPandas().merge(table, on=["iy", "ix"])
    weight = cells.weight if method == "coverage" else cells.t2m * 0 + 1
    cells = cells.assign(weight=weight.fillna(1.0))
    panel, seen = got.set_index(["NUTS_ID", "time"]), 0
    for key, g in cells.groupby(["region_id", "time"]):
        for v, how in (("t2m", "median"), ("d2m", "quantile(0.1)"), ("tp", "stdev")):
            want, have = direct(g[v].to_numpy(float), g.weight.to_numpy(float), how), panel.loc[key, v]
            assert np.isnan(have) if want is None else np.isclose(have, want, rtol=1e-7, atol=1e-9), (key, v)
            seen += want is not None
    assert seen > 500 and len(panel) == got.NUTS_ID.nunique() * got.time.nunique()
    assert panel.total_population.notna().any() and panel.R0.notna().any()
    assert panel.t2m[~panel.index.get_level_values("time").isin(cells.time)].isna().all()
