"""What was known when: versions of the grid and the panel against a resolution of the rows landed by then."""

import pandas as pd
from pyspark.sql import functions as F

from conftest import assert_rows_close
from gridlake.functions.grid import LAND_GRID
from gridlake.plans import history
from gridlake.plans.zonal import RegionJob
from gridlake.sources.tables import read_table
from gridlake.streaming.lake import harmonised_rows


def known_cells(sf01):
    """``(instant, cells known then)`` for every moment at which rows landed, by pandas."""
    rows = pd.concat([pd.read_parquet(f"{sf01}/{t}.parquet") for t in history.DELIVERED])
    rows = rows.assign(final=rows.expver == "0001", iy=(rows.latitude * 10).round().astype(int),
                       ix=(((rows.longitude + 180) % 360 - 180) * 10).round().astype(int),
                       t2m=rows.t2m - 273.15, tp=rows.tp * 1000 * rows.valid_time.dt.days_in_month)
    rows = rows.sort_values(["final", "ingested_at", "source_file"])
    for t in sorted(rows.ingested_at.unique()):
        yield t, rows[rows.ingested_at <= t].drop_duplicates(["valid_time", "iy", "ix"], keep="last")


def test_panel_history(spark, sf01):
    weights = RegionJob(spark, sf01).weights(LAND_GRID)[0].toPandas()
    latest, want = {}, []
    for t, cells in known_cells(sf01):
        for key, g in cells.merge(weights, on=["iy", "ix"]).groupby(["region_id", "valid_time"]):
            seen = g.set_index(["iy", "ix"])[["t2m", "tp"]].sort_index()
            if key not in latest or not seen.equals(latest[key]):
                latest[key] = seen
                mean = (g.weight * g.t2m).sum() / g.weight[g.t2m.notna()].sum() if g.t2m.notna().any() else None
                want.append((key[0], key[1].to_pydatetime(), pd.Timestamp(t).to_pydatetime(), mean, float((g.weight * g.tp).sum())))
    got = history.panel_history(spark, sf01)
    assert_rows_close([tuple(r) for r in got.drop("valid_to").collect()], want)
    ends = {(r.NUTS_ID, r.time, r.valid_from): r.valid_to for r in got.collect()}
    starts = sorted(ends)
    for a, b in zip(starts, starts[1:] + [(None, None, None)]):
        assert ends[a] == (b[2] if a[:2] == b[:2] else None)


def test_cleanup_reports_all_versions(spark, sf01):
    got = {(r.time, r.version_at): r for r in history.stored_grid_cleanup(spark, sf01).collect()}
    want, raw = {}, pd.concat([pd.read_parquet(f"{sf01}/{t}.parquet") for t in history.DELIVERED])
    landed = set(zip(raw.valid_time, raw.ingested_at))
    for t, cells in known_cells(sf01):
        want |= {(m.to_pydatetime(), pd.Timestamp(t).to_pydatetime()): len(g)
                 for m, g in cells.groupby("valid_time") if (m, t) in landed}
    assert {k: r.n_cells for k, r in got.items()} == want
    for month in {m for m, _ in got}:
        mine = sorted(k for k in got if k[0] == month)
        assert [got[k].is_latest for k in mine] == [False] * (len(mine) - 1) + [True]
        assert [got[k].kept for k in mine] == [b[1] > pd.Timestamp("2025-03-10") for b in mine[1:]] + [True]
    assert not all(r.kept for r in got.values())


def test_versions_of_one_month_are_spread_over_tasks(spark, sf01):
    """However many cells a month has, no task gets all of them."""
    rows = harmonised_rows(read_table(spark, sf01, "land_monthly").filter(
        F.col("valid_time") == F.lit("2024-12-01 00:00:00").cast("timestamp_ntz")))
    # As with a large grid: partitions aren't merged, and no join is broadcast by its estimated size.
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for k, v in large.items():
        spark.conf.set(k, v)
    try:
        tasks = history.month_versions(rows).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k in large:
            spark.conf.unset(k)
    assert len(tasks) > 4
