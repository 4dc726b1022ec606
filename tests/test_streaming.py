"""Streaming jobs: exactly-once results, restarts that add nothing, agreement with the batch jobs."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_rows_close
from gridlake import session
from gridlake.functions.grid import LAND_GRID
from gridlake.operators import harmonise
from gridlake.plans import climate, daily, zonal
from gridlake.plans.climate import CLIMATE_VARS, clean_climate_grid
from gridlake.plans.zonal import RegionJob
from gridlake.session import fresh_path, intermediates_removed, job_path, materialise, new_version, reusable
from gridlake.sources import months
from gridlake.sources.months import current_table
from gridlake.sources.tables import read_table
from gridlake.streaming import lake


def test_bronze_ingest_once_and_restart(spark, sf01):
    bronze = fresh_path(spark, "test", "bronze")
    ck = fresh_path(spark, "test", "ck")
    lake.ingest_bronze(spark, sf01, bronze, ck)
    first = spark.read.parquet(bronze).count()
    raw = read_table(spark, sf01, "land_monthly")
    distinct = raw.withColumns({v: F.nanvl(v, F.lit(None).cast("double")) for v in CLIMATE_VARS}).distinct().count()
    assert first == distinct
    lake.ingest_bronze(spark, sf01, bronze, ck)                                  # same checkpoint
    lake.ingest_bronze(spark, sf01, bronze, fresh_path(spark, "test", "ck"))     # lost checkpoint
    assert spark.read.parquet(bronze).count() == first


def test_daily_stream_matches_batch(spark, sf01):
    out = fresh_path(spark, "test", "daily")
    ck = fresh_path(spark, "test", "ck")
    lake.stream_daily_precip(spark, sf01, out, ck)
    lake.stream_daily_precip(spark, sf01, out, ck)   # restart: nothing new
    got = [tuple(r) for r in spark.read.parquet(out).select("time", "latitude", "longitude", "tp").collect()]
    want = [tuple(r) for r in daily.daily_totals(read_table(spark, sf01, "land_hourly_tp")).collect()]
    assert_rows_close(got, want)


def test_silver_upsert_matches_harmonised_grid(spark, sf01):
    got = lake.silver_grid_upsert(spark, sf01)
    cols = ["time", "latitude", "longitude", *CLIMATE_VARS]
    assert_rows_close([tuple(r) for r in got.select(*cols).collect()],
                      [tuple(r) for r in clean_climate_grid(spark, sf01).select(*cols).collect()])
    final_dec = got.filter(F.col("time") == F.lit("2024-12-01 00:00:00").cast("timestamp_ntz"))
    assert {r.expver for r in final_dec.select("expver").distinct().collect()} == {"0001"}


def test_live_panel_matches_batch_panel(spark, sf01):
    got = lake.streaming_regional_panel(spark, sf01)
    want = zonal.panel_frame(spark, sf01, "coverage", climate_only=True)
    assert_rows_close([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def land(rows, folder, name, n):
    """Put rows into the landed table ``name`` as its ``n``-th file."""
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    assert len([f for f in os.listdir(f"{folder}/{name}.parquet") if f.startswith("part-")]) == n


def test_delivery_in_two_files_and_half_written_batch(spark, sf01, tmp_path):
    raw = read_table(spark, sf01, "land_monthly")
    one = raw.filter(F.col("source_file") == raw.agg(F.min("source_file")).first()[0]).dropDuplicates()
    folder, middle = str(tmp_path), one.approxQuantile("latitude", [0.5], 0.0)[0]
    land(one.filter(F.col("latitude") > middle), folder, "land_monthly", 1)
    assert lake.incremental_monthly_ingest(spark, folder).count() == one.filter(F.col("latitude") > middle).count()
    land(one.filter(F.col("latitude") <= middle), folder, "land_monthly", 2)
    # Some rows of the coming batch are in the table already, as after a stop in the middle of a write.
    bronze = job_path(spark, folder, "lake", "bronze", "land_monthly")
    half = harmonise.nan_as_null(one.filter(F.col("latitude") == middle), CLIMATE_VARS)
    lake.append_new(half.withColumn("year", F.year("valid_time")), bronze, ["valid_time", "latitude", "longitude", "source_file"], "year")
    for _ in range(2):
        assert lake.incremental_monthly_ingest(spark, folder).count() == one.count()


def test_months_in_many_files_are_written_once(spark, sf01, tmp_path):
    """Files that land together make one version of each month they share, in the grid and in the panel."""
    raw, folder = read_table(spark, sf01, "land_monthly"), str(tmp_path)
    raw = raw.filter(F.col("valid_time") >= F.lit("2024-11-01 00:00:00").cast("timestamp_ntz"))
    land(read_table(spark, sf01, "nuts_regions"), folder, "nuts_regions", 1)
    for n in range(3):
        land(raw.filter(F.pmod(F.xxhash64("latitude", "longitude"), F.lit(3)) == n), folder, "land_monthly", n + 1)
    got = lake.streaming_regional_panel(spark, folder)
    assert_rows_close(rows_of(got), rows_of(zonal.panel_frame(spark, folder, climate_only=True)))
    assert lake.silver_grid_upsert(spark, folder).count() == clean_climate_grid(spark, folder).count()
    for table in (("silver", "climate_live"), ("gold", "panel_live"), ("silver", "climate_upsert")):
        assert [v.month for v in months.versions(spark, job_path(spark, folder, "lake", *table))] == ["2024-11", "2024-12"]


def test_older_readings_after_newer_ones(spark, sf01, tmp_path):
    raw, folder = read_table(spark, sf01, "land_hourly_tp"), str(tmp_path)
    late = F.col("valid_time") < F.lit("2025-01-01 12:00:00").cast("timestamp_ntz")
    land(raw.filter(~late), folder, "land_hourly_tp", 1)
    lake.streaming_daily_precip(spark, folder)
    land(raw.filter(late), folder, "land_hourly_tp", 2)
    got = lake.streaming_daily_precip(spark, folder)
    assert_rows_close([tuple(r) for r in got.collect()], [tuple(r) for r in daily.daily_totals(raw).collect()])


def test_stored_tables_survive_failures(spark):
    def fail():
        raise ValueError("no table today")

    with pytest.raises(ValueError):
        reusable(spark, "test", "failing", fail)
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        reusable(spark, "test", "failing", lambda: broken)
    # Another job finishes the same table while this one builds it.
    both = lambda: reusable(spark, "test", "failing", lambda: spark.range(3))[0] and spark.range(3)
    assert reusable(spark, "test", "failing", both)[1] == 3
    assert reusable(spark, "test", "failing", fail)[1] == 3


def test_outputs_have_one_current_copy(spark, sf01):
    first, second = climate.harmonise_population(spark, sf01), climate.harmonise_population(spark, sf01)
    assert first.count() == second.count() == current_table(spark, sf01, "lake", "silver", "population").count()


def expected_reissues(spark, folder):
    """The report on re-issues from a pandas resolution of the raw rows."""
    monthly, late = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("land_monthly", "land_reissues"))
    monthly = monthly[monthly.valid_time.isin(late.valid_time)]
    names = ["t2m", "d2m", "tp", "sp"]

    def resolved(rows):
        rows = rows.assign(final=rows.expver == "0001", iy=(rows.latitude * 10).round().astype(int),
                           ix=(((rows.longitude + 180) % 360 - 180) * 10).round().astype(int))
        rows = rows.sort_values(["final", "ingested_at", "source_file"]).drop_duplicates(["valid_time", "iy", "ix"], keep="last")
        rows = rows.assign(t2m=rows.t2m - 273.15, tp=rows.tp * 1000 * rows.valid_time.dt.days_in_month)
        return rows.set_index(["valid_time", "iy", "ix"])[names]

    old, new = resolved(monthly), resolved(pd.concat([monthly, late]))
    before = old.reindex(new.index)
    same = ((before == new) | (before.isna() & new.isna())).all(axis=1) & new.index.isin(old.index)
    cells = new.join(before, rsuffix="_old").assign(changed=~same).reset_index()
    weights = RegionJob(spark, folder).weights(LAND_GRID)[0].toPandas()
    want = []
    for key, g in cells.merge(weights, on=["iy", "ix"]).groupby(["region_id", "valid_time"]):
        if g.changed.any():
            mean = [(g.weight * g[v]).sum() / g.weight[g[v].notna()].sum() if g[v].notna().any() else None
                    for v in ("t2m_old", "t2m")]
            total = (g.weight * g.tp_old).sum() if key[1] in set(monthly.valid_time) else None
            want.append((key[0], key[1].to_pydatetime(), int(g.changed.sum()), *mean, total, float((g.weight * g.tp).sum())))
    return want


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_reissues_report_what_changes(spark, sf01):
    """A second run reports the same."""
    want = expected_reissues(spark, sf01)
    assert want
    for _ in range(2):
        assert_rows_close(rows_of(lake.apply_reissues(spark, sf01)), want)


def test_reissues_with_monthly_files_in_between_and_a_stop(spark, sf01, tmp_path, monkeypatch):
    """No re-issue changes nothing; monthly files that land later count; a stop between grid and panel is made up for."""
    folder = str(tmp_path)
    monthly, late = (read_table(spark, sf01, t) for t in ("land_monthly", "land_reissues"))
    monthly = monthly.filter(F.col("valid_time") >= F.lit("2024-10-01 00:00:00").cast("timestamp_ntz"))
    early = F.col("ingested_at") < F.lit("2025-02-10 00:00:00").cast("timestamp_ntz")
    land(read_table(spark, sf01, "nuts_regions"), folder, "nuts_regions", 1)
    land(monthly.filter(early), folder, "land_monthly", 1)
    land(late.limit(0), folder, "land_reissues", 1)

    def stop(*args):
        raise RuntimeError("stopped before the panel")

    with monkeypatch.context() as m, pytest.raises(Exception, match="stopped before the panel"):
        m.setattr(lake, "refresh_panel", stop)
        lake.apply_reissues(spark, folder)
    assert rows_of(lake.apply_reissues(spark, folder)) == []
    panel = current_table(spark, folder, "lake", "gold", "panel_reissued").select("NUTS_ID", "time", "t2m", "tp")
    assert_rows_close(rows_of(panel), rows_of(zonal.panel_frame(spark, folder, climate_only=True)))

    land(monthly.filter(~early), folder, "land_monthly", 2)
    land(late, folder, "land_reissues", 2)
    assert_rows_close(rows_of(lake.apply_reissues(spark, folder)), expected_reissues(spark, folder))


def test_streams_recover_from_a_failed_first_write(spark, sf01, tmp_path, monkeypatch):
    folder, full = str(tmp_path), F.raise_error(F.lit("disk full")).cast("double")
    monthly, hourly = read_table(spark, sf01, "land_monthly"), read_table(spark, sf01, "land_hourly_tp")
    one = monthly.filter(F.col("source_file") == monthly.agg(F.min("source_file")).first()[0]).dropDuplicates()
    land(one, folder, "land_monthly", 1)
    land(hourly, folder, "land_hourly_tp", 1)
    with monkeypatch.context() as m:
        m.setattr(harmonise, "nan_as_null", lambda df, columns: df.withColumn("t2m", full))
        m.setattr(lake.U, "nan_to_null", lambda column: full)
        for job in (lake.incremental_monthly_ingest, lake.streaming_daily_precip):
            with pytest.raises(Exception, match="disk full"):
                job(spark, folder)
    assert lake.incremental_monthly_ingest(spark, folder).count() == one.count()
    assert_rows_close(rows_of(lake.streaming_daily_precip(spark, folder)), rows_of(daily.daily_totals(hourly)))


# ---------------------------------------------------------------------------
# Tables kept by month


def month_rows(spark, values):
    """Made-up rows: one value per month."""
    return spark.createDataFrame(list(values.items()), "month string, v int").withColumn("m", F.col("month"))


def moment(day):
    return F.lit(f"2025-01-{day:02} 00:00:00").cast("timestamp_ntz")


def test_months_keep_their_versions_until_cleaned_up(spark):
    table = new_version(job_path(spark, "nowhere", "test", "months"))
    read = lambda **at: dict((r["m"], r["v"]) for r in months.read_months(spark, table, **at).collect())
    assert months.read_months(spark, table) is None
    months.write_months(month_rows(spark, {"2024-01": 1, "2024-02": 1}), table, moment(1))
    months.write_months(month_rows(spark, {"2024-02": 2}), table, moment(5))
    broken = month_rows(spark, {"2024-01": 9}).withColumn("v", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        months.write_months(broken, table, moment(7))
    months.write_months(month_rows(spark, {"2024-02": 3}), table, moment(9))
    now, then = {"2024-01": 1, "2024-02": 3}, dt.datetime(2025, 1, 6)
    assert read() == now and read(as_of=then) == {"2024-01": 1, "2024-02": 2}
    assert read(months=["2024-02"]) == {"2024-02": 3}

    assert months.clean_up(spark, table, then) == []
    assert [(v.month, v.since.day) for v in months.versions(spark, table)] == [("2024-01", 1), ("2024-02", 5), ("2024-02", 9)]
    assert read() == now and read(as_of=then) == {"2024-01": 1, "2024-02": 2}
    left = len(months.versions(spark, table))
    months.clean_up(spark, table, then)
    assert len(months.versions(spark, table)) == left


def test_folders_of_other_runs_are_named_but_not_deleted(spark, monkeypatch):
    table = new_version(job_path(spark, "nowhere", "test", "months"))
    for day in (1, 2):
        months.write_months(month_rows(spark, {"2024-01": day}), table, moment(day))
    old = months.versions(spark, table)[0]
    monkeypatch.setattr(session, "_made", {})
    assert months.clean_up(spark, table, dt.datetime(2025, 2, 1)) == [f"{table}/{old.folder}"]
    assert spark.read.parquet(f"{table}/{old.folder}").count() == 1


def test_current_table_has_every_month(spark, sf01):
    stored = lake.silver_grid_upsert(spark, sf01).count()
    assert current_table(spark, sf01, "lake", "silver", "climate_upsert").count() == stored


def test_intermediate_tables_go_with_their_block(spark):
    kept, _ = materialise(spark.range(3), "test", "before")
    with intermediates_removed(spark):
        gone, _ = materialise(spark.range(4), "test", "within")
    assert kept.count() == 3
    with pytest.raises(Exception):
        gone.count()


def test_best_delivery_without_sorting_rows(spark):
    """Made-up rows of one cell: final data count before later preliminary ones, and rows without a file name are kept."""
    at = lambda day: dt.datetime(2024, 3, day)
    rows = [(at(1), 50.0, 8.0, 1.0, None, 1.0, 1.0, "0001", "a.nc", at(5)), (at(1), 50.0, 8.0, 2.0, 2.0, 2.0, 2.0, "0005", "b.nc", at(9)),
            (at(1), 50.0, 9.0, 3.0, 3.0, 3.0, 3.0, "0005", None, at(6)), (at(1), 50.0, 9.0, 4.0, 4.0, 4.0, 4.0, "0005", "c.nc", None)]
    table = spark.createDataFrame(rows, "time timestamp_ntz, latitude double, longitude double, t2m double, d2m double, tp double, "
                                        "sp double, expver string, source_file string, ingested_at timestamp_ntz")
    best = lake.best_deliveries(table, ["time", "latitude", "longitude"])
    assert {tuple(r) for r in best.collect()} == {rows[0], rows[2]}
    # A sort of all rows spills once they outgrow the memory of a task.
    assert "SortAggregate" not in best._jdf.queryExecution().executedPlan().toString()
