"""Structured Streaming jobs that keep the lake current as files land.

* ``ingest_bronze``: landed monthly files -> bronze table, once per delivered row.
* ``stream_daily_precip``: hourly accumulated readings -> daily totals, appended once per cell and day.
* ``merge_into_silver``: one delivery merged into the silver climate grid (final beats preliminary).
* ``streaming_regional_panel``: deliveries -> silver grid -> only the affected months of the panel.
* ``apply_reissues``: late re-issues merged the same way, with a report of what they change.

Tables and checkpoints have one place per input folder, so the next run goes on
where the last one stopped.  Each micro-batch is idempotent (row-level
anti-joins, key-wise ``max_by`` merges, new versions of whole months), so a
replayed batch changes nothing, however far it came before.  Nothing depends on
the order in which files land, or on how late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlake.functions import units as U
from gridlake.functions.grid import LAND_GRID
from gridlake.operators import harmonise as H
from gridlake.operators import panel as P
from gridlake.operators import zonal as Z
from gridlake.operators.zonal import sized_broadcast
from gridlake.plans.climate import CELL_KEY, CLIMATE_RECIPE, CLIMATE_VARS, apply_climate_recipe, clean_climate_grid
from gridlake.plans.zonal import CLIMATE_STATS, RegionJob, index_extent
from gridlake.session import folder_entries, job_path, materialise
from gridlake.sources.months import read_months, write_months
from gridlake.sources.tables import SCHEMAS, read_table

SILVER_COLUMNS = ["time", "latitude", "longitude", *CLIMATE_VARS, "expver", "source_file"]


def landed(data_dir: str, name: str) -> str:
    """Glob matching a landed table, whether it is one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[name]).parquet(landed(data_dir, name))


# ---------------------------------------------------------------------------
# Bronze


def append_new(rows: DataFrame, table: str, key: list[str], part: str) -> None:
    """Append the rows whose key the table, partitioned by ``part``, doesn't hold yet.

    Only the partitions that the rows touch are read.  A first write that failed
    leaves a folder without data, which counts as an empty table.
    """
    spark = rows.sparkSession
    if folder_entries(spark, table):
        touched = [r[0] for r in rows.select(part).distinct().collect()]  # years or days of one batch
        held = read_appended(spark, table, rows.schema).filter(F.col(part).isin(touched))
        held = held.select(*[F.col(k).alias("_" + k) for k in key])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("_" + k)) for k in key])
        rows = rows.join(held, same, "left_anti")
    rows.write.mode("append").partitionBy(part).parquet(table)


def read_appended(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """An appended table, also if nothing has been written to it yet."""
    if not folder_entries(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)


def run_batches(stream: DataFrame, write, checkpoint: str) -> None:
    """Hand everything that has landed since the checkpoint to ``write(batch, id)``."""
    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start().awaitTermination())


def ingest_bronze(spark: SparkSession, data_dir: str, bronze: str, checkpoint: str) -> None:
    """Append newly landed monthly rows to the bronze table (partitioned by year).

    A row is known by its time, cell and delivered file, so a delivery may be
    spread over any number of landed files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = H.nan_as_null(batch, CLIMATE_VARS).dropDuplicates().withColumn("year", F.year("valid_time"))
        append_new(rows, bronze, [*CELL_KEY, "source_file"], "year")

    run_batches(read_landed(spark, data_dir, "land_monthly"), write, checkpoint)


def incremental_monthly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the bronze table of this input folder up to date."""
    bronze = job_path(spark, data_dir, "lake", "bronze", "land_monthly")
    ingest_bronze(spark, data_dir, bronze, job_path(spark, data_dir, "checkpoints", "bronze"))
    return read_appended(spark, bronze, SCHEMAS["land_monthly"])


# ---------------------------------------------------------------------------
# Daily precipitation


def stream_daily_precip(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> None:
    """Append day D's total when the 00:00 reading of D + 1 arrives, however late.

    Of repeated readings the largest counts; a missing one counts only if no
    other lands with it.  The table is partitioned by ``day``.
    """
    t = F.col("valid_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        closing = batch.filter((F.hour(t) == 0) & (F.minute(t) == 0) & (F.second(t) == 0))
        daily = (closing.select((t - F.expr("INTERVAL 1 DAY")).alias("time"), "latitude", "longitude",
                                U.nan_to_null("tp").alias("tp"))
                        .groupBy("time", "latitude", "longitude").agg(F.max("tp").alias("tp")))
        append_new(daily.withColumn("day", F.to_date("time")), out, ["time", "latitude", "longitude"], "day")

    run_batches(read_landed(spark, data_dir, "land_hourly_tp"), write, checkpoint)


def streaming_daily_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the daily totals of this input folder up to date."""
    out = job_path(spark, data_dir, "lake", "silver", "daily_tp_stream")
    stream_daily_precip(spark, data_dir, out, job_path(spark, data_dir, "checkpoints", "daily_tp"))
    return read_appended(spark, out, StructType.fromDDL("time timestamp_ntz, latitude double, longitude double, tp double"))


# ---------------------------------------------------------------------------
# Silver upsert


def harmonised_rows(rows: DataFrame) -> DataFrame:
    """Raw delivered rows -> clean grid rows, keeping expver, source_file and ingested_at."""
    rows = H.nan_as_null(rows, CLIMATE_VARS)
    rows = apply_climate_recipe(rows, CLIMATE_RECIPE)
    return rows.select(*SILVER_COLUMNS, "ingested_at")


def best_deliveries(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of each ``key`` that counts: final data before preliminary, then the latest, then the last file by name.

    Rows carry the rank of their file instead of its name: fixed-width values
    collapse in a hash aggregate, while names would have every row sorted twice.
    """
    files, n = materialise(H.delivery_ranks(rows), "work", "delivery-ranks")
    files = sized_broadcast(files, n, H.MAX_BROADCAST_FILES)
    # Rows may lack a file name or a date, and count all the same.
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_" + c)) for c in H.DELIVERY_KEY])
    ranked = rows.join(files.withColumnsRenamed({c: "_" + c for c in H.DELIVERY_KEY}), same)
    best = ranked.groupBy(*key).agg(*[F.max_by(v, "rank").alias(v) for v in CLIMATE_VARS], F.max("rank").alias("rank"))
    return best.join(files, "rank").select(*dict.fromkeys([*key, *SILVER_COLUMNS, "ingested_at"]))


def merge_into_silver(spark: SparkSession, incoming: DataFrame, silver: str) -> list[str]:
    """Merge harmonised rows into the silver grid; return the months touched.

    Per key, the row with the best (final?, ingested_at, source_file) wins, so
    a preliminary row never replaces a final one and merging the same delivery
    again changes nothing.  Only the touched months are read and written.
    """
    incoming = incoming.withColumn("month", F.date_format("time", "yyyy-MM"))
    months = [r[0] for r in incoming.select("month").distinct().collect()]  # months of one batch
    if not months:
        return []
    stored = read_months(spark, silver, months)
    both = incoming.drop("month")
    if stored is not None:
        both = both.unionByName(stored)
    merged = best_deliveries(both, ["time", "latitude", "longitude"])
    write_months(merged.withColumn("month", F.date_format("time", "yyyy-MM")), silver)
    return months


def upsert_stream(spark: SparkSession, data_dir: str, silver: str, checkpoint: str, on_months=None) -> None:
    """Merge what has landed into silver; optionally refresh what depends on the touched months.

    The best row of a cell wins in any order, so all new files are merged at
    once: a month that is spread over many files is read and written once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        months = merge_into_silver(spark, harmonised_rows(batch), silver)
        if on_months is not None:
            on_months(months)

    run_batches(read_landed(spark, data_dir, "land_monthly"), write, checkpoint)


def silver_grid_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the silver climate grid of this input folder up to date."""
    silver = job_path(spark, data_dir, "lake", "silver", "climate_upsert")
    upsert_stream(spark, data_dir, silver, job_path(spark, data_dir, "checkpoints", "silver"))
    return read_months(spark, silver).select(*SILVER_COLUMNS)


# ---------------------------------------------------------------------------
# Live regional panel


def refresh_panel(spark: SparkSession, data_dir: str, silver: str, panel: str, months: list[str]) -> None:
    """Write the t2m/tp panel anew for some months of the silver grid; only those months are read."""
    if not months:
        return
    job = RegionJob(spark, data_dir)
    cells = LAND_GRID.with_index(read_months(spark, silver, months))
    weights, n = job.weights(LAND_GRID, index_extent(cells, LAND_GRID))
    agg = Z.zonal_weighted(cells, weights, CLIMATE_STATS, n_weights=n)
    times = cells.select("time").distinct()
    dense = P.attach_grid(P.dense_keys(job.ids(), times), agg, times, CLIMATE_STATS, "_has")
    write_months(dense.select(F.col("region_id").alias("NUTS_ID"), "time", "t2m", "tp",
                              F.date_format("time", "yyyy-MM").alias("month")), panel)


def streaming_regional_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the t2m/tp regional panel current: new deliveries read and refresh only the months they touch."""
    silver = job_path(spark, data_dir, "lake", "silver", "climate_live")
    panel = job_path(spark, data_dir, "lake", "gold", "panel_live")
    upsert_stream(spark, data_dir, silver, job_path(spark, data_dir, "checkpoints", "panel"),
                  on_months=lambda months: refresh_panel(spark, data_dir, silver, panel, months))
    return read_months(spark, panel).select("NUTS_ID", "time", "t2m", "tp")


# ---------------------------------------------------------------------------
# Late re-issues


REISSUE_REPORT = ("NUTS_ID string, time timestamp_ntz, changed_cells long, t2m_old double, t2m_new double, "
                  "tp_old double, tp_new double")


def apply_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late re-issues into the stored grid and panel; report the regions and months that change.

    Monthly files that have landed since the last run are merged first.  Then only
    months that the re-issues touch are read and written, and applying the same
    files again changes nothing.  The report counts the covered cells
    that are new or differ, and gives each region's values before and after.
    """
    silver = job_path(spark, data_dir, "lake", "silver", "climate_reissued")
    panel = job_path(spark, data_dir, "lake", "gold", "panel_reissued")
    refresh = lambda months: refresh_panel(spark, data_dir, silver, panel, months)
    # A batch counts as done only after both tables, so a stop between them is made up for.
    upsert_stream(spark, data_dir, silver, job_path(spark, data_dir, "checkpoints", "reissues"), refresh)
    months = merge_into_silver(spark, harmonised_rows(read_table(spark, data_dir, "land_reissues")), silver)
    refresh(months)
    if not months:
        return spark.createDataFrame([], REISSUE_REPORT)

    touched = F.date_format("valid_time", "yyyy-MM").isin(months) & (F.col("valid_time") >= U.ts(min(months) + "-01 00:00:00"))
    old = LAND_GRID.with_index(clean_climate_grid(spark, data_dir, where=touched))
    new = LAND_GRID.with_index(read_months(spark, silver, months))
    cell, values = ["time", "iy", "ix"], {v: F.col(v) for v in CLIMATE_VARS}
    both = (new.select(*cell, *[c.alias(v + "_new") for v, c in values.items()])
               .join(old.select(*cell, *[c.alias(v + "_old") for v, c in values.items()], F.lit(True).alias("had")),
                     cell, "left"))
    same = F.col("had").isNotNull()
    for v in CLIMATE_VARS:
        same &= F.col(v + "_new").eqNullSafe(F.col(v + "_old"))
    weights, n = RegionJob(spark, data_dir).weights(LAND_GRID, index_extent(new, LAND_GRID))
    found = (Z.weighted_join(both.withColumn("same", same), weights, n).groupBy("region_id", "time")
              .agg(F.count_if(~F.col("same")).alias("changed_cells"),
                   *[Z.weighted_reducers(v + end, how) for v, how in CLIMATE_STATS.items() for end in ("_old", "_new")])
              .filter("changed_cells > 0"))
    known = old.select("time").distinct().withColumn("known", F.lit(True))
    return found.join(F.broadcast(known), "time", "left").select(
        F.col("region_id").alias("NUTS_ID"), "time", "changed_cells", "t2m_old", "t2m_new",
        F.when(F.col("known"), F.col("tp_old")).alias("tp_old"), "tp_new")
