"""Data-quality audits: duplicate keys, month starts, missing values, grid profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions import units as U
from gridlake.operators import harmonise as H
from gridlake.plans.climate import CELL_KEY, CLEAN_CLIMATE_CTE, CLIMATE_RECIPE, CLIMATE_VARS, apply_climate_recipe, \
    clean_climate_grid
from gridlake.sources.tables import read_table


def _row_hash(columns: list[str]) -> Column:
    """128 bits that tell whole rows apart; NaN equals NaN.  Hashes skip nulls, so their places are hashed as well."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    return F.struct(*[F.xxhash64(F.lit(half), nulls, *columns) for half in (1, 2)])


def monthly_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-month keys of the raw monthly table that occur in more than one row.

    Only row hashes and the few distinct names per key are shuffled, once.
    """
    raw = read_table(spark, data_dir, "land_monthly")
    found = raw.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.size(F.collect_set(_row_hash(raw.columns))).cast("long").alias("n_distinct"),
        F.array_sort(F.collect_set("expver")).alias("expvers"),
        F.size(F.collect_set(_row_hash(["source_file"]))).cast("long").alias("n_files"))
    return found.filter("n_rows > 1")


MONTH_START_TABLES = (("land_monthly", "valid_time"), ("population_annual", "time"), ("land_hourly_tp", "valid_time"))


def month_start_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: whether every distinct time falls on day 1, and how many do not."""
    parts = []
    for table, col in MONTH_START_TABLES:
        times = read_table(spark, data_dir, table).select(F.col(col).alias("t")).distinct()
        parts.append(times.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.bool_and(U.is_month_start("t")), F.lit(True)).alias("all_month_start"),
            F.count_if(~U.is_month_start("t")).alias("bad_times"),
            F.count(F.lit(1)).alias("n_times")))
    return reduce(DataFrame.unionByName, parts)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variable: rows, missing rows, and rows where only that variable is missing."""
    g = clean_climate_grid(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for v in CLIMATE_VARS:
        others = [F.col(o).isNotNull() for o in CLIMATE_VARS if o != v]
        alone = F.col(v).isNull() & reduce(lambda a, b: a & b, others)
        aggs += [F.count_if(F.col(v).isNull()).alias(f"m_{v}"), F.count_if(alone).alias(f"a_{v}")]
    wide = g.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col("n_rows"), F.col(f"m_{v}").alias("n_missing"),
                 F.col(f"a_{v}").alias("n_missing_alone")) for v in CLIMATE_VARS])).alias("r")).select("r.*")


AXES = ("latitude", "longitude")
#: Delivered rows whose values one task of a profile holds, on average.
PROFILED = 200_000


def grid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: range, distinct values, nulls; regular spacing of the axes; number of cells.

    The grid is read once: every value becomes a (column, value) pair, and equal
    pairs meet in one task.  Cells count as pairs of coordinates.  Most values
    are distinct and stay in a task's memory, so the number of tasks grows with
    the table.
    """
    tasks = -(-read_table(spark, data_dir, "land_monthly").count() // PROFILED) or 1
    value = lambda name, a, b=None: F.struct(F.lit(name).alias("column_name"), F.col(a).alias("a"),
                                             (F.col(b) if b else F.lit(None).cast("double")).alias("b"))
    pairs = clean_climate_grid(spark, data_dir, cell_tasks=tasks).select(F.explode(F.array(
        value("cell", *AXES), *[value(c, c) for c in (*AXES, *CLIMATE_VARS)])).alias("x")).select("x.*")
    # Missing values may be many; they are only counted, so they need not meet.
    spread = F.when(F.col("a").isNull(), F.spark_partition_id().cast("double")).otherwise(F.col("b"))
    pairs = pairs.withColumn("b", spread).repartition(tasks, "column_name", "a", "b")
    distinct = pairs.groupBy("column_name", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    columns = distinct.groupBy("column_name").agg(
        F.min("a").alias("min_value"), F.max("a").alias("max_value"), F.count("a").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("a").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        # At most one entry per coordinate of an axis.
        F.array_sort(F.collect_list(F.when(F.col("column_name").isin(*AXES), F.col("a")))).alias("axis"))
    n = F.greatest(F.size("axis") - 1, F.lit(0))
    gaps = F.zip_with(F.slice("axis", F.lit(2), n), F.slice("axis", F.lit(1), n), lambda b, a: b - a)
    even = (n > 0) & (F.array_max(gaps) - F.array_min(gaps) <= 1e-6)
    n_cells = F.max(F.when(F.col("column_name") == "cell", F.col("n_distinct"))).over(Window.partitionBy(F.lit(1)))
    return (columns.select("column_name", "min_value", "max_value", "n_distinct", "n_null",
                           F.when(even, F.round(F.array_min(gaps), 4)).alias("step"), n_cells.alias("n_cells"))
                   .filter("column_name <> 'cell'"))


# DuckDB statements of the audits.

MONTHLY_KEY_AUDIT_SQL = """
SELECT valid_time, latitude, longitude, count(*) AS n_rows,
       count(DISTINCT (number, expver, t2m, d2m, tp, sp, source_file, ingested_at)) AS n_distinct,
       list_sort(list_distinct(list(expver))) AS expvers, count(DISTINCT source_file) AS n_files
FROM land_monthly GROUP BY valid_time, latitude, longitude HAVING count(*) > 1"""

MONTH_START_CHECK_SQL = """
SELECT 'land_monthly' AS table_name, bool_and(day(t) = 1) AS all_month_start,
       count(*) FILTER (WHERE day(t) <> 1) AS bad_times, count(*) AS n_times
FROM (SELECT DISTINCT valid_time AS t FROM land_monthly)
UNION ALL
SELECT 'population_annual', bool_and(day(t) = 1), count(*) FILTER (WHERE day(t) <> 1), count(*)
FROM (SELECT DISTINCT time AS t FROM population_annual)
UNION ALL
SELECT 'land_hourly_tp', bool_and(day(t) = 1), count(*) FILTER (WHERE day(t) <> 1), count(*)
FROM (SELECT DISTINCT valid_time AS t FROM land_hourly_tp)"""

MISSING_PROFILE_SQL = CLEAN_CLIMATE_CTE + """
SELECT 't2m' AS variable, count(*) AS n_rows, count(*) FILTER (WHERE t2m IS NULL) AS n_missing,
       count(*) FILTER (WHERE t2m IS NULL AND d2m IS NOT NULL AND tp IS NOT NULL AND sp IS NOT NULL)
         AS n_missing_alone FROM grid
UNION ALL SELECT 'd2m', count(*), count(*) FILTER (WHERE d2m IS NULL),
       count(*) FILTER (WHERE d2m IS NULL AND t2m IS NOT NULL AND tp IS NOT NULL AND sp IS NOT NULL) FROM grid
UNION ALL SELECT 'tp', count(*), count(*) FILTER (WHERE tp IS NULL),
       count(*) FILTER (WHERE tp IS NULL AND t2m IS NOT NULL AND d2m IS NOT NULL AND sp IS NOT NULL) FROM grid
UNION ALL SELECT 'sp', count(*), count(*) FILTER (WHERE sp IS NULL),
       count(*) FILTER (WHERE sp IS NULL AND t2m IS NOT NULL AND d2m IS NOT NULL AND tp IS NOT NULL) FROM grid"""


def preliminary_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far preliminary monthly values lie from the final ones that replaced them.

    Per month and variable, over cells with a row of either kind (the latest
    file of each counts): number of pairs, bias, mean absolute and root mean
    square error, and cells where only one of the two has a value.  Only months
    that have both kinds are read in full.
    """
    raw = read_table(spark, data_dir, "land_monthly")
    early, final = (F.col("expver") == v for v in (H.PRELIMINARY_EXPVER, H.FINAL_EXPVER))
    both = raw.groupBy("valid_time").agg(F.bool_or(early).alias("e"), F.bool_or(final).alias("f")).filter("e and f")
    rows = H.nan_as_null(raw.join(F.broadcast(both.select("valid_time")), "valid_time", "left_semi"), CLIMATE_VARS)
    # Cells keep their stored longitude, as they are only counted.
    rows = apply_climate_recipe(rows, {k: v for k, v in CLIMATE_RECIPE.items() if k != "adjust_longitude"})

    def latest(kind: Column) -> Column:
        return F.max_by(F.struct(*CLIMATE_VARS), F.when(kind, F.struct("ingested_at", "source_file")))

    pairs = (rows.groupBy("time", *CELL_KEY[1:]).agg(latest(early).alias("e"), latest(final).alias("f"))
                 .filter("e is not null and f is not null")
                 .select("time", F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col("e")[v].alias("e"),
                                                              F.col("f")[v].alias("f")) for v in CLIMATE_VARS])).alias("x"))
                 .select("time", "x.*").withColumn("d", F.col("e") - F.col("f")))
    return pairs.groupBy("time", "variable").agg(
        F.count("d").alias("n"), F.avg("d").alias("bias"), F.avg(F.abs("d")).alias("mae"),
        F.sqrt(F.avg(F.col("d") * F.col("d"))).alias("rmse"),
        F.count_if(F.col("e").isNull() != F.col("f").isNull()).alias("n_one_missing"))


# DuckDB statement of the accuracy of preliminary data, one ranked row per cell, month and kind.
PRELIMINARY_ACCURACY_SQL = """
WITH r AS (
  SELECT valid_time AS time, latitude, longitude, expver, unnest(['t2m', 'd2m', 'tp', 'sp']) AS variable,
         unnest([t2m - 273.15, d2m, tp * 1000.0 * day(last_day(valid_time)), sp]) AS v
  FROM land_monthly WHERE expver IN ('0001', '0005')
  QUALIFY row_number() OVER (PARTITION BY valid_time, latitude, longitude, expver
                             ORDER BY ingested_at DESC, source_file DESC) = 1),
c AS (SELECT time, latitude, longitude, expver, variable, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM r)
SELECT e.time, e.variable, count(e.v - f.v) AS n, avg(e.v - f.v) AS bias, avg(abs(e.v - f.v)) AS mae,
       sqrt(avg((e.v - f.v) ** 2)) AS rmse, count(*) FILTER ((e.v IS NULL) <> (f.v IS NULL)) AS n_one_missing
FROM c e JOIN c f ON e.time = f.time AND e.latitude = f.latitude AND e.longitude = f.longitude
                 AND e.variable = f.variable AND e.expver = '0005' AND f.expver = '0001'
GROUP BY ALL"""
