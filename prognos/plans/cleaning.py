"""Cleaning jobs: audits, gap filling and the completeness check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.operators import quality
from prognos.operators.ordering import top_k
from prognos.plans.sqlparts import CLEAN_READOUTS, RAW_READOUTS, nn
from prognos.sources import tables
from prognos.spec import COUNTERS, DEFAULT_SPEC, SENSORS


def null_audit(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ten readout columns with the most missing values (NULL or NaN)."""
    raw = spark.read.parquet(tables.table_path(source_dir, "operational_readouts"))
    return quality.null_audit(raw, top)


NULL_AUDIT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY missing DESC, position) AS INTEGER) AS rank, column_name, missing FROM ("
    + " UNION ALL ".join(
        f"SELECT {i} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS missing FROM operational_readouts"
        if c not in ("vehicle_id",) else
        f"SELECT {i} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM operational_readouts"
        for i, c in enumerate(["vehicle_id", "time_step", *SENSORS]))
    + ") m WHERE missing > 0 QUALIFY rank <= 10"
)


def duplicate_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readouts repeating an earlier (vehicle_id, time_step), counted, none removed."""
    return quality.duplicate_key_count(tables.readouts(spark, source_dir).select("vehicle_id", "time_step"))


DUPLICATE_KEY_COUNT_SQL = """
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS keys
FROM (SELECT count(*) AS n FROM operational_readouts GROUP BY vehicle_id, time_step) g
"""


def impute_group_median(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Counters with each gap filled by the truck's exact median over its whole history."""
    r = tables.readouts(spark, source_dir).select("vehicle_id", "time_step", *COUNTERS)
    return quality.impute_group_median(r, "vehicle_id", list(COUNTERS), hot_rows=hot_rows)


IMPUTE_GROUP_MEDIAN_SQL = (
    "SELECT vehicle_id, time_step, "
    + ", ".join(f"coalesce({c}, median({c}) OVER (PARTITION BY vehicle_id)) AS {c}" for c in COUNTERS)
    + f" FROM ({RAW_READOUTS}) r"
)


def clean_readouts(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Readouts with counters median-filled per truck and bins zero-filled."""
    return quality.clean_readouts(tables.readouts(spark, source_dir), DEFAULT_SPEC, hot_rows=hot_rows)


def assert_complete(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Key and sensor columns that still have gaps after cleaning (empty when complete)."""
    clean = clean_readouts(spark, source_dir, hot_rows)
    return quality.completeness_audit(clean, ["vehicle_id", "time_step", *SENSORS])


ASSERT_COMPLETE_SQL = (
    "SELECT column_name, missing, vehicles FROM ("
    + " UNION ALL ".join(
        f"SELECT {i} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR isnan({c}::DOUBLE)) AS missing, "
        f"count(DISTINCT vehicle_id) FILTER (WHERE {c} IS NULL OR isnan({c}::DOUBLE)) AS vehicles FROM clean"
        for i, c in enumerate(["vehicle_id", "time_step", *SENSORS]))
    + ") m WHERE missing > 0"
)
ASSERT_COMPLETE_SQL = f"WITH clean AS ({CLEAN_READOUTS}) " + ASSERT_COMPLETE_SQL


def latest_usage_trend(spark: SparkSession, source_dir: str, counter: str = "s171_0", n: int = 5,
                       hot_rows: int | None = None) -> DataFrame:
    """Each truck's latest readout of the usage counter with its rolling mean, deviation and step change.

    Plan: the median fill, then the last ``n`` rows per truck through a window
    group limit (each map task keeps its own last ``n`` per truck before the
    shuffle), then a per-truck aggregate over at most ``n`` rows.
    """
    r = tables.readouts(spark, source_dir).select("vehicle_id", "time_step", counter)
    filled = quality.impute_group_median(r, "vehicle_id", [counter], hot_rows=hot_rows).withColumnRenamed(counter, "usage")
    return latest_trend(filled, n)


def latest_trend(filled: DataFrame, n: int = 5, counts: DataFrame | None = None) -> DataFrame:
    """(vehicle_id, time_step, usage) rows -> one row per truck with its latest trend.

    ``counts`` (vehicle_id, readouts) is needed where the rows are not the truck's whole history.
    """
    last = top_k(filled, ["vehicle_id"], [F.col("time_step").desc(), F.col("usage").desc()], n, rank="_r")
    per = last.groupBy("vehicle_id").agg(
        F.min(F.struct("_r", "time_step", "usage")).alias("_last"),
        F.max(F.when(F.col("_r") == 2, F.col("usage"))).alias("_prev"),
        F.count(F.lit(1)).alias("_rows"), F.count("usage").alias("_vals"),
        F.avg("usage").alias("_mean"), F.stddev_samp("usage").alias("_std"),
    )
    if counts is None:
        counts = filled.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("readouts"))
    full = (F.col("_rows") == n) & (F.col("_vals") == n)
    return per.join(counts, "vehicle_id").select(
        "vehicle_id", F.col("_last.time_step").alias("time_step"), F.col("_last.usage").alias("usage"),
        F.when(full, F.col("_mean")).alias("rolling_mean"), F.when(full, F.col("_std")).alias("rolling_std"),
        (F.col("_last.usage") - F.col("_prev")).alias("delta"), "readouts")


LATEST_USAGE_TREND_SQL = f"""
WITH f AS (
  SELECT vehicle_id, time_step, coalesce(u, median(u) OVER (PARTITION BY vehicle_id)) AS usage
  FROM (SELECT vehicle_id, time_step, {nn('s171_0')} AS u FROM operational_readouts) r),
w AS (
  SELECT vehicle_id, time_step, usage,
         CASE WHEN count(usage) OVER fr = 5 THEN avg(usage) OVER fr END AS rolling_mean,
         CASE WHEN count(usage) OVER fr = 5 THEN stddev_samp(usage) OVER fr END AS rolling_std,
         usage - lag(usage) OVER o AS delta,
         count(*) OVER (PARTITION BY vehicle_id) AS readouts,
         row_number() OVER o AS rn
  FROM f
  WINDOW o AS (PARTITION BY vehicle_id ORDER BY time_step, usage NULLS FIRST),
         fr AS (PARTITION BY vehicle_id ORDER BY time_step, usage NULLS FIRST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT vehicle_id, time_step, usage, rolling_mean, rolling_std, delta, readouts FROM w WHERE rn = readouts
"""
