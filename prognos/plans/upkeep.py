"""Jobs that help plan maintenance: alarm thresholds, warning time, repair survival, sensor outages and truck codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.operators import alarms, calibration, drift, leaks, repairs
from prognos.operators.labels import entity_labels, truck_labels
from prognos.plans.evaluation import scored, thresholds
from prognos.plans.features import feature_table
from prognos.plans.labelling import fold_splits
from prognos.plans.sqlparts import TEST_SCORES
from prognos.session import store_dir
from prognos.sources import stages, tables


def _test_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.risk_scores(spark, source_dir).filter(F.col("split") == "test").distinct()


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall and inspections per 100 trucks of each run at thresholds 0.05 to 0.95."""
    return alarms.threshold_sweep(scored(spark, source_dir))


def risk_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's test scores corrected to match failure rates, beside the failures seen."""
    return calibration.calibrate_risk(scored(spark, source_dir))


def truck_risk_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each held-out truck's risk is rising: its slope over the readouts, per run."""
    return alarms.risk_trend(_test_scores(spark, source_dir), truck_labels(tables.labels(spark, source_dir)))


def warning_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long before each repair the model first raised an alarm at the run's tuned threshold."""
    return alarms.warning_lead_time(_test_scores(spark, source_dir), thresholds(scored(spark, source_dir)),
                                    tables.repairs(spark, source_dir))


def horizon_labels(spark: SparkSession, source_dir: str, horizon: float = 48) -> DataFrame:
    """Labels every readout by whether its truck is repaired within the next ``horizon`` time steps."""
    return repairs.horizon_labels(tables.readouts(spark, source_dir), tables.labels(spark, source_dir),
                                  tables.repairs(spark, source_dir), horizon)


def repair_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of trucks still without a repair over time, for the fleet and per specification code."""
    return repairs.repair_survival(tables.labels(spark, source_dir), tables.repairs(spark, source_dir),
                                   tables.specifications(spark, source_dir))


def sensor_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches in which a truck stopped reporting a counter."""
    return repairs.sensor_outages(tables.readouts(spark, source_dir))


def spec_code_normalize(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Stores each truck's specification codes as model inputs and counts trucks and spellings per code."""
    specs = tables.specifications(spark, source_dir)
    stages.table_replace(repairs.spec_codes(specs), f"{store or store_dir(spark, source_dir)}/spec_codes")
    return repairs.spec_code_counts(specs)


def leak_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each feature alone tells repaired from healthy trucks, and how closely it follows study length."""
    readouts, labels = tables.readouts(spark, source_dir), tables.labels(spark, source_dir)
    trucks = entity_labels(readouts, labels).join(
        labels.groupBy("vehicle_id").agg(F.max("length_of_study_time_step").alias("study_length")), "vehicle_id")
    return leaks.leak_audit(feature_table(readouts), trucks, tables.feature_catalog(spark, source_dir))


def inspection_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coming repairs that past inspection rounds would have found at each workshop capacity, against random inspection."""
    return alarms.inspection_backtest(_test_scores(spark, source_dir), tables.repairs(spark, source_dir))


INSPECTION_BACKTEST_SQL = f"""
WITH s AS (SELECT *, max(time_step) OVER (PARTITION BY run_id) AS run_end FROM ({TEST_SCORES}) t),
rounds AS (SELECT DISTINCT run_id, r.t * 48 AS round FROM s, range(0, 100000) r(t) WHERE r.t * 48 + 48 <= run_end),
latest AS (
  SELECT r.run_id, r.round, s.vehicle_id, s.risk FROM rounds r
  JOIN s ON s.run_id = r.run_id AND s.time_step > r.round - 48 AND s.time_step <= r.round
  QUALIFY row_number() OVER (PARTITION BY r.run_id, r.round, s.vehicle_id ORDER BY s.time_step DESC, s.risk DESC) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, round ORDER BY risk DESC, vehicle_id) AS place, count(*) OVER (PARTITION BY run_id, round) AS n,
         CAST(EXISTS (SELECT 1 FROM component_repairs c WHERE c.vehicle_id = latest.vehicle_id
                      AND c.time_step > latest.round AND c.time_step <= latest.round + 48) AS BIGINT) AS due
  FROM latest)
SELECT run_id, CAST(c.c AS INTEGER) AS capacity, count(*) FILTER (WHERE place <= c.c) AS inspections,
       CAST(sum(due) FILTER (WHERE place <= c.c) AS BIGINT) AS found,
       100.0 * sum(due) FILTER (WHERE place <= c.c) / count(*) FILTER (WHERE place <= c.c) AS found_per_100,
       100.0 * sum(due * least(c.c, n)::DOUBLE / n) / count(*) FILTER (WHERE place <= c.c) AS random_per_100
FROM ranked, range(1, 41) c(c) GROUP BY run_id, c.c
"""


def input_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature, how far trucks that the model never trained on differ from its training trucks."""
    latest = feature_table(tables.readouts(spark, source_dir), last_only=True)
    names = [r["feature"] for r in tables.feature_catalog(spark, source_dir).orderBy("position").collect()]      # the model's inputs
    return drift.input_drift(latest, fold_splits(spark, source_dir).filter("split = 'train'"), names)
