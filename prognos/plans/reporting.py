"""Report jobs over the held-out scores of earlier runs: bands, queues, timelines, attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.operators import attribution as A
from prognos.operators import reports as R
from prognos.operators.labels import truck_labels
from prognos.operators.ordering import computed_once
from prognos.operators.search import select_best as pick_best
from prognos.plans.sqlparts import COHORT, EVEN_SAMPLE, MEAN_RISK, PEAK_RISK, TEST_SCORES, TOP_FAILED, TRUCK_LABELS
from prognos.sources import tables


def _test_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.risk_scores(spark, source_dir).filter(F.col("split") == "test").distinct()


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return truck_labels(tables.labels(spark, source_dir))


def entity_mean_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean risk and outcome of each held-out truck per run."""
    return R.entity_mean_risk(_test_scores(spark, source_dir), _labels(spark, source_dir))


ENTITY_MEAN_RISK_SQL = MEAN_RISK


def entity_peak_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak risk, outcome and rank of each held-out truck per run."""
    return R.entity_peak_risk(_test_scores(spark, source_dir), _labels(spark, source_dir))


ENTITY_PEAK_RISK_SQL = f"""
SELECT run_id, vehicle_id, max_risk, failed,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY max_risk DESC, vehicle_id) AS INTEGER) AS rank
FROM ({PEAK_RISK}) p
"""


def risk_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """High / Medium / Low band of each held-out truck by mean risk."""
    return R.risk_band(entity_mean_risk(spark, source_dir))


_BANDED = f"""
SELECT run_id, vehicle_id, mean_risk,
       CASE WHEN mean_risk > 0.7 THEN 'High' WHEN mean_risk > 0.4 THEN 'Medium' ELSE 'Low' END AS band, failed
FROM ({MEAN_RISK}) m
"""
RISK_BAND_SQL = _BANDED


def risk_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trucks, share and failures per risk band and run; empty bands included."""
    return R.risk_band_summary(risk_band(spark, source_dir))


RISK_BAND_SUMMARY_SQL = f"""
WITH b AS ({_BANDED}),
t AS (SELECT run_id, count(*) AS total FROM b GROUP BY run_id),
g AS (SELECT t.run_id, t.total, x.band FROM t, (VALUES ('High'), ('Medium'), ('Low')) x(band)),
c AS (SELECT run_id, band, count(*) AS vehicles, count(*) FILTER (WHERE failed = 1) AS failed FROM b GROUP BY ALL)
SELECT g.run_id, g.band, coalesce(c.vehicles, 0)::BIGINT AS vehicles, coalesce(c.vehicles, 0)::DOUBLE / g.total * 100 AS pct,
       coalesce(c.failed, 0)::BIGINT AS failed,
       CASE WHEN coalesce(c.vehicles, 0) = 0 THEN NULL ELSE c.failed::DOUBLE / c.vehicles END AS failure_rate
FROM g LEFT JOIN c USING (run_id, band)
"""


def inspection_queue(spark: SparkSession, source_dir: str, k: int = 40) -> DataFrame:
    """The 40 held-out trucks with the highest mean risk per run."""
    return R.inspection_queue(entity_mean_risk(spark, source_dir), k)


INSPECTION_QUEUE_SQL = f"""
SELECT run_id, CAST(rn AS INTEGER) AS rank, vehicle_id, mean_risk * 100 AS risk_pct, failed FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_risk DESC, vehicle_id) AS rn FROM ({MEAN_RISK}) m) q
WHERE rn <= 40
"""


def _peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.peak_risk(_test_scores(spark, source_dir), _labels(spark, source_dir))


def top_failed(spark: SparkSession, source_dir: str, k: int = 6) -> DataFrame:
    """Up to six failed held-out trucks with the highest peak risk per run."""
    return R.top_failed(_peaks(spark, source_dir), k)


TOP_FAILED_SQL = TOP_FAILED


def evenly_spaced_sample(spark: SparkSession, source_dir: str, total: int = 18, failed: int = 6) -> DataFrame:
    """Healthy trucks at evenly spaced peak-risk ranks filling each run's timeline cohort."""
    peaks = computed_once(_peaks(spark, source_dir))
    first = R.top_failed(peaks, failed).groupBy("run_id").agg(F.count(F.lit(1)).alias("_f"))
    picks = peaks.select("run_id").distinct().join(first, "run_id", "left").select(
        "run_id", (F.lit(total) - F.coalesce(F.col("_f"), F.lit(0))).alias("m"))
    return R.evenly_spaced_sample(peaks, picks)


EVENLY_SPACED_SAMPLE_SQL = EVEN_SAMPLE


def timeline_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 trucks per run whose risk timelines are shown."""
    return R.timeline_cohort(_peaks(spark, source_dir))


TIMELINE_COHORT_SQL = COHORT


def risk_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk percentage against readout number for every timeline-cohort truck."""
    labels = _labels(spark, source_dir)
    scores = _test_scores(spark, source_dir)
    cohort = R.timeline_cohort(R.peak_risk(scores, labels))
    return R.risk_timeline(scores, cohort, labels)


RISK_TIMELINE_SQL = f"""
WITH s AS ({TEST_SCORES}), c AS ({COHORT}),
n AS (SELECT run_id, vehicle_id, time_step, risk,
             CAST(row_number() OVER (PARTITION BY run_id, vehicle_id ORDER BY time_step, risk) - 1 AS INTEGER) AS readout_no
      FROM s WHERE (run_id, vehicle_id) IN (SELECT run_id, vehicle_id FROM c))
SELECT c.run_id, c.seq, c.vehicle_id, n.readout_no, n.time_step, n.risk * 100 AS risk_pct, l.in_study_repair AS failed
FROM c JOIN n USING (run_id, vehicle_id) LEFT JOIN ({TRUCK_LABELS}) l ON l.vehicle_id = c.vehicle_id
"""


def outcome_cohort(spark: SparkSession, source_dir: str, outcome: int = 1) -> DataFrame:
    """Held-out trucks of each run with the given outcome, with their peak risk."""
    return R.outcome_cohort(_test_scores(spark, source_dir), _labels(spark, source_dir), outcome)


OUTCOME_COHORT_SQL = f"""
SELECT run_id, vehicle_id, max_risk, failed FROM ({PEAK_RISK}) p WHERE failed = 1
"""


def highest_risk_readout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The held-out readout with the highest risk per run."""
    scores = tables.risk_scores(spark, source_dir).filter(F.col("split") == "test")
    return R.highest_risk_readout(scores)


HIGHEST_RISK_READOUT_SQL = """
SELECT run_id, vehicle_id, time_step, risk FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY risk DESC, vehicle_id, time_step) AS rn
  FROM risk_scores WHERE split = 'test') q WHERE rn = 1
"""


def attribution_summary(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """Top 20 features by mean absolute attribution per run."""
    return A.attribution_summary(tables.attributions(spark, source_dir), tables.feature_catalog(spark, source_dir), top)


ATTRIBUTION_SUMMARY_SQL = """
WITH l AS (SELECT run_id, CAST(i - 1 AS INTEGER) AS position, phi[i] AS v
           FROM attributions, range(1, len(phi) + 1) r(i)),
g AS (SELECT run_id, position, avg(abs(v)) AS mean_abs_phi, avg(v) AS mean_phi FROM l GROUP BY ALL)
SELECT run_id, CAST(rn AS INTEGER) AS rank, position, feature, mean_abs_phi, mean_phi FROM (
  SELECT g.*, c.feature, row_number() OVER (PARTITION BY run_id ORDER BY mean_abs_phi DESC, position) AS rn
  FROM g LEFT JOIN feature_catalog c USING (position)) q WHERE rn <= 20
"""


def attribution_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest-risk explained readout's score broken into its largest contributions."""
    return A.attribution_waterfall(tables.attributions(spark, source_dir), tables.feature_catalog(spark, source_dir))


ATTRIBUTION_WATERFALL_SQL = """
WITH top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY risk DESC, vehicle_id, time_step) AS rn
                 FROM attributions) q WHERE rn = 1),
l AS (SELECT run_id, base_value, CAST(i - 1 AS INTEGER) AS position, phi[i] AS v, len(phi) AS n FROM top, range(1, len(phi) + 1) r(i)),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY abs(v) DESC, position) AS rk FROM l),
u AS (
  SELECT run_id, CAST(rk AS INTEGER) AS rank, position, c.feature, c.feature AS label, v AS contribution, base_value
  FROM r LEFT JOIN feature_catalog c USING (position) WHERE rk <= 9
  UNION ALL
  SELECT run_id, 10, NULL, NULL, 'other ' || (max(n) - 9) || ' features', sum(v), max(base_value) FROM r WHERE rk > 9 GROUP BY run_id)
SELECT run_id, rank, position, feature, label, contribution,
       base_value + sum(contribution) OVER (PARTITION BY run_id ORDER BY rank DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       base_value
FROM u
"""


def select_best(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's winning search trial."""
    return pick_best(tables.search_trials(spark, source_dir))


SELECT_BEST_SQL = """
SELECT run_id, iter, max_depth, learning_rate, subsample, colsample_bytree, min_child_weight, best_iter, val_pr_auc FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_pr_auc DESC, iter) AS rn
  FROM (SELECT DISTINCT * FROM search_trials) d WHERE val_pr_auc IS NOT NULL) q WHERE rn = 1
"""
