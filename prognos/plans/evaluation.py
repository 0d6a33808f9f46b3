"""Evaluation jobs over stored risk scores of earlier model runs.

Scores are the distinct rows of ``risk_scores`` (a retried batch counts once)
joined to their truck's label; unlabelled trucks drop out.  Thresholds are tuned
on each run's validation rows and applied to its test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos.operators import evaluation as E
from prognos.operators import reports as R
from prognos.operators.labels import truck_labels
from prognos.operators.search import select_best
from prognos.plans.sqlparts import AVERAGE_PRECISION, BEST_THRESHOLD, MEAN_RISK, PR_POINTS, SCORED, TEST_CONFUSION
from prognos.session import store_dir
from prognos.sources import stages, tables


def scored(spark: SparkSession, source_dir: str) -> DataFrame:
    scores = tables.risk_scores(spark, source_dir)
    return E.scored_rows(scores, truck_labels(tables.labels(spark, source_dir)))


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision and recall at every distinct score of each run and holdout split."""
    return E.pr_curve(scored(spark, source_dir), ["run_id", "split"]).drop("pos")


PR_CURVE_SQL = f"SELECT run_id, split, threshold, tp, fp, precision, recall FROM ({PR_POINTS}) p"


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average precision (step sum) of each run's scores per holdout split."""
    return E.average_precision(scored(spark, source_dir), ["run_id", "split"])


AVERAGE_PRECISION_SQL = AVERAGE_PRECISION


def thresholds(scored_rows: DataFrame) -> DataFrame:
    """Best-F1 threshold per run on its validation rows."""
    val = scored_rows.filter(F.col("split") == "validation")
    return E.best_f1_threshold(E.pr_curve(val, ["run_id"]), ["run_id"])


def best_f1_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Threshold maximising validation F1 per run; the lowest wins a tie."""
    return thresholds(scored(spark, source_dir))


BEST_F1_THRESHOLD_SQL = BEST_THRESHOLD


def test_counts(scored_rows: DataFrame) -> DataFrame:
    """Confusion counts of each run's test rows at its tuned threshold.

    The test rows meet the thresholds (one row per run) where they are and are
    counted before any shuffle, so a run's rows never gather in one task.  A run
    with a threshold but no labelled test rows still gets a row, with zero counts.
    """
    t = thresholds(scored_rows).select("run_id", "threshold")
    test = scored_rows.filter(F.col("split") == "test").select("run_id", "risk", "label")
    j = test.join(F.broadcast(t), "run_id")
    y, hit = F.col("label"), F.col("risk") >= F.col("threshold")
    counts = j.groupBy("run_id").agg(
        F.count_if((y == 1) & hit).cast("bigint").alias("tp"),
        F.count_if((y == 0) & hit).cast("bigint").alias("fp"),
        F.count_if((y == 1) & ~hit).cast("bigint").alias("fn"),
        F.count_if((y == 0) & ~hit).cast("bigint").alias("tn"),
    )
    return t.join(counts, "run_id", "left").fillna(0, ["tp", "fp", "fn", "tn"])


def precision_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test precision and recall per run at the validation-tuned threshold."""
    return E.precision_recall(test_counts(scored(spark, source_dir)))


PRECISION_RECALL_SQL = f"""
SELECT run_id, threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
FROM ({TEST_CONFUSION}) c
"""


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of each run's test predictions."""
    return E.classification_report(test_counts(scored(spark, source_dir)), ["run_id"])


CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({TEST_CONFUSION}) x),
k AS (
  SELECT run_id, tp, fp, fn, tn, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS r0
  FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
                CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0 FROM k)
SELECT run_id, '0' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / n END, n FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT run_id, 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END, CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f1_0 * s0 + f1_1 * s1) / n END, n FROM f
"""


def apply_threshold(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Each distinct score row marked 1 when its risk reaches the threshold."""
    scores = tables.risk_scores(spark, source_dir).distinct()
    return E.apply_threshold(scores, threshold).select("run_id", "split", "vehicle_id", "time_step", "risk", "prediction")


APPLY_THRESHOLD_SQL = """
SELECT run_id, split, vehicle_id, time_step, risk, CAST(risk >= 0.5 AS INTEGER) AS prediction
FROM (SELECT DISTINCT * FROM risk_scores) s
"""


def _test_rates(scored_rows: DataFrame) -> DataFrame:
    counts = E.precision_recall(test_counts(scored_rows))
    return counts.withColumn("base_rate", F.try_divide((F.col("tp") + F.col("fn")).cast("double"),
                                                       (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("double")))


def inspection_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per 100 random versus model-guided inspections, and the lift, per run."""
    r = _test_rates(scored(spark, source_dir))
    return r.select("run_id", *E.inspection_value(F.col("precision"), F.col("base_rate")))


_RATES = f"""
SELECT run_id, threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN tp + fp + fn + tn = 0 THEN NULL ELSE (tp + fn)::DOUBLE / (tp + fp + fn + tn) END AS base_rate
FROM ({TEST_CONFUSION}) c
"""
INSPECTION_VALUE_SQL = f"""
SELECT run_id, base_rate * 100 AS random_per_100, precision * 100 AS guided_per_100,
       CASE WHEN base_rate = 0 THEN NULL ELSE precision / base_rate END AS lift
FROM ({_RATES}) r
"""


def results_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures per run, rounded half to even."""
    s = scored(spark, source_dir)
    r = _test_rates(s)
    ap = E.average_precision(s.filter(F.col("split") == "test"), ["run_id"]).select(
        "run_id", F.col("average_precision").alias("pr_auc"))
    j = r.join(ap, "run_id", "left")
    return j.select("run_id", *E.results_summary(F.col("recall"), F.col("precision"), F.col("pr_auc"), F.col("base_rate")))


RESULTS_SUMMARY_SQL = f"""
SELECT r.run_id, CAST(round_even(r.recall * 100, 0) AS INTEGER) AS caught_per_100,
       CASE WHEN base_rate = 0 THEN NULL ELSE round_even(precision / base_rate, 1) END AS inspection_lift,
       CASE WHEN base_rate = 0 THEN NULL ELSE round_even(a.average_precision / base_rate, 1) END AS ranking_lift,
       CAST(round_even(precision * 100, 0) AS INTEGER) AS true_alarm_pct
FROM ({_RATES}) r LEFT JOIN ({AVERAGE_PRECISION}) a ON a.run_id = r.run_id AND a.split = 'test'
"""


def vehicle_level_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average precision and base rate per run over held-out trucks scored by their mean risk."""
    scores = tables.risk_scores(spark, source_dir).filter(F.col("split") == "test").distinct()
    trucks = R.entity_mean_risk(scores, truck_labels(tables.labels(spark, source_dir)))
    per = trucks.filter(F.col("failed").isNotNull()).select(
        "run_id", F.col("mean_risk").alias("risk"), F.col("failed").alias("label"))
    ap = E.average_precision(per, ["run_id"])
    return ap.select("run_id", F.col("rows").alias("trucks"), F.col("positives").alias("failed_trucks"),
                     F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")).alias("base_rate"),
                     "average_precision")


VEHICLE_LEVEL_METRICS_SQL = f"""
WITH t AS (SELECT run_id, vehicle_id, mean_risk AS risk, failed AS label FROM ({MEAN_RISK}) m WHERE failed IS NOT NULL),
g AS (SELECT run_id, risk AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM t GROUP BY ALL),
c AS (SELECT run_id, threshold, pos, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM g
      WINDOW w AS (PARTITION BY run_id ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT s.run_id, s.trucks, s.failed_trucks, s.failed_trucks::DOUBLE / s.trucks AS base_rate,
       CASE WHEN sum(pos) = 0 THEN NULL ELSE sum(pos * tp::DOUBLE / (tp + fp)) / sum(pos) END AS average_precision
FROM (SELECT run_id, count(*) AS trucks, count(*) FILTER (WHERE label = 1) AS failed_trucks FROM t GROUP BY run_id) s
JOIN c USING (run_id) GROUP BY s.run_id, s.trucks, s.failed_trucks
"""

METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("pr_auc", T.DoubleType()),
    T.StructField("base_rate", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("best_iter", T.IntegerType()),
    T.StructField("best_params", T.StructType([
        T.StructField(p, T.DoubleType()) for p in
        ("max_depth", "learning_rate", "subsample", "colsample_bytree", "min_child_weight")])),
])


def run_metrics(scored_rows: DataFrame, trials: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """One metrics record per run: test rates at the tuned threshold and the winning trial.

    ``runs`` names the runs to report (those of the labelled rows by default).  A run without
    a threshold has recall and precision 0; its base rate still comes from its test rows.
    """
    rates = _test_rates(scored_rows).select("run_id", "threshold", "recall", "precision")
    test = scored_rows.filter(F.col("split") == "test")
    base = test.groupBy("run_id").agg(F.avg(F.col("label").cast("double")).alias("base_rate"))
    ap = E.average_precision(test, ["run_id"]).select("run_id", F.col("average_precision").alias("pr_auc"))
    best = select_best(trials)
    runs = (scored_rows if runs is None else runs).select("run_id").distinct()
    j = (runs.join(rates, "run_id", "left").join(base, "run_id", "left").join(ap, "run_id", "left")
         .join(best, "run_id", "left").fillna(0.0, ["recall", "precision"]))
    params = F.when(F.col("iter").isNotNull(), F.struct(*[F.col(p).cast("double").alias(p) for p in (
        "max_depth", "learning_rate", "subsample", "colsample_bytree", "min_child_weight")]))
    return j.select("run_id", "recall", "precision", "pr_auc", "base_rate", "threshold",
                    F.col("best_iter").cast("int"), params.alias("best_params"))


def run_metrics_record(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Builds each past run's metrics record, stores it as JSON and reads it back with its schema."""
    record = run_metrics(scored(spark, source_dir), tables.search_trials(spark, source_dir), tables.risk_scores(spark, source_dir))
    target = f"{store or store_dir(spark, source_dir)}/run_metrics"
    stages.table_replace(record, target, fmt="json")
    return stages.table_scan(spark, target, fmt="json", schema=METRICS_SCHEMA)


RUN_METRICS_RECORD_SQL = f"""
WITH best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_pr_auc DESC, iter) AS rn
                 FROM (SELECT DISTINCT * FROM search_trials) d WHERE val_pr_auc IS NOT NULL) q WHERE rn = 1),
runs AS (SELECT DISTINCT run_id FROM risk_scores),
base AS (SELECT run_id, avg(label::DOUBLE) AS base_rate FROM ({SCORED}) s WHERE split = 'test' GROUP BY run_id)
SELECT u.run_id, coalesce(r.recall, 0) AS recall, coalesce(r.precision, 0) AS precision, a.average_precision AS pr_auc,
       base.base_rate, r.threshold, b.best_iter,
       CASE WHEN b.iter IS NULL THEN NULL ELSE struct_pack(max_depth := b.max_depth::DOUBLE, learning_rate := b.learning_rate,
            subsample := b.subsample, colsample_bytree := b.colsample_bytree,
            min_child_weight := b.min_child_weight::DOUBLE) END AS best_params
FROM runs u LEFT JOIN ({_RATES}) r USING (run_id) LEFT JOIN base USING (run_id)
LEFT JOIN (SELECT * FROM ({AVERAGE_PRECISION}) x WHERE split = 'test') a USING (run_id)
LEFT JOIN best b USING (run_id)
"""
