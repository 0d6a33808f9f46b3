"""Labelling jobs: label coverage, stratified folds, split membership and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prognos.operators import labels as L
from prognos.plans.sqlparts import FOLDS, LABELLED, SPLITS, TRUCK_LABELS
from prognos.sources import stages, tables


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    r = tables.readouts(spark, source_dir).select("vehicle_id", "time_step")
    return r, tables.labels(spark, source_dir)


def entity_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each labelled truck that has readouts, once, with its repair label."""
    return L.entity_labels(*_inputs(spark, source_dir))


ENTITY_LABELS_SQL = f"SELECT * FROM ({TRUCK_LABELS}) l WHERE vehicle_id IN (SELECT vehicle_id FROM operational_readouts)"


def label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How trucks with readouts and trucks with label rows match up."""
    return L.label_coverage(*_inputs(spark, source_dir))


LABEL_COVERAGE_SQL = """
WITH r AS (SELECT vehicle_id, count(*) AS readouts FROM operational_readouts GROUP BY vehicle_id),
     l AS (SELECT vehicle_id, count(*) AS label_rows, max(in_study_repair) AS label,
                  count(DISTINCT in_study_repair) > 1 OR count(DISTINCT length_of_study_time_step) > 1 AS conflict
           FROM time_to_event GROUP BY vehicle_id),
     b AS (SELECT * FROM r FULL OUTER JOIN l USING (vehicle_id))
SELECT count(*) FILTER (WHERE readouts IS NOT NULL AND label_rows IS NOT NULL)::BIGINT AS matched,
       count(*) FILTER (WHERE readouts IS NOT NULL AND label_rows IS NULL)::BIGINT AS unlabelled,
       count(*) FILTER (WHERE readouts IS NULL AND label_rows IS NOT NULL)::BIGINT AS unobserved,
       coalesce(sum(label_rows - 1), 0)::BIGINT AS repeated_label_rows,
       count(*) FILTER (WHERE conflict)::BIGINT AS conflicting,
       coalesce(sum(readouts) FILTER (WHERE label_rows IS NULL), 0)::BIGINT AS dropped_readouts,
       count(*) FILTER (WHERE readouts IS NOT NULL AND label_rows IS NOT NULL AND label = 1)::BIGINT AS positive_trucks
FROM b
"""


def stratified_folds(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Labelled trucks dealt round-robin into ten folds after sorting by label."""
    return L.stratified_folds(entity_labels(spark, source_dir), k)


STRATIFIED_FOLDS_SQL = FOLDS


def fold_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train (folds 0-6), validation (7-8) and test (9) trucks."""
    return L.holdout(*_inputs(spark, source_dir))


FOLD_SPLITS_SQL = SPLITS


def holdout_store(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Stores every labelled truck's fold and split, replacing any earlier holdout, and reads it back."""
    target = f"{stages.current_root(spark, source_dir, store)}/holdout"
    stages.table_replace(fold_splits(spark, source_dir), target)
    return stages.table_scan(spark, target)


HOLDOUT_STORE_SQL = SPLITS


def _labelled_split(spark: SparkSession, source_dir: str) -> DataFrame:
    r, lab = _inputs(spark, source_dir)
    return L.labelled_with_split(r, lab, L.holdout(r, lab))


def split_rows(spark: SparkSession, source_dir: str, split: str = "test") -> DataFrame:
    """Labelled readouts of the trucks in one split."""
    rows = _labelled_split(spark, source_dir)
    return rows.filter(rows["split"] == split).select("vehicle_id", "time_step", "in_study_repair")


SPLIT_ROWS_SQL = f"SELECT vehicle_id, time_step, in_study_repair FROM ({LABELLED}) x WHERE split = 'test'"


def _labelled_trucks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled trucks with their split and number of readouts: enough to count readouts without joining them."""
    r, lab = _inputs(spark, source_dir)
    trucks = L.observed_trucks(r)
    return L.labelled_with_split(trucks, lab, L.holdout(trucks, lab))


def class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled readouts per split and class."""
    return L.class_counts(_labelled_trucks(spark, source_dir), weight="readouts")


CLASS_COUNTS_SQL = f"SELECT split, in_study_repair, count(*) AS readouts FROM ({LABELLED}) x GROUP BY ALL"


def baseline_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of calling every test readout healthy, and the positive base rate."""
    return L.baseline_rates(_labelled_trucks(spark, source_dir).filter("split = 'test'"), weight="readouts")


BASELINE_RATES_SQL = f"""
SELECT count(*) AS readouts, avg(CASE WHEN in_study_repair = 0 THEN 1.0 ELSE 0.0 END) AS all_healthy_accuracy,
       avg(CASE WHEN in_study_repair = 1 THEN 1.0 ELSE 0.0 END) AS base_rate
FROM ({LABELLED}) x WHERE split = 'test'
"""


def class_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative over positive train readouts: the weight of a positive readout in training."""
    return L.class_weight(_labelled_trucks(spark, source_dir).filter("split = 'train'"), weight="readouts")


CLASS_WEIGHT_SQL = f"""
SELECT count(*) FILTER (WHERE in_study_repair = 0)::BIGINT AS negatives,
       count(*) FILTER (WHERE in_study_repair = 1)::BIGINT AS positives,
       CASE WHEN count(*) FILTER (WHERE in_study_repair = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE in_study_repair = 0)::DOUBLE / count(*) FILTER (WHERE in_study_repair = 1) END AS weight
FROM ({LABELLED}) x WHERE split = 'train'
"""
