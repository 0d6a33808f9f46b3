"""Metrics records of past runs, worked by hand on invented scores."""

from __future__ import annotations

import pytest

from prognos.plans import evaluation

SCORES = "run_id string, split string, vehicle_id long, time_step double, risk double, label int"
TRIALS = ("run_id string, iter int, max_depth int, learning_rate double, subsample double, colsample_bytree double, "
          "min_child_weight int, best_iter int, val_pr_auc double")


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([
        ("a", "validation", 1, 0.0, 0.8, 1), ("a", "validation", 2, 0.0, 0.3, 0),
        ("a", "test", 3, 0.0, 0.9, 1), ("a", "test", 4, 0.0, 0.8, 0), ("a", "test", 5, 0.0, 0.1, 1), ("a", "test", 6, 0.0, 0.1, 0),
        ("b", "validation", 1, 0.0, 0.8, 0),                     # no positive row to tune a threshold on
        ("b", "test", 3, 0.0, 0.9, 1), ("b", "test", 4, 0.0, 0.8, 0), ("b", "test", 6, 0.0, 0.8, 0), ("b", "test", 7, 0.0, 0.8, 0),
    ], SCORES)


def test_runs_without_threshold_or_labels_keep_their_record(spark, rows):
    runs = spark.createDataFrame([("a",), ("b",), ("c",)], "run_id string")     # no truck of run c has a label
    got = {r["run_id"]: r for r in evaluation.run_metrics(rows, spark.createDataFrame([], TRIALS), runs).collect()}
    assert sorted(got) == ["a", "b", "c"]
    assert [got["a"][k] for k in ("threshold", "recall", "precision", "base_rate")] == [0.8, 0.5, 0.5, 0.5]
    assert [got["b"][k] for k in ("threshold", "recall", "precision", "base_rate")] == [None, 0.0, 0.0, 0.25]
    assert [got["c"][k] for k in ("threshold", "recall", "precision", "base_rate", "pr_auc")] == [None, 0.0, 0.0, None, None]


def test_test_rows_are_counted_before_they_move(spark, rows):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = evaluation.test_counts(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin [run_id" in plan
    assert "partial_count_if" in plan or "partial_count" in plan
