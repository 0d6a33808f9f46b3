"""The training, scoring, explanation and report jobs on the sf0.01 tables.

The search runs two configurations with a short round cap here; the mechanism
(folds, weighting, early stopping, selection, threshold, stored artifacts) is
the same as with the full search.
"""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from prognos.plans import features, labelling, pipeline, training
from prognos.sources import stages, tables
from prognos.spec import model_feature_names


@pytest.fixture(scope="module")
def store(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("training-store"))
    metrics = training.train_and_evaluate(spark, sf001, store=root, n_iter=2, max_rounds=60).collect()
    assert len(metrics) == 1
    return root, metrics[0]


def test_metrics_record(store):
    _, m = store
    for k in ("recall", "precision", "pr_auc", "base_rate", "threshold"):
        assert 0.0 <= m[k] <= 1.0
    assert m["best_iter"] >= 0 and 3.0 <= m["best_params"]["max_depth"] <= 9.0


def test_stored_artifacts(spark, sf001, store):
    root, _ = store
    troot = stages.current_root(spark, sf001, root)
    for name in ("features", "holdout", "model", "metrics", "trials", "class_counts", "baseline"):
        assert stages.stage_exists(spark, f"{troot}/{name}"), name
    holdout = stages.table_scan(spark, f"{troot}/holdout")
    want = labelling.fold_splits(spark, sf001)
    assert sorted(map(tuple, holdout.collect())) == sorted(map(tuple, want.collect()))
    counts = stages.table_scan(spark, f"{troot}/class_counts").agg(F.sum("readouts")).collect()[0][0]
    labelled = training.labelled_matrix(spark, sf001, root).count()
    assert counts == labelled
    trials = stages.table_scan(spark, f"{troot}/trials").collect()
    assert [t["iter"] for t in sorted(trials, key=lambda t: t["iter"])] == [0, 1]


def test_feature_matrix_order_and_exclusions(spark, sf001, store):
    root, _ = store
    m = training.feature_matrix(spark, sf001, root)
    assert set(m.columns) == {"vehicle_id", "time_step", "split", "label", "features"}
    row = m.select(vector_to_array("features").alias("x")).first()
    assert len(row["x"]) == 165
    names = model_feature_names()
    assert not {"readout_count", "mean_time_step", "length_of_study_time_step", "vehicle_id", "time_step"} & set(names)


def test_scores_are_probabilities_and_repeatable(spark, sf001, store):
    root, _ = store
    scores = training.score_risk(spark, sf001, "test", root)
    rows = scores.collect()
    assert rows and all(0.0 <= r["risk"] <= 1.0 for r in rows)
    assert len(rows) == labelling.split_rows(spark, sf001, "test").count()
    stored = training.trained(spark, sf001, root)
    rows2 = training.labelled_matrix(spark, sf001, root).filter("split = 'test'")
    again = sorted(r["risk"] for r in training.M.score_risk(stored.model, rows2).collect())
    assert again == sorted(r["risk"] for r in rows)


def test_reports_and_resumable_pipeline(spark, sf001, store):
    root, _ = store
    listing = {r["report"]: r["rows"] for r in pipeline.risk_reports(spark, sf001, store=root).collect()}
    assert set(listing) == {"risk_band_summary", "inspection_queue", "risk_timeline", "inspection_value",
                            "results_summary", "run_metrics"}
    assert listing["risk_band_summary"] == 3 and listing["run_metrics"] == 1
    first = {r["report"] for r in pipeline.maintenance_run(spark, sf001, store=root, n_iter=1, max_rounds=2).collect()}
    assert first == set(listing) - {"run_metrics"}
    troot = stages.current_root(spark, f"{root}/sources", root)
    pipeline.maintenance_run(spark, sf001, store=root)
    assert len(stages.committed_versions(spark, f"{troot}/model")) == 1


def test_changed_sources_start_a_new_training_folder(spark, tmp_path):
    for name in ("operational_readouts", "time_to_event"):
        spark.range(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = stages.current_root(spark, str(tmp_path), "store")
    assert before == stages.current_root(spark, str(tmp_path), "store")
    spark.range(3).write.mode("append").parquet(str(tmp_path / "operational_readouts.parquet"))
    assert before != stages.current_root(spark, str(tmp_path), "store")


def test_fleet_scoring_ranks_every_truck_by_its_latest_readout(spark, sf001, store):
    root, _ = store
    fleet = training.fleet_scoring(spark, sf001, root).collect()
    latest = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/operational_readouts.parquet").groupBy("vehicle_id").agg(F.max("time_step")).collect()}
    assert {r["vehicle_id"]: r["time_step"] for r in fleet} == latest and len(fleet) == len(latest)
    assert [r["rank"] for r in sorted(fleet, key=lambda r: (-r["risk"], r["vehicle_id"]))] == list(range(1, len(fleet) + 1))
    scores = {}
    for r in training.score_risk(spark, sf001, "test", root).collect():
        scores.setdefault((r["vehicle_id"], r["time_step"]), set()).add(r["risk"])
    shared = [r for r in fleet if (r["vehicle_id"], r["time_step"]) in scores]
    assert shared and all(r["risk"] in scores[r["vehicle_id"], r["time_step"]] for r in shared)


def test_jobs_share_one_feature_table_and_one_holdout(spark, sf001, store):
    root, _ = store
    troot = stages.current_root(spark, sf001, root)
    labelling.holdout_store(spark, sf001, root)
    features.build_feature_table(spark, sf001, root)
    assert [len(stages.committed_versions(spark, f"{troot}/{name}")) for name in ("holdout", "features")] == [2, 2]
