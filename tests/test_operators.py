"""Hand-worked cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from prognos.operators import evaluation as E
from prognos.operators import histograms as Hg
from prognos.operators import labels as L
from prognos.operators import quality as Q
from prognos.operators import series as S
from prognos.plans.cleaning import latest_trend
from prognos.spec import PanelSpec

ONE = PanelSpec(counters=("c",), histograms={"h": 4}, sensors=("c", "h_0", "h_1", "h_2", "h_3"))


def _series(spark, values, entity=1):
    rows = [(entity, float(i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "vehicle_id long, time_step double, c double")


def _collect(df, col, order="time_step"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_duplicate_keys_count_null_keys_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2.0)], "vehicle_id long, time_step double")
    r = Q.duplicate_key_count(df).collect()[0]
    assert (r["duplicates"], r["keys"]) == (1, 1)


def test_group_median_fill(spark):
    df = _series(spark, [1, None, 4])
    out = Q.impute_group_median(df, "vehicle_id", ["c"])
    assert _collect(out, "c") == [1.0, 2.5, 4.0]


def test_never_reported_counter_stays_missing_and_is_reported(spark):
    df = _series(spark, [None, None])
    clean = Q.impute_group_median(df, "vehicle_id", ["c"])
    audit = Q.completeness_audit(clean, ["vehicle_id", "time_step", "c"]).collect()
    assert [(r["column_name"], r["missing"], r["vehicles"]) for r in audit] == [("c", 2, 1)]
    with pytest.raises(Q.IncompleteDataError, match="c"):
        Q.assert_complete(Q.completeness_audit(clean, ["c"]))


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, 0.0, float("nan")), (1, 1.0, 3.0)], "vehicle_id long, time_step double, c double")
    audit = Q.null_audit(df).collect()
    assert [(r["rank"], r["column_name"], r["missing"]) for r in audit] == [(1, "c", 1)]
    assert _collect(Q.impute_group_median(df, "vehicle_id", ["c"]), "c") == [3.0, 3.0]


ROLL = [10, 20, 30, 40, 50, 80, None]


def test_rolling_mean_std_delta(spark):
    out = S.rolling_frame(_series(spark, ROLL), [S.Rolling("c")], [S.Key("time_step")])
    means = _collect(out, "c_rolling_mean")
    stds = _collect(out, "c_rolling_std")
    deltas = _collect(out, "c_delta")
    assert means[:4] == [None] * 4 and means[4:6] == [30.0, 44.0] and means[6] is None
    assert stds[:4] == [None] * 4 and stds[6] is None
    assert math.isclose(stds[4], 15.811388, rel_tol=1e-6) and math.isclose(stds[5], 23.021729, rel_tol=1e-6)
    assert deltas == [None, 10.0, 10.0, 10.0, 10.0, 30.0, None]


def test_constant_counter_has_zero_deltas_and_std(spark):
    out = S.rolling_frame(_series(spark, [7] * 6), [S.Rolling("c")], [S.Key("time_step")])
    assert _collect(out, "c_delta")[1:] == [0.0] * 5
    assert _collect(out, "c_rolling_std")[4:] == [0.0, 0.0]


HIST_CASES = [
    ([1, 1, 1, 1], 1.5, 1.386294, 0),
    ([1, 3, 3, 1], 1.5, 1.255482, 1),
    ([0, 0, 8, 0], 2.0, 8.2893e-11, 2),
    ([0, 0, 0, 0], 0.0, 1.10524e-10, 0),
    ([0.1, 0.1, 0, 0], 0.5, None, 0),
]


def _hist_frame(spark, bins_rows):
    rows = [(1, float(i), 0.0, *[float(b) for b in bins]) for i, bins in enumerate(bins_rows)]
    return spark.createDataFrame(rows, "vehicle_id long, time_step double, c double, "
                                 "h_0 double, h_1 double, h_2 double, h_3 double")


def test_histogram_shapes(spark):
    df = _hist_frame(spark, [c[0] for c in HIST_CASES])
    out = Hg.histogram_shape(df, ONE).orderBy("time_step").collect()
    for row, (_, mi, ent, mb) in zip(out, HIST_CASES):
        assert math.isclose(row["h_mean_index"], mi, abs_tol=1e-12)
        if ent is not None:
            assert math.isclose(row["h_entropy"], ent, rel_tol=1e-5)
        assert row["h_max_bin"] == mb


def test_histogram_normalize_keeps_raw_total(spark):
    df = _hist_frame(spark, [[0.1, 0.1, 0, 0], [0, 0, 0, 0]])
    out = Hg.histogram_normalize(df, ONE).orderBy("time_step").collect()
    assert math.isclose(out[0]["total"], 0.2) and [round(p, 12) for p in out[0]["p"]] == [0.5, 0.5, 0.0, 0.0]
    assert out[1]["total"] == 0.0 and out[1]["p"] == [0.0] * 4


def test_histogram_pack_orders_by_numeric_suffix(spark):
    spec = PanelSpec(counters=(), histograms={"g": 11}, sensors=tuple(f"g_{i}" for i in range(11)))
    cols = [f"g_{i}" for i in (10, 9, 8, 7, 6, 5, 4, 3, 2, 1, 0)]
    df = spark.createDataFrame([(1, 0.0, *[float(int(c[2:])) for c in cols])],
                               "vehicle_id long, time_step double, " + ", ".join(f"{c} double" for c in cols))
    bins = Hg.histogram_pack(df, spec).collect()[0]["bins"]
    assert bins == [float(i) for i in range(11)]


def test_entropy_bounds_on_random_histograms(spark):
    import random

    rng = random.Random(7)
    rows = [[rng.choice([0, 0, 1, 5, 100]) for _ in range(4)] for _ in range(200)]
    out = Hg.histogram_shape(_hist_frame(spark, rows), ONE).collect()
    for r in out:
        assert -1e-12 <= r["h_entropy"] <= math.log(4) + 1e-8


def test_stratified_folds_example(spark):
    trucks = spark.createDataFrame([(i, 1 if i in (19, 20) else 0) for i in range(1, 21)],
                                   "vehicle_id long, in_study_repair int")
    folds = L.fold_splits(L.stratified_folds(trucks))
    got = {r["vehicle_id"]: (r["fold"], r["split"]) for r in folds.collect()}
    assert got[19] == (8, "validation") and got[20] == (9, "test")
    counts = {}
    for _, split in got.values():
        counts[split] = counts.get(split, 0) + 1
    assert counts == {"train": 14, "validation": 4, "test": 2}


def _scored(spark, labels, scores, group="g"):
    return spark.createDataFrame([(group, float(s), int(y)) for y, s in zip(labels, scores)],
                                 "run_id string, risk double, label int")


def test_average_precision_is_a_step_sum(spark):
    df = _scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ap = E.average_precision(df, ["run_id"]).collect()[0]["average_precision"]
    assert math.isclose(ap, 0.833333, rel_tol=1e-6)


def test_average_precision_of_constant_scores_is_base_rate(spark):
    df = _scored(spark, [0, 1, 0, 0, 1], [0.3] * 5)
    assert math.isclose(E.average_precision(df, ["run_id"]).collect()[0]["average_precision"], 0.4)


def test_best_threshold_and_confusion(spark):
    df = _scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    best = E.best_f1_threshold(E.pr_curve(df, ["run_id"]), ["run_id"]).collect()[0]
    assert best["threshold"] == 0.35 and math.isclose(best["precision"], 2 / 3) and best["recall"] == 1.0
    pred = E.apply_threshold(df, best["threshold"]).orderBy("risk")
    assert [r["prediction"] for r in pred.collect()] == [0, 1, 1, 1]
    pr = E.precision_recall(E.confusion(pred, ["run_id"])).collect()[0]
    assert math.isclose(pr["precision"], 2 / 3) and pr["recall"] == 1.0


def test_pr_curve_recall_never_falls_as_threshold_falls(spark):
    import random

    rng = random.Random(3)
    df = _scored(spark, [rng.randint(0, 1) for _ in range(300)], [rng.randint(0, 20) / 20 for _ in range(300)])
    pts = E.pr_curve(df, ["run_id"]).orderBy(F.desc("threshold")).collect()
    recalls = [p["recall"] for p in pts]
    assert recalls == sorted(recalls)


def test_results_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.125, 0.25, 0.5, 0.1)], "recall double, precision double, ap double, base double")
    r = df.select(*E.results_summary(F.col("recall"), F.col("precision"), F.col("ap"), F.col("base"))).collect()[0]
    assert r["caught_per_100"] == 12 and r["inspection_lift"] == 2.5 and r["ranking_lift"] == 5.0


def test_latest_trend_with_short_and_empty_histories(spark):
    rows = [(1, 0.0, 5.0), (2, 0.0, None), (2, 1.0, None)] + [(3, float(i), float(i * i)) for i in range(6)]
    filled = spark.createDataFrame(rows, "vehicle_id long, time_step double, usage double")
    got = {r["vehicle_id"]: r for r in latest_trend(filled).collect()}
    assert got[1]["delta"] is None and got[1]["rolling_mean"] is None and got[1]["readouts"] == 1
    assert got[2]["usage"] is None and got[2]["rolling_std"] is None
    assert got[3]["usage"] == 25.0 and got[3]["delta"] == 9.0 and got[3]["rolling_mean"] == (1 + 4 + 9 + 16 + 25) / 5


def test_classification_report_rows(spark):
    counts = spark.createDataFrame([("r", 2, 1, 0, 1)], "run_id string, tp long, fp long, fn long, tn long")
    rows = {r["row_label"]: r for r in E.classification_report(counts, ["run_id"]).collect()}
    assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rows["accuracy"]["precision"] is None and rows["accuracy"]["f1"] == 0.75
    assert rows["1"]["support"] == 2 and rows["0"]["support"] == 2 and rows["weighted avg"]["support"] == 4


def test_stage_replace_keeps_one_consistent_version(spark, tmp_path):
    from prognos.sources import stages

    target = str(tmp_path / "stage")
    stages.table_replace(spark.range(3), target)
    stages.table_replace(spark.range(5), target)
    assert stages.table_scan(spark, target).count() == 5
    assert len(stages.committed_versions(spark, target)) == 2


def test_struct_metrics_schema_round_trip(spark, tmp_path):
    from prognos.plans.evaluation import METRICS_SCHEMA
    from prognos.sources import stages

    row = ("r", 0.5, 0.25, 0.3, 0.1, 0.4, 7, (3.0, 0.1, 0.8, 0.6, 2.0))
    df = spark.createDataFrame([row], METRICS_SCHEMA)
    target = str(tmp_path / "metrics")
    stages.table_replace(df, target, fmt="json")
    back = stages.table_scan(spark, target, fmt="json", schema=METRICS_SCHEMA).collect()[0]
    assert tuple(back)[:7] == row[:7]
    assert tuple(back["best_params"]) == row[7]


def test_rejected_stage_version_is_never_read(spark, tmp_path):
    from prognos.sources import stages

    target = str(tmp_path / "checked")
    stages.table_replace(spark.range(2), target, verify=lambda stored: None)

    def reject(stored):
        raise ValueError("gap")

    with pytest.raises(ValueError):
        stages.table_replace(spark.range(9), target, verify=reject)
    assert stages.table_scan(spark, target).count() == 2


def test_build_feature_table_has_169_columns(spark, sf001):
    from prognos.plans.features import build_feature_table

    feats = build_feature_table(spark, sf001)
    assert len(feats.columns) == 169
    assert feats.count() == spark.read.parquet(f"{sf001}/operational_readouts.parquet").count()


def test_csv_ingest_with_declared_schema(spark, sf001, tmp_path):
    from prognos.sources import tables

    path = str(tmp_path / "labels_csv")
    spark.read.parquet(f"{sf001}/time_to_event.parquet").write.option("header", True).csv(path)
    back = tables.csv_ingest(spark, path, tables.LABELS_SCHEMA)
    assert back.dtypes == [("vehicle_id", "bigint"), ("length_of_study_time_step", "double"),
                           ("in_study_repair", "int")]
    assert back.count() == spark.read.parquet(f"{sf001}/time_to_event.parquet").count()


def test_feature_table_with_a_never_reported_counter_is_rejected(spark, tmp_path):
    from prognos.plans.features import feature_table, verify_features
    from prognos.sources import stages
    from prognos.spec import SENSORS

    # Made-up readouts: truck 2 never reports counter s171_0.
    cols = ["vehicle_id", "time_step", *SENSORS]
    rows = [(v, float(t), *[None if (v == 2 and c == "s171_0") else float(t + i) for i, c in enumerate(SENSORS)])
            for v in (1, 2) for t in range(6)]
    schema = "vehicle_id long, time_step double, " + ", ".join(f"{c} double" for c in SENSORS)
    df = spark.createDataFrame(rows, schema).select(*cols)
    with pytest.raises(Q.IncompleteDataError, match="s171_0"):
        stages.table_replace(feature_table(df), str(tmp_path / "features"), verify=verify_features)
    assert not stages.stage_exists(spark, str(tmp_path / "features"))


def test_command_line_finds_jobs():
    from prognos.__main__ import find_job
    from prognos.plans.cleaning import latest_usage_trend
    from prognos.streaming.usage_trend import streaming_usage_trend

    assert find_job("latest_usage_trend") is latest_usage_trend
    assert find_job("streaming_usage_trend") is streaming_usage_trend
    with pytest.raises(SystemExit):
        find_job("no_such_job")
