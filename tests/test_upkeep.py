"""Alarm, repair, outage, specification and leak jobs, worked by hand on invented rows or checked by a plain recount."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from prognos.operators import alarms, calibration, drift, leaks, repairs
from prognos.plans import upkeep
from tests.conftest import data_root

REPAIR = "repair_id long, vehicle_id long, time_step double"
LABEL = "vehicle_id long, length_of_study_time_step double, in_study_repair int"
SCORE = "run_id string, split string, vehicle_id long, time_step double, risk double, label int"


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def test_threshold_sweep_counts_rows_and_trucks(spark):
    scored = spark.createDataFrame([("a", "test", 1, 0.0, 0.15, 1), ("a", "test", 1, 1.0, 0.6, 0), ("a", "test", 2, 0.0, 0.1, 1)], SCORE)
    got = {r["threshold"]: (r["precision"], r["recall"], r["inspections_per_100"]) for r in alarms.threshold_sweep(scored).collect()}
    assert sorted(got) == [round(0.05 * i, 2) for i in range(1, 20)]
    assert got[0.05] == (2 / 3, 1.0, 100.0)
    assert got[0.15] == (0.5, 0.5, 50.0)
    assert got[0.2] == (0.0, 0.0, 50.0)
    assert got[0.65] == (0.0, 0.0, 0.0)


def test_risk_trend(spark):
    scores = spark.createDataFrame([("a", "test", 1, 2.0, 0.6, 0), ("a", "test", 1, 0.0, 0.1, 0), ("a", "test", 1, 1.0, 0.2, 0),
                                    ("a", "test", 2, 0.0, 0.4, 0), ("a", "test", 3, 0.0, 0.7, 0), ("a", "test", 3, 9.0, 0.7, 0)], SCORE)
    labels = spark.createDataFrame([(1, 5.0, 1), (3, 5.0, 0)], LABEL)
    got = {r["vehicle_id"]: r for r in alarms.risk_trend(scores, labels).collect()}
    assert (got[1]["slope"], got[1]["readouts"], got[1]["failed"]) == (0.25, 3, 1)
    assert math.isclose(got[1]["mean_risk"], 0.3)
    assert (got[2]["slope"], got[2]["failed"]) == (None, None)
    assert got[3]["slope"] == 0


def test_warning_lead_time_gives_each_readout_to_one_repair(spark):
    scores = spark.createDataFrame([("a", "test", 1, t, r, 0) for t, r in ((1.0, 0.2), (2.0, 0.8), (5.0, 0.9), (6.0, 0.1))]
                                   + [("b", "test", 1, 1.0, 0.9, 0), ("a", "test", 2, 7.0, 0.9, 0)], SCORE)
    filed = spark.createDataFrame([(1, 1, 5.0), (2, 1, 5.0), (3, 1, 8.0), (4, 2, 3.0), (5, 9, 3.0)], REPAIR)
    cut = spark.createDataFrame([("a", 0.8)], "run_id string, threshold double")
    assert rows(alarms.warning_lead_time(scores, cut, filed)) == [
        ("a", 1, 5.0, 2, 1, 2.0, 3.0), ("a", 1, 8.0, 2, 1, 5.0, 3.0), ("a", 2, 3.0, 0, 0, None, None)]


def test_horizon_labels(spark):
    times = [51.0, 52.0, 100.0, 101.0, 152.0, 153.0]
    readouts = spark.createDataFrame([(1, t) for t in times] + [(2, 1.0)], "vehicle_id long, time_step double")
    labels = spark.createDataFrame([(1, 200.0, 1), (1, 200.0, 1)], LABEL)
    filed = spark.createDataFrame([(1, 1, 100.0), (2, 1, 100.0)], REPAIR)
    got = {r["time_step"]: r["label"] for r in repairs.horizon_labels(readouts, labels, filed).collect()}
    assert [got[t] for t in times] == [0, 1, 1, 0, 0, None]
    assert len(got) == len(times)


SPECS = "vehicle_id long, " + ", ".join(f"{c} string" for c in repairs.SPEC_COLUMNS)


def _specs(spark, values):
    return spark.createDataFrame([(i, v, *[None] * 7) for i, v in enumerate(values)], SPECS)


def test_spec_codes_ignore_case_and_outer_space(spark):
    got = rows(repairs.spec_code_counts(_specs(spark, ["KZ8", " kz8\n", "KZ8", "　", "é 1", None])))
    assert ("spec_0", "KZ8", 3, 2, 2 / 6) in got
    assert ("spec_0", "É 1", 1, 1, 2 / 6) in got
    assert ("spec_7", None, 0, 0, 1.0) in got
    assert len(got) == 2 + 7
    assert len(rows(repairs.spec_code_counts(_specs(spark, ["a"]).limit(0)))) == 8


def test_repair_survival(spark):
    labels = spark.createDataFrame([(0, 9.0, 0), (1, 2.0, 1), (2, 9.0, 1), (2, 9.0, 1)], LABEL)
    filed = spark.createDataFrame([(1, 0, 1.0), (2, 1, 5.0), (3, 2, 3.0), (4, 2, 4.0)], REPAIR)
    got = rows(repairs.repair_survival(labels, filed, _specs(spark, ["a", "A ", None])))
    assert [g[:5] for g in got] == [("all", "ALL", 1.0, 3, 1), ("all", "ALL", 3.0, 1, 1), ("spec_0", "A", 1.0, 2, 1)]
    assert [round(g[5], 12) for g in got] == [round(2 / 3, 12), 0.0, 0.5]


@pytest.mark.parametrize("hot_rows", [None, 3])
def test_sensor_outages(spark, hot_rows):
    nothing = 4294967295.0
    df = spark.createDataFrame([(1, 1.0, 7.0, 1.0), (1, 2.0, None, 1.0), (1, 3.0, nothing, 1.0), (1, 4.0, 9.0, 1.0), (1, 5.0, None, 1.0),
                                (1, 4.0, None, float("nan")), (2, 1.0, None, 1.0)], "vehicle_id long, time_step double, x double, y double")
    assert rows(repairs.sensor_outages(df, ("x", "y"), hot_rows)) == [
        (1, "x", 2.0, 3.0, 2, True), (1, "x", 5.0, 5.0, 1, False), (2, "x", 1.0, 1.0, 1, False)]


def test_leak_audit_equals_a_pairwise_count(spark):
    source = os.path.join(data_root(), "sf0.001")
    got = {r["feature"]: r for r in upkeep.leak_audit(spark, source).collect()}
    assert len(got) == 167
    assert not got["readout_count"]["model_input"] and not got["mean_time_step"]["model_input"]
    assert sum(r["model_input"] for r in got.values()) == 165

    seen = pd.read_parquet(f"{source}/operational_readouts.parquet", columns=["vehicle_id", "time_step"])
    labels = pd.read_parquet(f"{source}/time_to_event.parquet").groupby("vehicle_id").max()
    per = seen.groupby("vehicle_id")["time_step"].agg(["size", "mean"]).join(labels, how="inner")
    for feature, values in (("readout_count", per["size"]), ("mean_time_step", per["mean"].round(6))):
        good, bad = values[per["in_study_repair"] == 0], values[per["in_study_repair"] == 1]
        wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
        r = got[feature]
        assert r["trucks"] == len(per)
        assert math.isclose(r["auc"], wins / (len(good) * len(bad)))
        assert math.isclose(r["study_correlation"], values.rank().corr(per["length_of_study_time_step"].rank()))


def test_leaks_of_constant_features_have_no_correlation(spark):
    features = spark.createDataFrame([(1, 0.0, 5.0), (2, 0.0, 5.0)], "vehicle_id long, time_step double, flat double")
    trucks = spark.createDataFrame([(1, 1, 3.0), (2, 0, 4.0)], "vehicle_id long, in_study_repair int, study_length double")
    catalog = spark.createDataFrame([("flat",)], "feature string")
    assert rows(leaks.leak_audit(features, trucks, catalog)) == [("flat", 2, 0.5, None, True)]


def test_calibrated_risk_follows_validation_failures(spark):
    scored = spark.createDataFrame(
        [("a", "validation", 1, 0.0, r, y) for r, y in ((0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1))]
        + [("a", "test", 2, 0.0, r, y) for r, y in ((0.05, 0), (0.25, 1), (0.25, 0), (0.35, 1), (0.9, 1))]
        + [("b", "test", 2, 0.0, 0.5, 1)], SCORE)
    got = [(r[0], r[1], r[2], r[3], round(r[4], 9)) for r in calibration.calibrate_risk(scored).orderBy("risk").collect()]
    assert got == [("a", 0.05, 1, 0, 0.0), ("a", 0.25, 2, 1, 0.5), ("a", 0.35, 1, 1, 0.75), ("a", 0.9, 1, 1, 1.0)]
    assert calibration.calibrate_risk(scored.limit(0)).collect() == []


@pytest.mark.parametrize("hot_rows", [None, 3])
def test_alarm_log(spark, hot_rows):
    risks = {1: (0.6, 0.7, 0.2, 0.9, 0.5), 2: (0.1, 0.5), 3: (0.4, 0.49)}
    scores = spark.createDataFrame([("a", v, float(t + 1), r) for v, rs in risks.items() for t, r in enumerate(rs)] + [("b", 1, 1.0, 1.0)],
                                   "run_id string, vehicle_id long, time_step double, risk double")
    cut = spark.createDataFrame([("a", 0.5)], "run_id string, threshold double")
    assert rows(alarms.alarm_log(scores, cut, hot_rows)) == [
        ("a", 1, 1.0, 2.0, 2, 0.7, False), ("a", 1, 4.0, 5.0, 2, 0.9, True), ("a", 2, 2.0, 2.0, 1, 0.5, True)]


def test_inspection_backtest_uses_only_earlier_scores(spark):
    # Truck 1 leads at 48 by its latest score; truck 3 is scored too late for that round, and no round follows 96 - 48.
    scores = spark.createDataFrame([("a", "test", v, t, r, 0) for v, t, r in (
        (1, 10.0, 0.1), (1, 48.0, 0.9), (2, 30.0, 0.5), (4, 30.0, 0.5), (3, 49.0, 1.0), (2, 96.0, 0.9))], SCORE)
    filed = spark.createDataFrame([(1, 2, 48.5), (2, 2, 96.0), (3, 1, 48.0), (4, 3, 90.0)], REPAIR)
    got = {r["capacity"]: tuple(r)[2:] for r in alarms.inspection_backtest(scores, filed, capacity=4).collect()}
    assert got[1] == (1, 0, 0.0, pytest.approx(100 / 3))
    assert got[2] == (2, 1, 50.0, pytest.approx(100 / 3))
    assert got[3] == got[4] == (3, 1, pytest.approx(100 / 3), pytest.approx(100 / 3))


def test_input_drift(spark):
    latest = spark.createDataFrame([(i, float(v) if v else None, 1.0, None) for i, v in enumerate((1, 2, 3, 4, 3, 4, None))],
                                   "vehicle_id long, x double, flat double, gone double")
    trained = spark.createDataFrame([(i,) for i in range(4)], "vehicle_id long")
    assert rows(drift.input_drift(latest, trained, ["x", "flat", "gone"])) == [
        ("flat", 0.0, 0.0, 0.0), ("gone", 1.0, 1.0, None), ("x", 0.0, 1 / 3, 0.5)]
    assert rows(drift.input_drift(latest, trained.limit(0), ["flat"])) == [("flat", None, 0.0, None)]
    assert rows(drift.input_drift(latest.limit(0), trained, ["flat"])) == [("flat", None, None, None)]
