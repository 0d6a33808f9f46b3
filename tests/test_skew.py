"""The hot-group paths give exactly the results of the ordinary per-group windows.

A low ``hot_rows`` sends the larger trucks (and model runs) through the
distributed numbering, the block-and-halo windows and the distributed median.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prognos.operators import evaluation as E
from prognos.operators import ordering as O
from prognos.operators import quality as Q
from prognos.operators import series as S
from prognos.operators.labels import truck_labels
from prognos.plans import features
from prognos.plans.features import feature_table
from prognos.sources import tables
from tests.conftest import assert_same_rows

HOT = 60  # trucks with more readouts than this take the distributed path


@pytest.fixture(scope="module")
def readouts(spark, sf001):
    return tables.readouts(spark, sf001)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_some_trucks_are_hot(readouts):
    hot = O.hot_groups(readouts, ["vehicle_id"], HOT)
    assert 1 <= len(hot) < readouts.select("vehicle_id").distinct().count()


def test_group_median_hot_path(readouts):
    cols = ["vehicle_id", "time_step", "s171_0", "s666_0", "s100_0"]
    base = Q.impute_group_median(readouts.select(*cols), "vehicle_id", cols[2:])
    hot = Q.impute_group_median(readouts.select(*cols), "vehicle_id", cols[2:], hot_rows=HOT)
    assert_same_rows(hot, _rows(base), tol=0)


def test_hot_median_of_mostly_equal_values(spark):
    values = [5.0] * 80 + [1.0, 2.0, None, 9.0]
    df = spark.createDataFrame([(1, v) for v in values] + [(2, v) for v in [1.0] * 50 + [4.0] * 50 + [None]], "vehicle_id long, c double")
    filled = Q.impute_group_median(df, "vehicle_id", ["c"], hot_rows=10)
    assert_same_rows(filled, _rows(Q.impute_group_median(df, "vehicle_id", ["c"])), tol=0)
    assert filled.filter("vehicle_id = 2 AND c = 2.5").count() == 1


@pytest.mark.parametrize("block", [7, 25, 1000])
def test_rolling_windows_hot_path(readouts, block):
    base = S.counter_windows(readouts)
    hot = S.rolling_frame(readouts, [S.Rolling(c) for c in S.DEFAULT_SPEC.counters], S.raw_order(), 5,
                          keep=["vehicle_id", "time_step"], hot_rows=HOT, block_rows=block)
    assert_same_rows(hot.select(*base.columns), _rows(base), tol=1e-12)


def test_no_task_windows_a_truck_of_very_many_readouts(spark):
    n = 2 * O.TASK_ROWS + 10_000
    rows = spark.range(n).selectExpr("7L AS vehicle_id", "CAST(id AS DOUBLE) AS time_step", "CAST(id * id % 1000 AS DOUBLE) AS c")
    framed = S.rolling_frame(rows, [S.Rolling("c", std=False)], [S.Key("time_step")])
    per_task = [r["count"] for r in framed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == n and max(per_task) <= O.TASK_ROWS
    value = [i * i % 1000 for i in range(n)]
    got = {r["time_step"]: (r["c_rolling_mean"], r["c_delta"]) for r in framed.collect()}
    assert all(got[i] == (sum(value[i - 4: i + 1]) / 5, value[i] - value[i - 1]) for i in range(4, n))


def test_order_series_hot_path(readouts):
    base = S.order_series(readouts)
    hot = S.order_series(readouts, hot_rows=HOT)
    key = ["vehicle_id", "time_step", "readout_no"]
    # Equal times may swap numbers; compare the multiset of (truck, time, number) after ranking ties alike.
    def canon(df):
        return _rows(df.groupBy("vehicle_id", "time_step").agg(F.sort_array(F.collect_list("readout_no")).alias("n")))
    assert sorted(canon(base)) == sorted(canon(hot))
    assert hot.select(*key).count() == readouts.count()


def test_feature_table_hot_path(readouts):
    base = feature_table(readouts)
    hot = feature_table(readouts, hot_rows=HOT)
    assert_same_rows(hot, _rows(base), tol=1e-9)


def test_histogram_drift_hot_path(spark, sf001):
    assert_same_rows(features.histogram_drift(spark, sf001, hot_rows=HOT), _rows(features.histogram_drift(spark, sf001)), tol=1e-9)


def test_histogram_features_hot_path(spark, sf001):
    assert_same_rows(features.histogram_features(spark, sf001, hot_rows=HOT), _rows(features.histogram_features(spark, sf001)), tol=1e-9)


def test_positions_sums_match_window(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 101).alias("v"),
                                    F.col("id").alias("w"))
    plain = O.positions(df, ["g"], [F.col("v"), F.col("w")], sums=("w",))
    split = O.positions(df, ["g"], [F.col("v"), F.col("w")], sums=("w",), hot_rows=10)
    assert_same_rows(split.select(*plain.columns), _rows(plain), tol=0)


def test_global_positions_are_a_permutation(spark):
    df = spark.range(0, 1000).repartition(7).select(((F.col("id") * 37) % 1000).alias("v"))
    out = O.distributed_positions(df, [], [F.col("v")], position="p")
    got = sorted((r["v"], r["p"]) for r in out.collect())
    assert got == [(i, i) for i in range(1000)]


def test_pr_curve_hot_path(spark, sf001):
    s = E.scored_rows(tables.risk_scores(spark, sf001), truck_labels(tables.labels(spark, sf001)))
    base = E.pr_curve(s, ["run_id", "split"])
    hot = E.pr_curve(s, ["run_id", "split"], hot_rows=50)
    assert_same_rows(hot, _rows(base), tol=1e-12)


def test_hot_threshold_from_session_setting(spark, readouts):
    spark.conf.set(O.HOT_ROWS_CONF, str(HOT))
    try:
        assert O.hot_groups(readouts, ["vehicle_id"]) == O.hot_groups(readouts, ["vehicle_id"], HOT)
    finally:
        spark.conf.unset(O.HOT_ROWS_CONF)
    assert O.hot_groups(readouts, ["vehicle_id"]) == []


def test_last_readouts_of_hot_trucks(spark, sf001):
    readouts = tables.readouts(spark, sf001).filter("vehicle_id % 7 = 3")
    plain = feature_table(readouts, last_only=True).drop("mean_time_step")
    split = feature_table(readouts, last_only=True, hot_rows=40).drop("mean_time_step")
    rounded = lambda df: sorted(tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in df.select(
        "vehicle_id", "time_step", "s171_0", "s171_0_rolling_mean", "s171_0_delta", "readout_count").fillna(-1).collect())
    assert rounded(plain) == rounded(split)
    assert plain.count() == readouts.select("vehicle_id").distinct().count()


def test_more_rows_make_more_tasks_not_larger_ones(spark):
    rows = spark.range(1000).selectExpr("id % 97 AS truck", "id AS time_step")
    dealt = O.dealt(rows, ["truck"], task_rows=100)
    assert dealt.rdd.getNumPartitions() == 16
    parts = dealt.withColumn("part", F.spark_partition_id()).groupBy("truck").agg(F.count_distinct("part").alias("parts"), F.count("*").alias("n")).collect()
    assert {r["parts"] for r in parts} == {1} and sum(r["n"] for r in parts) == 1000
    assert O.dealt(rows, ["truck"], task_rows=1000) is rows
