"""The streaming usage trend ends equal to the batch job, with late rows arriving in later batches."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from prognos.plans.cleaning import LATEST_USAGE_TREND_SQL, latest_usage_trend
from prognos.sources import stages, tables
from prognos.streaming.usage_trend import current_trend, start_usage_trend, trends
from tests.conftest import assert_same_rows, run_sql


def test_stream_matches_batch_with_late_rows(spark, sf001, tmp_path):
    src = str(tmp_path / "incoming")
    raw = spark.read.parquet(tables.table_path(sf001, "operational_readouts"))
    # Later files carry earlier time steps, so every batch revises trucks seen before.
    buckets = raw.withColumn("_b", (F.lit(3) - F.floor(F.col("time_step") / 130)).cast("int"))
    for b in range(4):
        buckets.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{src}/part{b}")
    root = str(tmp_path / "state")
    query = start_usage_trend(spark, f"{src}/part*", root, max_files_per_trigger=1)
    query.awaitTermination()
    assert len(query.recentProgress) >= 2
    result = current_trend(spark, root)
    assert_same_rows(result, [tuple(r) for r in latest_usage_trend(spark, sf001).collect()], tol=1e-9)

    # Restarting on the same checkpoint with no new input changes nothing.
    versions = len(stages.committed_versions(spark, f"{root}/listing"))
    start_usage_trend(spark, f"{src}/part*", root, max_files_per_trigger=1).awaitTermination()
    assert len(stages.committed_versions(spark, f"{root}/listing")) == versions


def test_stream_job_over_source_folder(spark, sf001):
    from prognos.streaming.usage_trend import streaming_usage_trend

    assert_same_rows(streaming_usage_trend(spark, sf001), run_sql(sf001, LATEST_USAGE_TREND_SQL), tol=1e-7)


SOURCE = "vehicle_id long, time_step double, s171_0 double"


def test_medians_of_trucks_with_many_values(spark):
    rows = [(1, float(v), 1 + v % 3) for v in range(50)] + [(2, 4.0, 2), (2, 8.0, 2)]
    counts = spark.createDataFrame(rows, "vehicle_id long, value double, n long")
    recent = spark.createDataFrame([(1, 1.0, None, 1), (2, 1.0, None, 1)], "vehicle_id long, time_step double, value double, n long")
    plain, split = ([tuple(r) for r in trends(counts, recent, hot).orderBy("vehicle_id").collect()] for hot in (None, 10))
    whole = sorted(v for i, v, n in rows if i == 1 for _ in range(n))
    assert plain == split and [r[2] for r in plain] == [median(whole), 6.0]
