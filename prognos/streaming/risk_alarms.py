"""Streaming alarm log: one entry per unbroken alarm of a truck, kept current as scored readouts arrive in any order.

A late readout can lengthen, split or join alarms, so the risks seen are kept by truck bucket, and each micro-batch works
out the alarms of the buckets it touches anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.operators.alarms import alarm_log
from prognos.plans.evaluation import scored, thresholds
from prognos.session import store_dir
from prognos.sources.tables import RISK_SCORES_SCHEMA
from prognos.streaming.state import BUCKETS, BatchState, followed_source, stored

SEEN_SCHEMA = "run_id string, vehicle_id bigint, time_step double, risk double"
ALARMS_SCHEMA = ("run_id string, vehicle_id bigint, first_step double, last_step double, readouts bigint, "
                 "peak_risk double, open boolean")


def update_alarms(batch: DataFrame, batch_id: int, root: str, cuts: DataFrame, hot_rows: int | None = None,
                  bucket_count: int = BUCKETS) -> None:
    """Adds one micro-batch of test scores to the risks seen and renews the alarms of the buckets it touches."""
    rows = batch.filter(F.col("split") == "test").select("run_id", "vehicle_id", "time_step", "risk").persist()
    state = BatchState(rows, batch_id, root, bucket_count)
    if state.states:
        merged = (state.known("seen", SEEN_SCHEMA).unionByName(rows)
                  .groupBy("run_id", "vehicle_id", "time_step").agg(F.max("risk").alias("risk")))
        seen = state.renew("seen", SEEN_SCHEMA, merged)
        state.renew("alarms", ALARMS_SCHEMA, alarm_log(seen, cuts, hot_rows))
        state.commit()
    rows.unpersist()


def start_risk_alarms(spark: SparkSession, source: str, root: str, cuts: DataFrame, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Starts the stream over Parquet risk scores at ``source``; ``cuts`` has each run's alarm threshold (run_id, threshold)."""
    reader = spark.readStream.schema(RISK_SCORES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(lambda df, bid: update_alarms(df, bid, root, cuts))
              .option("checkpointLocation", f"{root}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_alarms(spark: SparkSession, root: str) -> DataFrame:
    """The alarm log as of the last completed batch."""
    return stored(spark, root, "alarms", ALARMS_SCHEMA)


def risk_alarms(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Runs the stream over the stored risk scores, with each run's tuned threshold; returns the alarm log.

    All alarms depend on the thresholds, so other thresholds start a new log.
    """
    known = sorted(tuple(r) for r in thresholds(scored(spark, source_dir)).select("run_id", "threshold").collect())   # one row per run
    tag = hashlib.sha1(repr(known).encode()).hexdigest()[:12]
    source, root = followed_source(spark, source_dir, "risk_scores", f"{store or store_dir(spark, source_dir)}/risk_alarms/{tag}")
    start_risk_alarms(spark, source, root, spark.createDataFrame(known, "run_id string, threshold double")).awaitTermination()
    return current_alarms(spark, root)
