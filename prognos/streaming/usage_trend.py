"""Streaming usage trend: each truck's latest usage statistics, kept current as readouts arrive.

Readouts arrive in any order, so a late row can change a truck's median (used
to fill gaps) or its last five readouts.  What these need is kept as a state that
readouts can be added to, so no batch reads the history again:

* ``counts``: how often each truck reported each value, which gives exact medians;
* ``recent``: each truck's readouts at its last five times.

Both and the result (``trend``) are stored by truck bucket.  Each micro-batch adds its
readouts to the buckets it touches, works out their trucks' trends anew and makes all three visible with one
listing, which also records the batch.  A replayed batch is therefore not added twice, and a restarted query
goes on after the last completed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos.operators import quality
from prognos.plans.cleaning import latest_trend
from prognos.session import store_dir
from prognos.sources.tables import READOUTS_SCHEMA, nan_as_null
from prognos.streaming.state import BUCKETS, BatchState, followed_source, stored

TIMES = 5
COUNTS_SCHEMA = "vehicle_id bigint, value double, n bigint"
RECENT_SCHEMA = "vehicle_id bigint, time_step double, value double, n bigint"

RESULT_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.LongType()), T.StructField("time_step", T.DoubleType()),
    T.StructField("usage", T.DoubleType()), T.StructField("rolling_mean", T.DoubleType()),
    T.StructField("rolling_std", T.DoubleType()), T.StructField("delta", T.DoubleType()),
    T.StructField("readouts", T.LongType()),
])


def current_trend(spark: SparkSession, root: str) -> DataFrame:
    """The result table as of the last completed batch."""
    return stored(spark, root, "trend", RESULT_SCHEMA)


def _add_counts(known: DataFrame, rows: DataFrame) -> DataFrame:
    """Value counts with those of new readouts added; missing values count, too, as NULL."""
    new = rows.groupBy("vehicle_id", "value").agg(F.count(F.lit(1)).alias("n"))
    return known.unionByName(new).groupBy("vehicle_id", "value").agg(F.sum("n").alias("n"))


def _add_recent(known: DataFrame, rows: DataFrame) -> DataFrame:
    """The readouts at each truck's last five times, equal ones counted up to five: more can't enter its last five readouts."""
    new = rows.groupBy("vehicle_id", "time_step", "value").agg(F.count(F.lit(1)).alias("n"))
    merged = known.unionByName(new).groupBy("vehicle_id", "time_step", "value").agg(F.least(F.sum("n"), F.lit(TIMES)).alias("n"))
    latest = Window.partitionBy("vehicle_id").orderBy(F.desc("time_step"))
    return merged.withColumn("_t", F.dense_rank().over(latest)).filter(F.col("_t") <= TIMES).drop("_t")


def trends(counts: DataFrame, recent: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Each truck's latest trend from its value counts and its readouts at its last times."""
    medians = quality.counted_medians(counts.filter(F.col("value").isNotNull()), ["vehicle_id"], hot_rows)
    usage = F.coalesce("value", "median").alias("usage")
    last = recent.join(medians, "vehicle_id", "left").select(
        "vehicle_id", "time_step", usage, F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("col")
    return latest_trend(last, TIMES, counts.groupBy("vehicle_id").agg(F.sum("n").alias("readouts")))


def update_batch(batch: DataFrame, batch_id: int, root: str, counter: str = "s171_0", hot_rows: int | None = None,
                 bucket_count: int = BUCKETS) -> None:
    """Adds one micro-batch to the stored state and renews the trends of the buckets it touches; ``bucket_count`` counts for a new state only."""
    rows = nan_as_null(batch.select("vehicle_id", "time_step", F.col(counter).alias("value"))).persist()
    state = BatchState(rows, batch_id, root, bucket_count)
    if state.states:
        counts = state.renew("counts", COUNTS_SCHEMA, _add_counts(state.known("counts", COUNTS_SCHEMA), rows))
        recent = state.renew("recent", RECENT_SCHEMA, _add_recent(state.known("recent", RECENT_SCHEMA), rows))
        state.renew("trend", RESULT_SCHEMA, trends(counts, recent, hot_rows).select(*RESULT_SCHEMA.fieldNames()))
        state.commit()
    rows.unpersist()


def start_usage_trend(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, bucket_count: int = BUCKETS):
    """Starts the stream over parquet readouts at ``source``; state and results live under ``root``."""
    reader = spark.readStream.schema(READOUTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).select("vehicle_id", "time_step", "s171_0")
    writer = (stream.writeStream.foreachBatch(lambda df, bid: update_batch(df, bid, root, bucket_count=bucket_count))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streaming_usage_trend(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Runs the stream over the readouts until all available input is processed; returns the result table."""
    source, root = followed_source(spark, source_dir, "operational_readouts",
                                   f"{store or store_dir(spark, source_dir)}/streaming_usage_trend")
    start_usage_trend(spark, source, root).awaitTermination()
    return current_trend(spark, root)
