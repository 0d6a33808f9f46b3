"""Comparison of two groups of trucks, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.operators.ordering import positions
from prognos.session import checkpoint_dir


def input_drift(latest: DataFrame, trained: DataFrame, features: list[str]) -> DataFrame:
    """Missing shares and largest distance between the distributions of trained and unseen trucks, per feature.

    ``latest`` has one row per truck; ``trained`` lists the trucks that the model learned from.  The distance is that of
    Kolmogorov and Smirnov: the largest difference between the shares of values up to any number.
    """
    checkpoint_dir(latest.sparkSession)
    known = trained.select("vehicle_id", F.lit(1).alias("_known")).distinct()
    cells = "inline(array(" + ", ".join(f"named_struct('feature', '{c}', 'value', round(CAST(`{c}` AS DOUBLE), 6) + 0D)" for c in features) + "))"
    long = latest.join(known, "vehicle_id", "left").selectExpr("_known IS NOT NULL AS trained", cells)
    old, new = (F.count_if(c).cast("bigint") for c in (F.col("trained"), ~F.col("trained")))
    points = long.groupBy("feature", "value").agg(old.alias("old"), new.alias("new")).checkpoint()
    has = F.col("value").isNotNull()
    totals = points.groupBy("feature").agg(
        *[F.sum(F.when(has, F.col(c)).otherwise(0)).alias(f"{c}_n") for c in ("old", "new")],
        F.try_divide(F.sum(F.when(~has, F.col("old")).otherwise(0)), F.sum("old")).alias("trained_missing"),
        F.try_divide(F.sum(F.when(~has, F.col("new")).otherwise(0)), F.sum("new")).alias("unseen_missing"))
    run = positions(points.filter(has), ["feature"], [F.col("value")], position="_p", sums=("old", "new"))
    gap = F.abs(F.try_divide("old_cum", "old_n") - F.try_divide("new_cum", "new_n"))
    distance = run.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(gap).alias("distance"))     # totals: one row per feature
    every = latest.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return every.join(totals, "feature", "left").join(distance, "feature", "left").select(
        "feature", "trained_missing", "unseen_missing", "distance")
