"""Calibrated risk: scores corrected so that they match the failure rates seen on validation trucks."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.session import checkpoint_dir


def calibrate_risk(scored: DataFrame) -> DataFrame:
    """(run_id, risk, readouts, failures, calibrated_risk): each test score of a run with its outcomes and corrected value.

    The correction is the never-falling least-squares fit to the run's validation
    labels, linear between validation scores and constant beyond them.  It is
    fitted on one row per distinct score.  Runs without validation rows and
    NULL scores are left out.
    """
    checkpoint_dir(scored.sparkSession)
    counts = scored.filter(F.col("risk").isNotNull()).groupBy("run_id", "split", "risk").agg(
        F.count(F.lit(1)).alias("readouts"), F.count_if(F.col("label") == 1).alias("failures")).checkpoint()
    val = counts.filter(F.col("split") == "validation").select(
        "run_id", "risk", "readouts", (F.col("failures") / F.col("readouts")).alias("rate"))
    test = counts.filter(F.col("split") == "test").select("run_id", "risk", "readouts", "failures")
    fit = IsotonicRegression(featuresCol="risk", labelCol="rate", weightCol="readouts", predictionCol="calibrated_risk")
    runs = [r["run_id"] for r in val.select("run_id").distinct().collect()]       # one per model run
    parts = [fit.fit(val.filter(F.col("run_id") == run)).transform(test.filter(F.col("run_id") == run)) for run in runs]
    return reduce(DataFrame.unionByName, parts, test.limit(0).withColumn("calibrated_risk", F.lit(0.0)))
