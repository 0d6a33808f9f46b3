"""Audit of features for leaking how long a truck was observed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.operators.ordering import positions
from prognos.session import checkpoint_dir
from prognos.spec import DEFAULT_SPEC


def _mean_ranks(cells: DataFrame, column: str, rank: str) -> DataFrame:
    """(feature, ``column``, ``rank``, positives and negatives at and up to the value); equal values share a mean rank."""
    points = cells.groupBy("feature", column).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0).alias("neg"), F.count_if(F.col("label") == 1).alias("pos"))
    run = positions(points, ["feature"], [F.col(column)], position="_p", sums=("n", "neg"))
    return run.withColumn(rank, F.col("n_cum") - (F.col("n") - 1) / 2)


def leak_audit(features: DataFrame, trucks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per feature: trucks, AUC of the truck means against the label, rank correlation with study length.

    ``trucks`` has (vehicle_id, in_study_repair, study_length).  Trucks without a value are
    left out for that feature.  Counts per distinct value are ranked, never single trucks of a hot value.
    """
    checkpoint_dir(features.sparkSession)
    names = [c for c in features.columns if c not in DEFAULT_SPEC.keys]
    means = features.groupBy("vehicle_id").agg(*[F.expr(f"round(avg(`{c}`), 6) AS `{c}`") for c in names])
    cells = "inline(array(" + ", ".join(f"named_struct('feature', '{c}', 'value', `{c}`)" for c in names) + "))"
    long = (means.join(trucks, "vehicle_id").selectExpr("in_study_repair AS label", "study_length", cells)
            .filter(F.col("value").isNotNull())
            .withColumn("value", F.col("value") + F.lit(0.0)).checkpoint())
    by_value = _mean_ranks(long, "value", "_rv").checkpoint()
    by_length = _mean_ranks(long, "study_length", "_rl")
    # A positive wins against all negatives below it and ties count half.
    wins = by_value.groupBy("feature").agg(
        F.sum("n").alias("trucks"),
        F.try_divide(F.sum(F.col("pos") * (F.col("neg_cum") - F.col("neg") / 2)),
                     (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))
    both = (long.groupBy("feature", "value", "study_length").agg(F.count(F.lit(1)).alias("w"))
            .join(by_value.select("feature", "value", "_rv"), ["feature", "value"])
            .join(by_length.select("feature", "study_length", "_rl"), ["feature", "study_length"]))
    # Ranks average (trucks + 1) / 2, so the centred sums stay exact and a constant gives 0.
    a, b = (F.col(r) - (F.col("trucks") + 1) / 2 for r in ("_rv", "_rl"))
    spread = both.join(wins.select("feature", "trucks"), "feature").groupBy("feature").agg(
        F.sum(F.col("w") * a * b).alias("ab"), F.sum(F.col("w") * a * a).alias("aa"), F.sum(F.col("w") * b * b).alias("bb"))
    used = catalog.select("feature", F.lit(True).alias("_used")).distinct()
    every = features.sparkSession.createDataFrame([(c,) for c in names], "feature string")
    return (every.join(wins, "feature", "left").join(spread, "feature", "left").join(used, "feature", "left").select(
        "feature", F.coalesce("trucks", F.lit(0).cast("bigint")).alias("trucks"), "auc",
        F.try_divide("ab", F.sqrt(F.col("aa") * F.col("bb"))).alias("study_correlation"),
        F.coalesce("_used", F.lit(False)).alias("model_input")))
