"""Threshold-free and thresholded evaluation of risk scores.

All operators take a scored table with a ``risk`` column, a 0/1 ``label``
column and grouping columns (a model run and a holdout split, typically), and
count rows, so feeding them one row per truck gives truck-level figures.
Average precision is the step sum over the precision-recall points, not a
trapezoid.  Ratios use ``try_divide`` so an empty class gives NULL, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.functions.numeric import ratio, ratio_or_zero
from prognos.operators.ordering import computed_once, first_per_group, positions

F1_EPS = 1e-9


def scored_rows(scores: DataFrame, truck_labels: DataFrame, entity: str = "vehicle_id",
                label: str = "in_study_repair") -> DataFrame:
    """Distinct score rows joined to their truck's label; unlabelled trucks drop out."""
    return scores.distinct().join(truck_labels.select(entity, F.col(label).alias("label")), entity, "inner")


def _score_points(scored: DataFrame, group_cols: list[str], score: str, label: str) -> DataFrame:
    """Rows, positives and negatives per group and distinct score."""
    y = F.col(label)
    return computed_once(scored.groupBy(*group_cols, F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))


def pr_curve(scored: DataFrame, group_cols: list[str], score: str = "risk", label: str = "label",
             hot_rows: int | None = None) -> DataFrame:
    """Precision and recall at each distinct score used as threshold, per group.

    Rows are first reduced to one per (group, score) with its positive and
    negative counts; running sums in descending score order give tp and fp.
    """
    return _curve(_score_points(scored, group_cols, score, label), group_cols, hot_rows)


def _curve(points: DataFrame, group_cols: list[str], hot_rows: int | None) -> DataFrame:
    cum = positions(points, group_cols, [F.col("threshold").desc()], position="_pt", sums=("pos", "neg"),
                    hot_rows=hot_rows)
    totals = points.groupBy(*group_cols).agg(F.sum("pos").alias("_P"))
    out = cum.join(totals, group_cols, "inner")
    return out.select(
        *group_cols, "threshold",
        F.col("pos_cum").cast("bigint").alias("tp"), F.col("neg_cum").cast("bigint").alias("fp"),
        ratio(F.col("pos_cum"), F.col("pos_cum") + F.col("neg_cum")).alias("precision"),
        ratio(F.col("pos_cum"), F.col("_P")).alias("recall"),
        F.col("pos"),
    )


def average_precision(scored: DataFrame, group_cols: list[str], score: str = "risk", label: str = "label",
                      hot_rows: int | None = None) -> DataFrame:
    """Sum over points of (recall step) x precision; NULL for a group without positives.

    The recall step at a point is its positive count over all positives, so the
    sum is a plain aggregation over the curve.
    """
    points = _score_points(scored, group_cols, score, label)
    ap = _curve(points, group_cols, hot_rows).groupBy(*group_cols).agg(
        F.sum(F.col("pos") * F.col("precision")).alias("_s"), F.sum("pos").alias("_P"))
    sizes = points.groupBy(*group_cols).agg(F.sum("rows").alias("rows"), F.sum("pos").alias("positives"))
    return sizes.join(ap, group_cols, "left").select(
        *group_cols, "rows", "positives", ratio(F.col("_s"), F.col("_P")).alias("average_precision"))


def f1(precision: Column, recall: Column, eps: float = F1_EPS) -> Column:
    return F.lit(2.0) * precision * recall / (precision + recall + F.lit(eps))


def best_f1_threshold(curve: DataFrame, group_cols: list[str]) -> DataFrame:
    """The point with the largest F1 per group (smallest threshold on a tie).

    Groups without positives (NULL recall) have no threshold.
    """
    pts = curve.filter(F.col("recall").isNotNull()).withColumn("f1", f1(F.col("precision"), F.col("recall")))
    return first_per_group(pts, group_cols, [-F.col("f1"), F.col("threshold")],
                           ["threshold", "precision", "recall", "f1"])


def apply_threshold(scored: DataFrame, threshold: float | Column, score: str = "risk") -> DataFrame:
    """prediction = 1 when score >= threshold (equality predicts a failure)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return scored.withColumn("prediction", (F.col(score) >= t).cast("int"))


def confusion(predicted: DataFrame, group_cols: list[str], label: str = "label") -> DataFrame:
    """tp, fp, fn, tn per group."""
    y, p = F.col(label), F.col("prediction")
    return predicted.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
    )


def precision_recall(counts: DataFrame) -> DataFrame:
    """Positive-class precision and recall from confusion counts, 0 when undefined."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumn("precision", ratio_or_zero(tp, tp + fp)).withColumn(
        "recall", ratio_or_zero(tp, tp + fn))


def classification_report(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per class precision/recall/F1/support, accuracy, macro and weighted averages (5 rows per group)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def cls(pos_tp, pos_fp, pos_fn):
        p = ratio_or_zero(pos_tp, pos_tp + pos_fp)
        r = ratio_or_zero(pos_tp, pos_tp + pos_fn)
        return p, r, ratio_or_zero(F.lit(2.0) * p * r, p + r)

    p1, r1, f1_1 = cls(tp, fp, fn)
    p0, r0, f1_0 = cls(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp

    def wavg(a, b):
        return ratio_or_zero(a * s0 + b * s1, n)

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", none, none, ratio_or_zero(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    )
    return counts.select(*group_cols, F.explode(rows).alias("r")).select(
        *group_cols, "r.row_label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support"))


def inspection_value(precision: Column, base_rate: Column) -> list[Column]:
    """Failures per 100 random vs model-guided inspections, and their ratio."""
    return [(base_rate * 100).alias("random_per_100"), (precision * 100).alias("guided_per_100"),
            ratio(precision, base_rate).alias("lift")]


def results_summary(recall: Column, precision: Column, pr_auc: Column, base_rate: Column) -> list[Column]:
    """Headline figures, rounded half to even."""
    return [
        F.bround(recall * 100, 0).cast("int").alias("caught_per_100"),
        F.bround(ratio(precision, base_rate), 1).alias("inspection_lift"),
        F.bround(ratio(pr_auc, base_rate), 1).alias("ranking_lift"),
        F.bround(precision * 100, 0).cast("int").alias("true_alarm_pct"),
    ]
