"""Labels, stratified folds and split membership.

Each truck carries one binary outcome; its readouts inherit it through an inner
join, so unlabelled trucks drop out and a repeated label row repeats readouts.
Trucks are dealt round-robin into folds after sorting by label, which gives
every fold the same class mix and keeps all of a truck's readouts in one fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.functions.numeric import ratio
from prognos.operators.ordering import distributed_positions
from prognos.spec import DEFAULT_SPEC, PanelSpec

SPLITS = ("train", "validation", "test")


def attach_labels(readouts: DataFrame, labels: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Inner equi-join of readouts with their truck's label rows (repeats multiply)."""
    return readouts.join(labels, spec.entity, "inner")


def truck_labels(labels: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One label per truck: the largest of its label rows (repeated rows are copies)."""
    return labels.groupBy(spec.entity).agg(F.max(spec.label).alias(spec.label))


def observed_trucks(readouts: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct trucks with readouts, with their readout count (partial aggregation)."""
    return readouts.groupBy(spec.entity).agg(F.count(F.lit(1)).alias("readouts"))


def entity_labels(readouts: DataFrame, labels: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled trucks that have readouts, once each, with their label."""
    seen = observed_trucks(readouts, spec).select(spec.entity)
    return truck_labels(labels, spec).join(seen, spec.entity, "left_semi")


def label_coverage(readouts: DataFrame, labels: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """How readouts and label rows match, counted over distinct trucks."""
    seen = observed_trucks(readouts, spec)
    lab = labels.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.max(spec.label).alias("label"),
        (F.min(spec.label) != F.max(spec.label)).alias("d1"),
        (F.min(spec.study_length) != F.max(spec.study_length)).alias("d2"),
    )
    both = seen.join(lab, spec.entity, "full_outer")
    has_r, has_l = F.col("readouts").isNotNull(), F.col("label_rows").isNotNull()
    return both.agg(
        F.count_if(has_r & has_l).cast("bigint").alias("matched"),
        F.count_if(has_r & ~has_l).cast("bigint").alias("unlabelled"),
        F.count_if(~has_r & has_l).cast("bigint").alias("unobserved"),
        F.coalesce(F.sum(F.col("label_rows") - 1), F.lit(0)).cast("bigint").alias("repeated_label_rows"),
        F.count_if(has_l & (F.coalesce(F.col("d1"), F.lit(False)) | F.coalesce(F.col("d2"), F.lit(False)))).cast("bigint").alias("conflicting"),
        F.coalesce(F.sum(F.when(has_r & ~has_l, F.col("readouts"))), F.lit(0)).cast("bigint").alias("dropped_readouts"),
        F.count_if(has_r & has_l & (F.col("label") == 1)).cast("bigint").alias("positive_trucks"),
    )


def stratified_folds(trucks: DataFrame, k: int = 10, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Deals trucks sorted by (label, id) round-robin into ``k`` folds.

    The global position comes from a distributed sort, so the deal never needs
    all trucks in one task.
    """
    ranked = distributed_positions(trucks.select(spec.entity, spec.label), [],
                                   [F.col(spec.label).asc(), F.col(spec.entity).asc()], position="_i")
    return ranked.select(spec.entity, F.col(spec.label).cast("int").alias(spec.label),
                         (F.col("_i") % k).cast("int").alias("fold"))


def fold_splits(folds: DataFrame, train: int = 7, validation: int = 2, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Folds [0, train) are train, the next ``validation`` folds validation, the rest test."""
    split = (F.when(F.col("fold") < train, F.lit("train"))
             .when(F.col("fold") < train + validation, F.lit("validation"))
             .otherwise(F.lit("test")))
    return folds.select(spec.entity, F.col("fold").cast("int").alias("fold"), split.alias("split"))


def holdout(readouts: DataFrame, labels: DataFrame, k: int = 10, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(vehicle_id, fold, split) of every labelled truck with readouts."""
    return fold_splits(stratified_folds(entity_labels(readouts, labels, spec), k, spec), spec=spec)


def labelled_with_split(readouts: DataFrame, labels: DataFrame, splits: DataFrame,
                        spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled readouts with their truck's split column."""
    return attach_labels(readouts, labels, spec).join(splits.select(spec.entity, "split"), spec.entity, "inner")


def split_rows(labelled: DataFrame, splits: DataFrame, split: str = "test", spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled rows of the trucks assigned to ``split`` (each as often as it is labelled)."""
    ids = splits.filter(F.col("split") == split).select(spec.entity)
    return labelled.join(ids, spec.entity, "left_semi")


def _rows(weight: str | None, when: Column | None = None) -> Column:
    """Number of rows (for which ``when`` holds); a row stands for as many as its ``weight`` column says."""
    n = F.lit(1) if weight is None else F.col(weight)
    return F.coalesce(F.sum(n if when is None else F.when(when, n)), F.lit(0)).cast("bigint")


def class_counts(labelled_split: DataFrame, spec: PanelSpec = DEFAULT_SPEC, weight: str | None = None) -> DataFrame:
    """Readouts per (split, class); with ``weight``, the rows are trucks and that column holds their readouts."""
    return labelled_split.groupBy("split", spec.label).agg(_rows(weight).alias("readouts"))


def baseline_rates(test_rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, weight: str | None = None) -> DataFrame:
    """All-healthy accuracy and positive base rate over test readouts (NULL when empty); see ``class_counts`` for ``weight``."""
    y = F.col(spec.label)
    counts = test_rows.agg(_rows(weight).alias("readouts"), _rows(weight, y == 0).alias("_healthy"), _rows(weight, y == 1).alias("_repaired"))
    return counts.select("readouts", ratio(F.col("_healthy"), F.col("readouts")).alias("all_healthy_accuracy"),
                         ratio(F.col("_repaired"), F.col("readouts")).alias("base_rate"))


def class_weight(train_rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, weight: str | None = None) -> DataFrame:
    """Negatives, positives and their ratio (NULL without positives) in the train split; see ``class_counts`` for ``weight``."""
    y = F.col(spec.label)
    counts = train_rows.agg(_rows(weight, y == 0).alias("negatives"), _rows(weight, y == 1).alias("positives"))
    return counts.withColumn("weight", ratio(F.col("negatives"), F.col("positives")))
