"""Data-quality audits and gap filling for the readouts panel.

NULL and NaN are one notion of missing.  Counters are filled with the truck's
exact median over its whole history; histogram bins with 0 (no readings in the
bin).  Keys are never filled: a NULL key is reported by ``assert_complete``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions.numeric import missing_sql, nan_to_null_sql
from prognos.operators.ordering import dealt, distributed_positions, hot_groups, split_hot
from prognos.spec import DEFAULT_SPEC, PanelSpec


def _is_float(df: DataFrame, c: str) -> bool:
    return dict(df.dtypes)[c] in ("double", "float")


def missing_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long table (position, column_name, missing) of NULL-or-NaN counts, one aggregation."""
    wide = df.agg(*[F.expr(f"count_if({missing_sql(c, _is_float(df, c))}) AS `m{i}`") for i, c in enumerate(columns)])
    stacked = "inline(array(" + ", ".join(
        f"named_struct('position', {i}, 'column_name', '{c}', 'missing', `m{i}`)" for i, c in enumerate(columns)) + "))"
    return wide.selectExpr(stacked)


def null_audit(df: DataFrame, top: int = 10) -> DataFrame:
    """Columns with gaps, most gaps first (ties by file position), the first ``top``."""
    counts = missing_counts(df, df.columns).filter(F.col("missing") > 0)
    w = Window.orderBy(F.desc("missing"), F.asc("position"))
    # The input is one row per column of the table: a fixed, tiny size.
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("rank", "column_name", F.col("missing").cast("bigint")))


def duplicate_key_count(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows beyond the first of each key (NULLs compare equal) and keys that repeat. Removes nothing."""
    keys = keys or list(DEFAULT_SPEC.keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("keys"),
    )


def counted_medians(counts: DataFrame, keys: list[str], hot_rows: int | None = None, hot: list[tuple] | None = None) -> DataFrame:
    """(``keys``, median) from value counts (``keys``, value, n): exact, and counts of parts of the data can simply be added up.

    A value that repeats a million times is one row.  For a group with very many distinct values, running counts in
    value order locate the one or two middle ranks, averaged the way Spark's ``median`` interpolates.
    """
    found = hot_groups(counts, keys, hot_rows) if hot is None else hot
    normal, large = split_hot(counts, keys, found)
    out = normal.groupBy(*keys).agg(F.expr("percentile(value, 0.5D, n)").alias("median"))
    return out if large is None else out.unionByName(_located_medians(large, keys))


def _located_medians(counts: DataFrame, keys: list[str]) -> DataFrame:
    ranked = distributed_positions(counts, keys, [F.col("value")], position="_r", sums=("n",))
    sizes = ranked.groupBy(*keys).agg(F.sum("n").alias("size"))
    low, high = F.floor((F.col("size") - 1) / 2), F.floor(F.col("size") / 2)
    mid = ranked.join(sizes, keys).filter((F.col("n_cum") > low) & (F.col("n_cum") - F.col("n") <= high))
    return mid.groupBy(*keys).agg(
        F.when(F.count(F.lit(1)) == 1, F.first("value"))
        .otherwise(F.min("value") * 0.5 + F.max("value") * 0.5).alias("median")
    )


def _median_of_hot(hot_rows_df: DataFrame, entity: str, cols: list[str]) -> DataFrame:
    """Exact per-entity medians for very large entities, without one task per entity."""
    long = hot_rows_df.select(
        entity,
        F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value")) for c in cols])).alias("kv"),
    ).select(entity, "kv.counter", "kv.value").filter(F.col("value").isNotNull())
    counts = long.groupBy(entity, "counter", "value").agg(F.count(F.lit(1)).alias("n"))
    return _located_medians(counts, [entity, "counter"]).groupBy(entity).pivot("counter", cols).agg(F.first("median"))


def impute_group_median(df: DataFrame, entity: str = DEFAULT_SPEC.entity, cols: list[str] | None = None,
                        hot_rows: int | None = None, hot: list[tuple] | None = None) -> DataFrame:
    """Fills each missing value of ``cols`` with the entity's exact median over all its rows.

    Every row counts, repeats and later rows included; an entity that never
    reported a column keeps NULL there.  Columns keep their position.
    """
    cols = list(cols or DEFAULT_SPEC.counters)
    targets = set(cols)
    clean = df.selectExpr(*[f"{nan_to_null_sql(c)} AS `{c}`" if c in targets else f"`{c}`" for c in df.columns])
    keys = hot_groups(clean, [entity], hot_rows, wide=True) if hot is None else hot
    normal, hot_part = split_hot(clean, [entity], keys)
    filled = dealt(normal, [entity]).selectExpr(*[
        f"coalesce(`{c}`, median(`{c}`) OVER (PARTITION BY `{entity}`)) AS `{c}`" if c in targets else f"`{c}`"
        for c in df.columns
    ])
    if hot_part is None:
        return filled
    meds = _median_of_hot(hot_part, entity, cols).selectExpr(f"`{entity}`", *[f"`{c}` AS `_med_{c}`" for c in cols])
    # One row per hot entity: bounded by rows / hot_rows.
    hot_filled = hot_part.join(F.broadcast(meds), entity, "left").selectExpr(*[
        f"coalesce(`{c}`, `_med_{c}`) AS `{c}`" if c in targets else f"`{c}`" for c in df.columns
    ])
    return filled.unionByName(hot_filled)


def impute_zero(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Fills missing values of ``cols`` (histogram bins by default) with 0."""
    targets = set(cols or DEFAULT_SPEC.bins)
    return df.selectExpr(*[
        f"coalesce({nan_to_null_sql(c)}, 0.0) AS `{c}`" if c in targets else f"`{c}`" for c in df.columns
    ])


def clean_readouts(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, hot_rows: int | None = None,
                   hot: list[tuple] | None = None) -> DataFrame:
    """Median-fills the counters per truck and zero-fills the histogram bins."""
    filled = impute_group_median(df, spec.entity, list(spec.counters), hot_rows=hot_rows, hot=hot)
    return impute_zero(filled, list(spec.bins))


def completeness_audit(df: DataFrame, columns: list[str], entity: str = DEFAULT_SPEC.entity) -> DataFrame:
    """Columns still holding NULL or NaN: rows missing and distinct entities among them.

    Two-level aggregation (per entity, then overall) instead of one distinct
    count per column.
    """
    per_entity = df.groupBy(F.col(entity).alias("_entity")).agg(
        *[F.expr(f"count_if({missing_sql(c, _is_float(df, c))}) AS `m{i}`") for i, c in enumerate(columns)]
    )
    overall = per_entity.agg(*[
        F.expr(e) for i, _ in enumerate(columns)
        for e in (f"sum(`m{i}`) AS `t{i}`", f"count_if(`m{i}` > 0 AND `_entity` IS NOT NULL) AS `v{i}`")
    ])
    stacked = "inline(array(" + ", ".join(
        f"named_struct('position', {i}, 'column_name', '{c}', 'missing', CAST(coalesce(`t{i}`, 0) AS BIGINT), "
        f"'vehicles', CAST(`v{i}` AS BIGINT))" for i, c in enumerate(columns)) + "))"
    return overall.selectExpr(stacked).filter(F.col("missing") > 0).select("column_name", "missing", "vehicles")


class IncompleteDataError(ValueError):
    """Raised when a cleaned table still has gaps."""


def assert_complete(audit: DataFrame) -> None:
    """Fails with the offending column names when ``audit`` has any row."""
    rows = audit.collect()
    if rows:
        names = ", ".join(f"{r['column_name']} ({r['missing']} rows)" for r in rows)
        raise IncompleteDataError(f"missing values remain after cleaning: {names}")
