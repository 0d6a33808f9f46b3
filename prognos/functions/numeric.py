"""Scalar helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null_sql(c: str, cast: str | None = None) -> str:
    """SQL text: the column (optionally cast) with NaN as NULL."""
    v = f"CAST(`{c}` AS {cast})" if cast else f"`{c}`"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


def missing_sql(c: str, numeric: bool) -> str:
    """SQL text: true when the value is NULL (or NaN, for floating columns)."""
    return f"(`{c}` IS NULL OR isnan(`{c}`))" if numeric else f"(`{c}` IS NULL)"


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 (no error under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (the convention for undefined precision/recall)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))
