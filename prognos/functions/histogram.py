"""Histogram shape expressions over bin columns, as Spark SQL expression text.

A histogram is a list of bin columns ``v[0..n-1]`` whose suffix is the bin index.
The shape helpers expect bins already zero-filled and the histogram's divisor
(its total, or 1 when the total is 0) as a column, so each total is computed
once per row instead of once per bin; see ``prognos.operators.histograms``.
Expressions are returned as SQL text so a wide projection is handed to Spark
in one call (``selectExpr``); they compile to native code like any column.
"""

from __future__ import annotations

# Share given to an empty bin when taking logs, so 0 * ln 0 contributes ~0.
ENTROPY_EPS = 1e-12


def q(name: str) -> str:
    """A quoted column reference."""
    return f"`{name}`"


def zeroed(c: str) -> str:
    """The bin as double with NULL and NaN as 0."""
    v = f"CAST({q(c)} AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN 0.0 ELSE coalesce({v}, 0.0) END"


def pack(cols: list[str]) -> str:
    """The raw bins as one array, NaN turned to NULL and NULL elements kept."""
    items = [f"CASE WHEN isnan(CAST({q(c)} AS DOUBLE)) THEN CAST(NULL AS DOUBLE) ELSE CAST({q(c)} AS DOUBLE) END"
             for c in cols]
    return f"array({', '.join(items)})"


def total(cols: list[str]) -> str:
    """Sum of zero-filled bins (may be 0)."""
    return "(" + " + ".join(q(c) for c in cols) + ")"


def divisor(total_col: str) -> str:
    """The total, or 1 when the total is 0."""
    return f"CASE WHEN {q(total_col)} = 0 THEN 1.0 ELSE {q(total_col)} END"


def shares(cols: list[str], d: str) -> str:
    """Array of bin / divisor; an empty histogram gives zeros, never renormalised."""
    return "array(" + ", ".join(f"{q(c)} / {q(d)}" for c in cols) + ")"


def mean_index(cols: list[str], d: str) -> str:
    """Count-weighted mean bin position: sum(i * v[i]) / divisor."""
    return "((" + " + ".join(f"{q(c)} * {float(i)}" for i, c in enumerate(cols)) + f") / {q(d)})"


def entropy(cols: list[str], d: str, eps: float = ENTROPY_EPS) -> str:
    """-sum(p ln p) in nats over shares p = v / divisor, each zero share replaced by ``eps``."""
    terms = []
    for c in cols:
        p = f"({q(c)} / {q(d)})"
        share = f"(CASE WHEN {p} = 0 THEN {eps!r} ELSE {p} END)"
        terms.append(f"{share} * ln({share})")
    return "(-(" + " + ".join(terms) + "))"


def max_bin(cols: list[str]) -> str:
    """0-based position of the first bin holding the largest value."""
    arr = "array(" + ", ".join(q(c) for c in cols) + ")"
    return f"CAST(array_position({arr}, array_max({arr})) - 1 AS BIGINT)"
