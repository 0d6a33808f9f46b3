"""Histogram operators: packing, shares, mean bin, entropy, fullest bin, drift.

The long-form operators return one row per (readout, histogram) with the
histogram's digits in ``hist``; ``histogram_shape`` adds the shape features to
wide rows, and ``histogram_drift`` the rolling statistics of each mean index.
Bins are zero-filled and each histogram's divisor is computed once per row in
its own projection before the shape expressions use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from prognos.functions import histogram as H
from prognos.operators.series import Rolling, raw_order, rolling_frame
from prognos.spec import DEFAULT_SPEC, PanelSpec


def _div_col(g: str) -> str:
    return f"_hist_d_{g}"


def _tot_col(g: str) -> str:
    return f"_hist_t_{g}"


def with_divisors(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Bins zero-filled in place, plus ``_hist_t_<g>`` totals and ``_hist_d_<g>`` divisors."""
    bins = set(spec.bins)
    zero = df.selectExpr(*[f"{H.zeroed(c)} AS `{c}`" if c in bins else f"`{c}`" for c in df.columns])
    tot = zero.selectExpr("*", *[f"{H.total(spec.bin_columns(g))} AS `{_tot_col(g)}`" for g in spec.histograms])
    return tot.selectExpr("*", *[f"{H.divisor(_tot_col(g))} AS `{_div_col(g)}`" for g in spec.histograms])


def _long(df: DataFrame, spec: PanelSpec, build, fields: list[str], prepare: bool = True) -> DataFrame:
    """One row per (row, histogram) with the fields produced by ``build(group, cols)`` (SQL text)."""
    src = with_divisors(df.select(spec.entity, spec.time, *spec.bins), spec) if prepare else df
    per_group = []
    for g in spec.histograms:
        values = build(g, spec.bin_columns(g))
        name = g[1:] if g.startswith("s") else g
        per_group.append("named_struct('hist', '" + name + "', "
                         + ", ".join(f"'{f}', {v}" for v, f in zip(values, fields)) + ")")
    return src.selectExpr(f"`{spec.entity}`", f"`{spec.time}`", f"inline(array({', '.join(per_group)}))")


def histogram_pack(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Bins of each histogram as an array in numeric suffix order, NULL elements kept."""
    return _long(df, spec, lambda g, cols: [H.pack(cols)], ["bins"], prepare=False)


def histogram_normalize(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw total and shares of each histogram (an empty histogram keeps zero shares)."""
    return _long(df, spec, lambda g, cols: [f"`{_tot_col(g)}`", H.shares(cols, _div_col(g))], ["total", "p"])


def histogram_mean_index(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return _long(df, spec, lambda g, cols: [H.mean_index(cols, _div_col(g))], ["mean_index"])


def histogram_entropy(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, eps: float = H.ENTROPY_EPS) -> DataFrame:
    return _long(df, spec, lambda g, cols: [H.entropy(cols, _div_col(g), eps)], ["entropy"])


def histogram_max_bin(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return _long(df, spec, lambda g, cols: [H.max_bin(cols)], ["max_bin"])


def shape_names(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    """Mean index, entropy and max bin column names, kind by kind."""
    return [f"{g}_{kind}" for kind in ("mean_index", "entropy", "max_bin") for g in spec.histograms]


def histogram_shape(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds the 18 shape columns to the rows (bins come back zero-filled)."""
    prepared = with_divisors(df, spec)
    exprs = {}
    for g in spec.histograms:
        cols, d = spec.bin_columns(g), _div_col(g)
        exprs[f"{g}_mean_index"] = H.mean_index(cols, d)
        exprs[f"{g}_entropy"] = H.entropy(cols, d)
        exprs[f"{g}_max_bin"] = H.max_bin(cols)
    return prepared.selectExpr(*[f"`{c}`" for c in df.columns], *[f"{exprs[n]} AS `{n}`" for n in shape_names(spec)])


def with_mean_index(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    prepared = with_divisors(df, spec)
    return prepared.selectExpr(*[f"`{c}`" for c in df.columns], *[
        f"{H.mean_index(spec.bin_columns(g), _div_col(g))} AS `{g}_mean_index`" for g in spec.histograms])


def histogram_drift(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC, n: int = 5,
                    keep: list[str] | None = None, hot_rows: int | None = None,
                    hot: list[tuple] | None = None) -> DataFrame:
    """Rolling mean, rolling std and delta of each histogram's mean index per truck."""
    items = [Rolling(f"{g}_mean_index") for g in spec.histograms]
    keep = [spec.entity, spec.time] if keep is None else keep
    return rolling_frame(with_mean_index(clean, spec), items, raw_order(spec), n, spec.entity, spec.time,
                         keep=keep, hot_rows=hot_rows, hot=hot)
