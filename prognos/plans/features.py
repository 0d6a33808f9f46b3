"""Feature jobs: rolling counter statistics, histogram shapes and drift, the feature table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from prognos.operators import histograms as hist_ops
from prognos.operators import quality, series
from prognos.operators.ordering import ALL_HOT, hot_groups, split_hot
from prognos.operators.series import Rolling, raw_order, rolling_frame
from prognos.plans.sqlparts import CLEAN_READOUTS, ORDER_RAW, RAW_READOUTS
from prognos.sources import stages, tables
from prognos.spec import COUNTERS, DEFAULT_SPEC, HISTOGRAMS, PanelSpec, bin_columns

HIST_NAMES = list(HISTOGRAMS)


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.readouts(spark, source_dir)


def rolling_mean(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Five-readout rolling mean of each counter per truck, on the raw readouts."""
    return series.rolling_mean(_raw(spark, source_dir), hot_rows=hot_rows)


def rolling_std(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Five-readout rolling sample standard deviation of each counter per truck, on the raw readouts."""
    return series.rolling_std(_raw(spark, source_dir), hot_rows=hot_rows)


def counter_delta(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Change of each counter since the truck's previous readout, on the raw readouts."""
    return series.counter_delta(_raw(spark, source_dir), hot_rows=hot_rows)


def _window_sql(source: str, items: list[tuple[str, str]], with_totals: bool = False) -> str:
    """items: (column, kind) with kind in mean/std/delta, emitted in the given order."""
    parts = []
    for c, kind in items:
        if kind == "mean":
            parts.append(f"CASE WHEN count({c}) OVER fr = 5 THEN avg({c}) OVER fr END AS {c}_rolling_mean")
        elif kind == "std":
            parts.append(f"CASE WHEN count({c}) OVER fr = 5 THEN stddev_samp({c}) OVER fr END AS {c}_rolling_std")
        else:
            parts.append(f"{c} - lag({c}) OVER o AS {c}_delta")
    if with_totals:
        parts += ["count(time_step) OVER (PARTITION BY vehicle_id) AS readout_count",
                  "avg(time_step) OVER (PARTITION BY vehicle_id) AS mean_time_step"]
    return (f"SELECT vehicle_id, time_step, {', '.join(parts)} FROM ({source}) src "
            f"WINDOW o AS (PARTITION BY vehicle_id ORDER BY {ORDER_RAW}), "
            f"fr AS (PARTITION BY vehicle_id ORDER BY {ORDER_RAW} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)")


ROLLING_MEAN_SQL = _window_sql(RAW_READOUTS, [(c, "mean") for c in COUNTERS])
ROLLING_STD_SQL = _window_sql(RAW_READOUTS, [(c, "std") for c in COUNTERS])
COUNTER_DELTA_SQL = _window_sql(RAW_READOUTS, [(c, "delta") for c in COUNTERS])


def _from_clean(readouts: DataFrame, build: Callable[[DataFrame, list[tuple]], DataFrame], hot_rows: int | None,
                spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """``build(clean readouts, hot trucks)``; hot trucks go their own way from the start, so all others are shuffled just once."""
    hot = hot_groups(readouts.select(spec.entity), [spec.entity], hot_rows, wide=True)
    ordinary, large = split_hot(readouts, [spec.entity], hot)
    parts = [build(quality.clean_readouts(rows, spec, hot_rows=hot_rows, hot=keys), keys)
             for rows, keys in ((ordinary, []), (large, ALL_HOT)) if rows is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def counter_features(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Rolling mean, deviation and step change per counter, readout count and mean time, on clean readouts."""
    return _from_clean(_raw(spark, source_dir), lambda clean, hot: series.counter_features(clean, hot_rows=hot_rows, hot=hot), hot_rows)


COUNTER_FEATURES_SQL = _window_sql(
    CLEAN_READOUTS, [(c, k) for k in ("mean", "std", "delta") for c in COUNTERS], with_totals=True)


def readout_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readouts per truck, repeats included."""
    return series.readout_count(_raw(spark, source_dir).select("vehicle_id", "time_step"))


READOUT_COUNT_SQL = "SELECT vehicle_id, count(time_step) AS readout_count FROM operational_readouts GROUP BY vehicle_id"


def mean_time_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean readout time per truck."""
    return series.mean_time_step(_raw(spark, source_dir).select("vehicle_id", "time_step"))


MEAN_TIME_STEP_SQL = "SELECT vehicle_id, avg(time_step) AS mean_time_step FROM operational_readouts GROUP BY vehicle_id"


def order_series(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """0-based readout number of every row in its truck's time order."""
    return series.order_series(_raw(spark, source_dir).select("vehicle_id", "time_step"), hot_rows=hot_rows)


ORDER_SERIES_SQL = """
SELECT vehicle_id, time_step, CAST(row_number() OVER (PARTITION BY vehicle_id ORDER BY time_step) - 1 AS INTEGER) AS readout_no
FROM operational_readouts
"""


def histogram_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each histogram's bins as one array per readout, in numeric suffix order."""
    return hist_ops.histogram_pack(_raw(spark, source_dir))


def _zero_bins(source: str) -> str:
    """Readouts with NaN/NULL bins as 0 and each histogram's divisor ``<g>_d``."""
    z = ", ".join(f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0.0) AS {c}"
                  for g in HIST_NAMES for c in bin_columns(g))
    inner = f"SELECT vehicle_id, time_step, {z} FROM ({source}) s0"
    tot = ", ".join(f"({' + '.join(bin_columns(g))}) AS {g}_t" for g in HIST_NAMES)
    mid = f"SELECT *, {tot} FROM ({inner}) s1"
    div = ", ".join(f"CASE WHEN {g}_t = 0 THEN 1.0 ELSE {g}_t END AS {g}_d" for g in HIST_NAMES)
    return f"SELECT *, {div} FROM ({mid}) s2"


def _mean_index_sql(g: str) -> str:
    return "(" + " + ".join(f"{c} * {i}" for i, c in enumerate(bin_columns(g))) + f") / {g}_d"


def _entropy_sql(g: str) -> str:
    terms = [f"(CASE WHEN {c} / {g}_d = 0 THEN 1e-12 ELSE {c} / {g}_d END)" for c in bin_columns(g)]
    return "-(" + " + ".join(f"{t} * ln({t})" for t in terms) + ")"


def _max_bin_sql(g: str) -> str:
    arr = "[" + ", ".join(bin_columns(g)) + "]"
    return f"CAST(list_position({arr}, list_max({arr})) - 1 AS BIGINT)"


def _hist_sql(per_group, source: str = "operational_readouts") -> str:
    base = _zero_bins(source)
    return " UNION ALL ".join(
        f"SELECT vehicle_id, time_step, '{g[1:]}' AS hist, {per_group(g)} FROM ({base}) b" for g in HIST_NAMES)


HISTOGRAM_PACK_SQL = " UNION ALL ".join(
    f"SELECT vehicle_id, time_step, '{g[1:]}' AS hist, ["
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" for c in bin_columns(g))
    + "] AS bins FROM operational_readouts" for g in HIST_NAMES)


def histogram_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each histogram's raw total and its shares of it."""
    return hist_ops.histogram_normalize(_raw(spark, source_dir))


HISTOGRAM_NORMALIZE_SQL = _hist_sql(
    lambda g: f"{g}_t AS total, [" + ", ".join(f"{c} / {g}_d" for c in bin_columns(g)) + "] AS p")


def histogram_mean_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count-weighted mean bin position of each histogram per readout."""
    return hist_ops.histogram_mean_index(_raw(spark, source_dir))


HISTOGRAM_MEAN_INDEX_SQL = _hist_sql(lambda g: f"{_mean_index_sql(g)} AS mean_index")


def histogram_entropy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shannon entropy (nats) of each histogram's shares per readout."""
    return hist_ops.histogram_entropy(_raw(spark, source_dir))


HISTOGRAM_ENTROPY_SQL = _hist_sql(lambda g: f"{_entropy_sql(g)} AS entropy")


def histogram_max_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position of each histogram's fullest bin per readout."""
    return hist_ops.histogram_max_bin(_raw(spark, source_dir))


HISTOGRAM_MAX_BIN_SQL = _hist_sql(lambda g: f"{_max_bin_sql(g)} AS max_bin")


def histogram_drift(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Rolling mean, deviation and step change of each histogram's mean bin index per truck."""
    return _from_clean(_raw(spark, source_dir), lambda clean, hot: hist_ops.histogram_drift(clean, hot_rows=hot_rows, hot=hot), hot_rows)


def _with_divisors(source: str) -> str:
    tot = {g: " + ".join(bin_columns(g)) for g in HIST_NAMES}
    return ("SELECT *, " + ", ".join(f"CASE WHEN {tot[g]} = 0 THEN 1.0 ELSE {tot[g]} END AS {g}_d" for g in HIST_NAMES)
            + f" FROM ({source}) c")


# Clean readouts with every histogram shape column.
_CLEAN_SHAPED = (
    "SELECT *, "
    + ", ".join(f"{_mean_index_sql(g)} AS {g}_mean_index" for g in HIST_NAMES) + ", "
    + ", ".join(f"{_entropy_sql(g)} AS {g}_entropy" for g in HIST_NAMES) + ", "
    + ", ".join(f"{_max_bin_sql(g)} AS {g}_max_bin" for g in HIST_NAMES)
    + f" FROM ({_with_divisors(CLEAN_READOUTS)}) d"
)
HISTOGRAM_DRIFT_SQL = _window_sql(
    _CLEAN_SHAPED, [(f"{g}_mean_index", k) for k in ("mean", "std", "delta") for g in HIST_NAMES])


def histogram_features(spark: SparkSession, source_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Mean bin, entropy and fullest bin of each histogram plus drift of each mean index, on clean readouts."""
    return _from_clean(_raw(spark, source_dir), lambda clean, hot: histogram_feature_columns(clean, hot_rows=hot_rows, hot=hot), hot_rows)


def histogram_feature_columns(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                              hot_rows: int | None = None, hot: list[tuple] | None = None) -> DataFrame:
    """Shape columns and the drift of each mean index, kind by kind."""
    shaped = hist_ops.histogram_shape(clean, spec)
    items = [Rolling(f"{g}_mean_index") for g in spec.histograms]
    return rolling_frame(shaped, items, raw_order(spec), 5, spec.entity, spec.time,
                         keep=[spec.entity, spec.time, *hist_ops.shape_names(spec)], hot_rows=hot_rows, hot=hot)


HISTOGRAM_FEATURES_SQL = (
    "SELECT vehicle_id, time_step, "
    + ", ".join(f"{g}_{k}" for k in ("mean_index", "entropy", "max_bin") for g in HIST_NAMES)
    + ", " + ", ".join(
        f"CASE WHEN count({g}_mean_index) OVER fr = 5 THEN avg({g}_mean_index) OVER fr END AS {g}_mean_index_rolling_mean"
        for g in HIST_NAMES)
    + ", " + ", ".join(
        f"CASE WHEN count({g}_mean_index) OVER fr = 5 THEN stddev_samp({g}_mean_index) OVER fr END AS {g}_mean_index_rolling_std"
        for g in HIST_NAMES)
    + ", " + ", ".join(f"{g}_mean_index - lag({g}_mean_index) OVER o AS {g}_mean_index_delta" for g in HIST_NAMES)
    + f" FROM ({_CLEAN_SHAPED}) src "
    + f"WINDOW o AS (PARTITION BY vehicle_id ORDER BY {ORDER_RAW}), "
    + f"fr AS (PARTITION BY vehicle_id ORDER BY {ORDER_RAW} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"
)


def feature_columns(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    """The 169 columns of the feature table, in stored order."""
    cols = [spec.entity, spec.time, *spec.sensors]
    for c in spec.counters:
        cols += [f"{c}_rolling_mean", f"{c}_rolling_std", f"{c}_delta"]
    cols += ["readout_count", "mean_time_step"]
    for g in spec.histograms:
        cols += [f"{g}_mean_index", f"{g}_entropy", f"{g}_max_bin"]
    for g in spec.histograms:
        cols += [f"{g}_mean_index_rolling_mean", f"{g}_mean_index_rolling_std", f"{g}_mean_index_delta"]
    return cols


def feature_table(readouts: DataFrame, spec: PanelSpec = DEFAULT_SPEC, hot_rows: int | None = None,
                  last_only: bool = False, last_per_time: bool = False) -> DataFrame:
    """Clean readouts plus the 62 derived columns, from one window pass per truck.

    Hot trucks are found once and shared by the median fill and the windows.
    With ``last_only`` just each truck's last readout is returned, with ``last_per_time`` its last one at each time.
    """
    items = [Rolling(c) for c in spec.counters] + [Rolling(f"{g}_mean_index") for g in spec.histograms]
    keep = [spec.entity, spec.time, *spec.sensors, *hist_ops.shape_names(spec)]

    def framed(clean: DataFrame, hot: list[tuple]) -> DataFrame:
        return rolling_frame(hist_ops.histogram_shape(clean, spec), items, raw_order(spec), 5, spec.entity, spec.time, totals=True,
                             keep=keep, hot_rows=hot_rows, hot=hot, last_only=last_only, last_per_time=last_per_time)

    return _from_clean(readouts, framed, hot_rows, spec).select(*feature_columns(spec))


def build_feature_table(spark: SparkSession, source_dir: str, store: str | None = None,
                        hot_rows: int | None = None) -> DataFrame:
    """Cleaning, counter and histogram features end to end; stores and returns the 169-column table."""
    target = f"{stages.current_root(spark, source_dir, store)}/features"
    feats = feature_table(_raw(spark, source_dir), hot_rows=hot_rows)
    stages.table_replace(feats, target, verify=verify_features)
    return stages.table_scan(spark, target)


def verify_features(stored: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Rejects a feature table with a gap left by cleaning, naming the columns.

    Keys and all sensor columns are checked; a counter stays missing only for
    a truck that never reported it, and such a table is not stored.
    """
    quality.assert_complete(quality.completeness_audit(stored, [spec.entity, spec.time, *spec.sensors]))


