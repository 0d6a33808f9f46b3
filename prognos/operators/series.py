"""Per-truck time-series features: rolling statistics, step changes, totals.

Rows of a truck are ordered by time and then by tie-break columns.  A rolling
statistic covers the row and the ``n - 1`` rows before it and is NULL unless all
``n`` rows exist and hold a value; a delta is the change since the previous
row.  Ordinary trucks use one window pass (a single shuffle on the truck key;
every statistic shares it).  Trucks with more than ``hot_rows`` readouts are
numbered by a distributed sort, cut into blocks of ``block_rows`` consecutive
readouts, and each block also receives the last ``n - 1`` rows of the block
before it, so frames that cross a block edge are still complete and no truck
sits in a single task.

Window expressions are handed to Spark as SQL text in one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.operators.ordering import TASK_ROWS, dealt, distributed_positions, hot_groups, positions, resolve_hot_rows, split_hot, tasks_for
from prognos.spec import DEFAULT_SPEC, PanelSpec


@dataclass(frozen=True)
class Key:
    """One sort key."""

    column: str
    descending: bool = False
    nulls_first: bool = True

    def sql(self) -> str:
        return f"`{self.column}` {'DESC' if self.descending else 'ASC'} NULLS {'FIRST' if self.nulls_first else 'LAST'}"

    def col(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


@dataclass(frozen=True)
class Rolling:
    """Which statistics to derive for one column."""

    column: str
    mean: bool = True
    std: bool = True
    delta: bool = True


def _stat_columns(items: list[Rolling]) -> list[str]:
    names = [f"{r.column}_rolling_mean" for r in items if r.mean]
    names += [f"{r.column}_rolling_std" for r in items if r.std]
    names += [f"{r.column}_delta" for r in items if r.delta]
    return names


def _stat_sql(items: list[Rolling], partition: str, order: str, n: int) -> dict[str, str]:
    frame = f"(PARTITION BY {partition} ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    ordered = f"(PARTITION BY {partition} ORDER BY {order})"
    out: dict[str, str] = {}
    for r in items:
        c = f"`{r.column}`"
        full = f"count({c}) OVER {frame} = {n}"
        if r.mean:
            out[f"{r.column}_rolling_mean"] = f"CASE WHEN {full} THEN avg({c}) OVER {frame} END"
        if r.std:
            out[f"{r.column}_rolling_std"] = f"CASE WHEN {full} THEN stddev_samp({c}) OVER {frame} END"
        if r.delta:
            out[f"{r.column}_delta"] = f"{c} - lag({c}, 1) OVER {ordered}"
    return out


def rolling_frame(df: DataFrame, items: list[Rolling], order: list[Key], n: int = 5,
                  entity: str = DEFAULT_SPEC.entity, time: str = DEFAULT_SPEC.time,
                  totals: bool = False, keep: list[str] | None = None,
                  hot_rows: int | None = None, block_rows: int | None = None,
                  hot: list[tuple] | None = None, last_only: bool = False, last_per_time: bool = False) -> DataFrame:
    """Adds rolling mean/std and delta columns per ``items``; optionally the truck totals.

    ``order`` lists the sort keys after the entity (time first, then tie-breaks).
    ``keep`` chooses the input columns carried to the output (all by default).
    Totals are ``readout_count`` (rows with a time) and ``mean_time_step``.
    ``last_only`` returns just the last row of each entity in ``order``, ``last_per_time`` that of each entity and time.
    """
    keep = list(df.columns) if keep is None else keep
    stat_names = _stat_columns(items)
    total_names = ["readout_count", "mean_time_step"] if totals else []
    keys = hot_groups(df, [entity], hot_rows, wide=True) if hot is None else hot
    normal, hot_part = split_hot(df, [entity], keys)
    if hot_part is not None:                           # else the rows come as the median fill has dealt them
        normal = dealt(normal, [entity])

    part = f"`{entity}`"
    by = ", ".join(k.sql() for k in order)
    exprs = _stat_sql(items, part, by, n)
    tot = {"readout_count": f"count(`{time}`) OVER (PARTITION BY {part})",
           "mean_time_step": f"avg(`{time}`) OVER (PARTITION BY {part})"}
    out = normal.selectExpr(*[f"`{c}`" for c in keep], *[f"{exprs[s]} AS `{s}`" for s in stat_names],
                            *[f"{tot[t]} AS `{t}`" for t in total_names],
                            *([f"lead(struct(`{time}`), 1) OVER (PARTITION BY {part} ORDER BY {by}) AS `_next`"] if last_only or last_per_time else []))
    if last_only or last_per_time:
        ended = F.col("_next").isNull()
        out = out.filter(ended if last_only else ended | ~F.col("_next")[time].eqNullSafe(F.col(time))).drop("_next")
    if hot_part is None:
        return out

    # Several blocks per task, so that tasks get about equally many rows.
    b = block_rows or min(resolve_hot_rows(df.sparkSession, hot_rows, wide=True), TASK_ROWS // 4)
    hot_part = hot_part.persist(StorageLevel.DISK_ONLY)        # it is counted, sampled and sorted
    tasks = tasks_for(hot_part)
    numbered = distributed_positions(hot_part, [entity], [k.col() for k in order], position="_pos", tasks=tasks)
    hot_part.unpersist()
    numbered = numbered.withColumn("_block", F.floor(F.col("_pos") / b)).withColumn("_halo", F.lit(False))
    halo = (numbered.filter(F.col("_pos") % b >= b - (n - 1))
            .withColumn("_block", F.col("_block") + 1).withColumn("_halo", F.lit(True)))
    framed = numbered.unionByName(halo).repartition(2 * tasks, entity, "_block")
    h_exprs = _stat_sql(items, f"{part}, `_block`", "`_pos`", n)
    hot_out = framed.selectExpr(*[f"`{c}`" for c in keep], "`_halo`", "`_pos`",
                                *[f"{h_exprs[s]} AS `{s}`" for s in stat_names]).filter(~F.col("_halo")).drop("_halo")
    if last_only or last_per_time:
        lasts = numbered.groupBy(entity, *([] if last_only else [time])).agg(F.max("_pos").alias("_pos"))
        hot_out = hot_out.join(lasts, [entity, "_pos"], "left_semi")
    if totals:
        agg = (numbered.groupBy(entity)
               .agg(F.count(time).alias("readout_count"), F.avg(time).alias("mean_time_step")))
        # One row per hot truck: bounded by rows / hot_rows.
        hot_out = hot_out.join(F.broadcast(agg), entity, "left")
    return out.unionByName(hot_out.select(*keep, *stat_names, *total_names))


def raw_order(spec: PanelSpec = DEFAULT_SPEC) -> list[Key]:
    """Time, then every sensor in file order, ascending, NULL first."""
    return [Key(spec.time)] + [Key(c) for c in spec.sensors]


def counter_windows(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, n: int = 5, mean: bool = True,
                    std: bool = True, delta: bool = True, hot_rows: int | None = None,
                    hot: list[tuple] | None = None) -> DataFrame:
    """Rolling mean / std / delta of the eight counters on rows as given (no fill)."""
    items = [Rolling(c, mean, std, delta) for c in spec.counters]
    return rolling_frame(df, items, raw_order(spec), n, spec.entity, spec.time,
                         keep=[spec.entity, spec.time], hot_rows=hot_rows, hot=hot)


def rolling_mean(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, n: int = 5, **kw) -> DataFrame:
    return counter_windows(df, spec, n, mean=True, std=False, delta=False, **kw)


def rolling_std(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, n: int = 5, **kw) -> DataFrame:
    return counter_windows(df, spec, n, mean=False, std=True, delta=False, **kw)


def counter_delta(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, **kw) -> DataFrame:
    return counter_windows(df, spec, 5, mean=False, std=False, delta=True, **kw)


def counter_features(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC, n: int = 5,
                     keep: list[str] | None = None, hot_rows: int | None = None,
                     hot: list[tuple] | None = None) -> DataFrame:
    """Rolling mean, rolling std and delta per counter, plus readout count and mean time."""
    items = [Rolling(c) for c in spec.counters]
    keep = [spec.entity, spec.time] if keep is None else keep
    return rolling_frame(clean, items, raw_order(spec), n, spec.entity, spec.time, totals=True,
                         keep=keep, hot_rows=hot_rows, hot=hot)


def readout_count(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with a time per truck, repeats included (partial aggregation)."""
    return df.groupBy(spec.entity).agg(F.count(spec.time).alias("readout_count"))


def mean_time_step(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean readout time per truck, repeats included."""
    return df.groupBy(spec.entity).agg(F.avg(spec.time).alias("mean_time_step"))


def order_series(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, hot_rows: int | None = None,
                 hot: list[tuple] | None = None) -> DataFrame:
    """0-based readout number of each row in its truck's time order."""
    numbered = positions(df.select(spec.entity, spec.time), [spec.entity], [F.col(spec.time)],
                         position="readout_no", hot_rows=hot_rows, hot=hot)
    return numbered.select(spec.entity, spec.time, F.col("readout_no").cast("int").alias("readout_no"))
