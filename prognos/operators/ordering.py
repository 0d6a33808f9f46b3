"""Exact positions and running totals within groups, safe for skewed groups.

A window ``partitionBy(g).orderBy(o)`` evaluates each group in one task, which
is fine for ordinary groups but not for a group holding a large share of all
rows (a test-rig truck, a single model run).  ``positions`` therefore splits
the work: groups up to ``hot_rows`` rows use the plain window (one shuffle);
larger groups go through a global range-partitioned sort, where Spark samples
the full sort key so a hot group spans many partitions.  Each partition numbers
its rows locally and a small table of per-partition totals supplies the
offsets.  The sorted rows are checkpointed so the partition assignment that the
offsets describe is fixed even if an executor is lost and a stage recomputed.

The group keys must not be NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos.session import checkpoint_dir

# Groups with more rows than this are handled by the distributed path, unless the
# session sets ``spark.prognos.hot.rows``.
DEFAULT_HOT_ROWS = 1_000_000
HOT_ROWS_CONF = "spark.prognos.hot.rows"
# The same for windows over wide rows, where one task would sort all columns of a group.
WIDE_HOT_ROWS = 100_000
# Wide rows that one task sorts, about.
TASK_ROWS = 50_000
# Stands for the keys of a table that holds nothing but hot groups.
ALL_HOT: list[tuple] = [("all",)]

_PART, _SEQ, _LOCAL = "_pg_part", "_pg_seq", "_pg_local"


def resolve_hot_rows(spark, hot_rows: int | None, wide: bool = False) -> int:
    """``hot_rows`` if given, else the session setting, else the default, which is lower for ``wide`` rows."""
    if hot_rows is not None:
        return int(hot_rows)
    return int(spark.conf.get(HOT_ROWS_CONF, str(WIDE_HOT_ROWS if wide else DEFAULT_HOT_ROWS)))


def hot_groups(df: DataFrame, group_cols: list[str], hot_rows: int | None = None, wide: bool = False) -> list[tuple]:
    """Keys of the groups with more than ``hot_rows`` rows.

    At most ``rows / hot_rows`` keys can qualify, so the list is small by
    construction and safe to bring to the driver and broadcast.
    """
    hot_rows = resolve_hot_rows(df.sparkSession, hot_rows, wide)
    counted = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > hot_rows)
    return [tuple(r[c] for c in group_cols) for r in counted.select(*group_cols).collect()]


def tasks_for(df: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """Number of tasks, a power of two, that keeps each one's sort of ``df``'s wide rows small."""
    return 1 << max(0, -(-df.count() // task_rows) - 1).bit_length()


def dealt(df: DataFrame, group_cols: list[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` shuffled by group for windows over wide rows, in as many partitions as keep a task's sort small.

    More rows make more tasks, not larger ones, whatever the session's number of shuffle partitions.  Input for one task stays as it is.
    """
    tasks = tasks_for(df, task_rows)
    return df if tasks == 1 else df.repartition(tasks, *group_cols)


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` stored in the checkpoint folder, for reduced inputs that several steps read."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def keys_frame(df: DataFrame, group_cols: list[str], keys: list[tuple]) -> DataFrame:
    """The given group keys as a DataFrame typed like ``df``'s columns."""
    fields = [df.schema[c] for c in group_cols]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])
    return df.sparkSession.createDataFrame(keys, schema)


def split_hot(df: DataFrame, group_cols: list[str], keys: list[tuple]) -> tuple[DataFrame, DataFrame | None]:
    """(rows of ordinary groups, rows of hot groups or None when there are none)."""
    if not keys:
        return df, None
    if keys is ALL_HOT:
        return df.filter(F.lit(False)), df
    hot = F.broadcast(keys_frame(df, group_cols, keys))
    return df.join(hot, group_cols, "left_anti"), df.join(hot, group_cols, "left_semi")


def distributed_positions(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                          position: str = "pos", sums: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """0-based position and inclusive running sums within each group, no group in one task.

    ``tasks`` share the sort if given, else as many as the session has shuffle partitions.
    """
    checkpoint_dir(df.sparkSession)
    keys = [*[F.col(c) for c in group_cols], *order_cols]
    in_order = df.orderBy(*keys) if tasks is None else df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    keyed = (
        in_order
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = keyed
    if sums:
        local_w = Window.partitionBy(_PART, *group_cols).orderBy(_SEQ)
        upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = keyed.withColumn(_LOCAL, F.row_number().over(local_w) - 1)
    for s in sums:
        local = local.withColumn(f"_pg_cum_{s}", F.sum(s).over(upto))

    # One row per (partition, group); a partition starts at most one group that
    # began in an earlier partition, so only that many offsets are non-zero.
    per_part = keyed.groupBy(_PART, *group_cols).agg(
        F.count(F.lit(1)).alias("_pg_n"), F.min(_SEQ).alias("_pg_first"), *[F.sum(s).alias(f"_pg_t_{s}") for s in sums]
    )
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART, *group_cols,
        F.sum("_pg_n").over(before).alias("_pg_off"),
        *[F.sum(f"_pg_t_{s}").over(before).alias(f"_pg_off_{s}") for s in sums],
        F.col("_pg_first"),
    )
    if sums:
        offsets = offsets.filter(F.col("_pg_off").isNotNull())
    else:                                              # numbers rise by one within a partition, so no row is shuffled again
        local = keyed.withColumn(_LOCAL, F.col(_SEQ))
    first = F.lit(0) if sums else F.col("_pg_first")
    joined = local.join(F.broadcast(offsets), [_PART, *group_cols], "left")
    out = joined.withColumn(position, (F.col(_LOCAL) - first + F.coalesce(F.col("_pg_off"), F.lit(0))).cast("bigint"))
    for s in sums:
        out = out.withColumn(f"{s}_cum", F.col(f"_pg_cum_{s}") + F.coalesce(F.col(f"_pg_off_{s}"), F.lit(0)))
    helper = [_PART, _SEQ, _LOCAL, "_pg_off", "_pg_first"] + [f"_pg_cum_{s}" for s in sums] + [f"_pg_off_{s}" for s in sums]
    return out.drop(*helper)


def positions(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], position: str = "pos",
              sums: tuple[str, ...] = (), hot_rows: int | None = None,
              hot: list[tuple] | None = None) -> DataFrame:
    """Adds ``position`` (0-based, bigint) and ``<s>_cum`` running sums in ``order_cols`` order per group.

    Ties in ``order_cols`` take consecutive positions in an unspecified order.
    ``hot`` may pass precomputed hot keys (see ``hot_groups``) to skip detection.
    """
    if not group_cols:
        return distributed_positions(df, [], order_cols, position, sums)
    keys = hot_groups(df, group_cols, hot_rows) if hot is None else hot
    normal, hot_part = split_hot(df, group_cols, keys)
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = normal.withColumn(position, (F.row_number().over(w) - 1).cast("bigint"))
    for s in sums:
        out = out.withColumn(f"{s}_cum", F.sum(s).over(upto))
    if hot_part is not None:
        out = out.unionByName(distributed_positions(hot_part, group_cols, order_cols, position, sums))
    return out


def top_k(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], k: int,
          rank: str = "rank", base: int = 1) -> DataFrame:
    """The first ``k`` rows per group in ``order_cols`` order, with a gap-free rank.

    Planned as a window group limit: each map task keeps its own first ``k`` rows
    per group before the shuffle, so a huge group moves only ``k`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k).withColumn(
        rank, (F.col(rank) - 1 + base).cast("int"))


def first_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], keep: list[str]) -> DataFrame:
    """The first row per group in ``order_cols`` order, as a partial aggregation.

    ``min`` over a struct whose leading fields are the sort keys picks the first
    row; partial aggregation makes this immune to group skew.
    """
    key = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in keep])
    picked = df.groupBy(*group_cols).agg(F.min(key).alias("_first"))
    return picked.select(*group_cols, *[F.col(f"_first.{c}").alias(c) for c in keep])
