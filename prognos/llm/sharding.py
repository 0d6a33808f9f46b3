"""Sharding along a Hilbert curve over document metadata.

Several metadata columns are quantised into cells of about equal row counts, the cell
coordinates become a position on a Hilbert curve, and the sorted documents are cut
into runs.  Neighbours on the curve are close in every dimension, so each shard covers
a narrow range of each column and readers can skip shards by any of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos.session import checkpoint_dir

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (rows, dimensions), coordinates below ``2**bits``.

    Goes from the highest bit down: each step undoes the reflection and exchange of axes that
    the curve applies inside the sub-cube (Skilling, 2004), then the bits are read off in Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for d in range(dims):
            inverted = (x[d] & bit) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            out = out << 1 | (x[d] >> level & 1)
    return out


def _text_cuts(df: DataFrame, text: Column, parts: int) -> list[str]:
    """The values of ``text`` at which the rows, in order of the whole text, pass each of ``parts`` equal shares."""
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(text.alias("value")).agg(F.count("*").alias("n")).orderBy("value").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = sorted(counts.groupBy("part").agg(F.sum("n").alias("n")).collect())        # one row per partition
    starts = np.concatenate(([0], np.cumsum([r["n"] for r in sizes], dtype=np.int64))).tolist()
    before = df.sparkSession.createDataFrame([(r["part"], int(s)) for r, s in zip(sizes, starts)], "part int, before bigint")
    end = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    share = lambda rows: F.floor(rows * parts / F.lit(max(1, int(starts[-1]))))
    ends = counts.join(F.broadcast(before), "part").select("value", "n", end.alias("end"))
    return sorted(r["value"] for r in ends.filter(share(F.col("end")) > share(F.col("end") - F.col("n"))).select("value").collect())


def _as_number(df: DataFrame, name: str, parts: int) -> Column:
    """An order-keeping number for a column: itself, or how many of a text column's cuts it reaches; NULL is the smallest."""
    if isinstance(df.schema[name].dataType, T.StringType):
        text = F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))                # NULL comes before the empty text
        cuts = _text_cuts(df, text, parts)
        return sum((F.when(text >= F.lit(c), 1.0).otherwise(0.0) for c in cuts), F.lit(0.0))
    return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))


def curve_positions(df: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """``df`` plus ``curve``, the Hilbert index of its quantised ``dimensions``.

    A value's cell is the middle of the share of rows that it covers in its column's order.  A column of few values therefore
    spreads over all cells, too, and shards can be skipped by it as well as by any other.  An input column ``curve`` is replaced.
    """
    numbers = df.select("*", *[_as_number(df, c, 1 << bits).alias(f"_d{i}") for i, c in enumerate(dimensions)])
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = numbers.agg(*[F.percentile_approx(f"_d{i}", steps, 10_000).alias(f"c{i}") for i in range(len(dimensions))]).collect()[0]
    bounds = [np.array(c if c is not None else [], dtype=float) for c in cuts]       # a frequent value fills several cuts

    @F.pandas_udf("bigint")
    def curve(cols: pd.DataFrame) -> pd.Series:
        values = [cols.iloc[:, i].to_numpy(dtype=float) for i in range(len(bounds))]
        cells = np.column_stack([(np.searchsorted(b, v, side="left") + np.searchsorted(b, v, side="right")) // 2 for b, v in zip(bounds, values)])
        return pd.Series(hilbert_index(cells, bits))

    return numbers.withColumn("curve", curve(F.struct(*[f"_d{i}" for i in range(len(dimensions))]))).drop(
        *[f"_d{i}" for i in range(len(dimensions))])


def number_rows(df: DataFrame, *order: str, position: str = "position") -> tuple[DataFrame, int]:
    """(``df`` plus ``position`` from 0 in ``order``, number of rows), from one distributed sort."""
    checkpoint_dir(df.sparkSession)
    # The generated id holds the partition above bit 33 and the row's place in it below.
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())               # one row per partition
    starts = np.concatenate(([0], np.cumsum([r["count"] for r in sizes]))).tolist()
    before = df.sparkSession.createDataFrame([(r["part"], int(s)) for r, s in zip(sizes, starts)], "_part bigint, _before bigint")
    numbered = placed.join(F.broadcast(before), part == F.col("_part")).withColumn(
        position, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
    return numbered.drop("_at", "_part", "_before"), int(starts[-1])


def assign_shards(df: DataFrame, dimensions: list[str], shards: int = 40, tie_break: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``df`` plus ``curve``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Row counts of any two shards differ by one at most; with fewer rows than shards the last ones stay empty.
    ``tie_break`` columns order rows of one curve cell.  NULLs sort first in every dimension.  Input columns
    named like the added ones are replaced; all others are kept.
    """
    free = df.drop(*({"curve", "shard", "slot"} - {*dimensions, *tie_break}))
    numbered, n = number_rows(curve_positions(free, dimensions), "curve", *tie_break, position="_position")
    small, longer = divmod(n, shards)                  # the first `longer` shards take one row more
    edge = longer * (small + 1)
    p = F.col("_position")
    whole = lambda rows, size: (rows - F.pmod(rows, F.lit(size))) / size
    shard = F.when(p < edge, whole(p, small + 1)).otherwise(whole(p - edge, max(1, small)) + longer).cast("int")
    start = F.when(F.col("shard") < longer, F.col("shard").cast("bigint") * (small + 1)).otherwise(
        F.lit(edge) + (F.col("shard") - longer).cast("bigint") * small)
    return numbered.withColumn("shard", shard).withColumn("slot", p - start).drop("_position")


def write_shards(sharded: DataFrame, path: str, files: int | None = None) -> None:
    """Writes one folder per shard, rows in slot order.

    ``files`` tasks (the session's number of shuffle partitions by default) write about equal runs of rows, so a large shard
    becomes several files, each a range of slots.
    """
    order = ["shard", "slot"]
    dealt = sharded.repartitionByRange(files, *order) if files else sharded.repartitionByRange(*order)
    dealt.sortWithinPartitions(*order).write.partitionBy("shard").parquet(path)
