"""Comparing the rows of a group with each other when a group may hold a large share of all rows.

Rows that share a key have to be compared, but a key can be arbitrarily hot.
``deal`` cuts each group into blocks of bounded size and sends every pair of
blocks to one unit of work, so no task holds more than two blocks at a time
and no pair of rows is missed.  Groups of one row are dropped: they have no pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal(rows: DataFrame, key: str, order: Column, block_rows: int) -> DataFrame:
    """``rows`` with ``unit`` (array of two block numbers) and ``side`` (which of the two a row belongs to).

    A group of up to ``block_rows`` rows is one block, compared with itself.  A
    larger one is cut by the hash of ``order`` into blocks of about that size.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    cut = rows.join(sizes, key).withColumn("_blocks", F.ceil(F.col("_n") / F.lit(block_rows)).cast("int"))
    cut = cut.withColumn("_own", F.pmod(F.xxhash64(order), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    return (cut.select("*", other)
            .withColumn("unit", F.array(F.least("_own", "_other"), F.greatest("_own", "_other")))
            .withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
            .drop("_n", "_blocks", "_own", "_other"))


def unit_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys`` of a sorted partition, each group as one table."""
    held: list[pa.RecordBatch] = []

    def differs(a: pa.RecordBatch, i: int, b: pa.RecordBatch, j: int) -> bool:
        return any(a.column(k)[i] != b.column(k)[j] for k in keys)

    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, dtype=bool)
        for k in keys:
            v = batch.column(k).to_numpy(zero_copy_only=False)
            change[1:] |= v[1:] != v[:-1]
        if held and differs(held[-1], held[-1].num_rows - 1, batch, 0):
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if i:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def per_unit(dealt: DataFrame, key: str, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Runs ``work`` on each unit of ``deal`` (rows of both blocks, ``side`` 0 first)."""
    flat = dealt.withColumn("_a", F.col("unit")[0]).withColumn("_b", F.col("unit")[1]).drop("unit")
    ordered = flat.repartition(key, "_a", "_b").sortWithinPartitions(key, "_a", "_b", "side")

    def run(batches):
        for table in unit_groups(batches, [key, "_a", "_b"]):
            out = work(table)
            if out is not None and out.num_rows:
                yield out

    return ordered.mapInArrow(run, schema)
