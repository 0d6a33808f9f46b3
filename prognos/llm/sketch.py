"""Count-min sketch of 64-bit keys: says which keys may occur more than once, and never misses one that does.

Each task sketches its own keys; the partial sketches travel as sorted cell
lists, one per slice of the cell space, and are merged slice by slice with
counters that stop at two.  What remains is one bit per cell (``repeated``), so
the merged sketch takes 2**bits / 8 bytes per row and can be sent to every task.
``bits_for`` sizes it for the expected number of keys, between 16 MB and 128 MB per row.
With far more keys than cells, most keys look repeated: the exact pass
that follows then has more to do, but its result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 2
#: Smallest and largest sketch; every worker holds ROWS * 2**bits / 8 bytes.
MIN_BITS, MAX_BITS = 27, 30
SLICE_BITS = 21
#: Keys gathered by a task before it emits their cells.
FLUSH_KEYS = 2_000_000
_ROW_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def bits_for(keys: int) -> int:
    """Sketch size with at least four cells per key, within the bounds."""
    return min(MAX_BITS, max(MIN_BITS, (4 * keys).bit_length()))


def cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The key's cell in one row of the sketch."""
    return (keys * np.uint64(_ROW_FACTORS[row])) >> np.uint64(64 - bits)


def _cell_lists(keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """(slice, cells counted once, cells counted more often); cells as 32-bit offsets in their slice."""
    slices, once, more = [], [], []
    for row in range(ROWS):
        cell, n = np.unique(cells(keys, row, bits), return_counts=True)
        part = (cell >> np.uint64(SLICE_BITS)).astype(np.int64)
        inside = (cell & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint32)
        cut = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(cut, [*cut[1:], len(part)]):
            slices.append((row << (bits - SLICE_BITS)) + int(part[a]))
            single = n[a:b] == 1
            once.append(inside[a:b][single].tobytes())
            more.append(inside[a:b][~single].tobytes())
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())],
                                      names=["slice", "once", "more"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice from cell lists sorted by slice; holds the counters of one slice at a time."""
    part, seen = None, np.zeros(1 << SLICE_BITS, dtype=np.uint8)

    def finished():
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(seen > 1).tobytes()], pa.binary())],
                                          names=["slice", "repeated"])

    for batch in batches:
        for next_part, once, more in zip(*(c.to_pylist() for c in batch.columns)):
            if next_part != part:
                if part is not None:
                    yield finished()
                part = next_part
                seen[:] = 0
            at = np.frombuffer(once, dtype=np.uint32)
            seen[at] = np.minimum(seen[at] + 1, 2)
            seen[np.frombuffer(more, dtype=np.uint32)] = 2
    if part is not None:
        yield finished()


class RepeatSketch:
    """The merged sketch on the tasks: ``may_repeat`` is False only for keys that occur once in the whole corpus."""

    def __init__(self, shared, bits: int):
        self.shared, self.bits = shared, bits

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), dtype=bool)
        for row in range(ROWS):
            cell = cells(keys, row, self.bits)
            byte = self.shared.value[row][(cell >> np.uint64(3)).astype(np.int64)]
            out &= (byte >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & 1 == 1
        return out


def build(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = MIN_BITS) -> RepeatSketch:
    """Sketches the keys that ``keys_of`` yields for every batch of ``rows``."""

    def partial(batches):
        held, n = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                n += len(keys)
                if n >= FLUSH_KEYS:
                    yield _cell_lists(np.concatenate(held), bits)
                    held, n = [], 0
        if n:
            yield _cell_lists(np.concatenate(held), bits)

    lists = rows.mapInArrow(partial, "slice int, once binary, more binary")
    merged = lists.repartition(F.col("slice")).sortWithinPartitions("slice").mapInArrow(_merge, "slice int, repeated binary")
    table = np.zeros((ROWS, (1 << bits) // 8), dtype=np.uint8)
    flat, size = table.reshape(-1), (1 << SLICE_BITS) // 8
    for r in merged.toLocalIterator():
        flat[r["slice"] * size: (r["slice"] + 1) * size] = np.frombuffer(r["repeated"], dtype=np.uint8)
    return RepeatSketch(rows.sparkSession.sparkContext.broadcast(table), bits)
