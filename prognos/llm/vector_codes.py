"""Compresses vectors to short codes: each part of a vector is replaced by the number of its nearest codebook entry.

Everything is done in integers, so the result doesn't depend on how the rows are spread or
added up.  Components are scaled and rounded down.  The scalar products behind the
distances run through the floating-point matrix routines of NumPy: integers are split into limbs so
short that a product of limbs, summed over a part, stays below 2**53 and is exact; the pieces are put together again as 64-bit integers.

Codebooks are trained on all vectors.  A round is one pass over the table in which each task adds up its
own vectors per entry; only these sums travel.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.session import checkpoint_dir

#: Vectors handled at once by a task.
STEP = 4096
#: A label with more vectors than this is joined by broadcast; there are at most rows / HOT_ROWS of them.
HOT_ROWS = 100_000


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as float64 pieces of ``bits`` bits, lowest first; the last piece carries the sign."""
    out, rest = [], values
    while rest.size and (rest.max() >= 1 << bits or rest.min() < -(1 << bits)):
        out.append((rest & ((1 << bits) - 1)).astype(np.float64))
        rest = rest >> bits
    return [*out, rest.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of two int64 matrices whose products fit 64 bits, by floating-point matrix products of their limbs."""
    bits = (53 - int(a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << (i + j) * bits
    return total


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest entry, the first of equally near ones; squared distance) of every vector."""
    apart = (entries * entries).sum(axis=1) - 2 * exact_products(vectors, entries)
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(vectors)), best] + (vectors * vectors).sum(axis=1)


@dataclass
class Codebooks:
    """``entries`` is a (parts, entries, components of a part) array of integers."""

    entries: np.ndarray
    scale: int

    @property
    def parts(self) -> int:
        return self.entries.shape[0]

    def digest(self) -> str:
        """SHA-256 of all components as comma-separated decimal numbers, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry numbers per vector and part, squared distances per vector and part) of integer vectors."""
        split = vectors.reshape(len(vectors), self.parts, -1)
        found = [nearest(split[:, p], self.entries[p]) for p in range(self.parts)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _integers(column: pa.Array, scale: int) -> np.ndarray:
    """Equally long vectors as a matrix of scaled integers, limited so that a vector's squared distance fits 64 bits."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.floor(flat.reshape(len(column), len(flat) // max(1, len(column))) * scale)
    bound = isqrt((2**63 - 1) // (4 * max(1, rows.shape[1])))
    return np.clip(rows, -bound, bound).astype(np.int64)


def sound_vectors(table: DataFrame, vector: str = "embedding", parts: int = 16) -> DataFrame:
    """The rows whose vector can be coded: not NULL, all components finite, of the table's most common length.

    Lengths that can't be cut into ``parts`` equal parts don't count; of equally common lengths the larger one is taken.
    """
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = table.filter(v.isNotNull() & finite & (F.size(v) > 0) & (F.size(v) % parts == 0))
    common = whole.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    return whole.filter(F.size(v) == (common[0]["length"] if common else 0))


def fit(sound: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", parts: int = 16, entries: int = 64, rounds: int = 2,
        scale: int = 256) -> Codebooks:
    """Codebooks that start from the vectors with the smallest ids and are moved ``rounds`` times to the mean of their vectors.

    Means are rounded down, and an entry that no vector is nearest to stays as it is.  Rows that
    share an id count one by one, ordered by their vectors.  With fewer than ``entries`` vectors there are as many entries,
    and ``entries`` can't exceed 256.  ``sound`` comes from ``sound_vectors`` and is read once per round.
    """
    first = sound.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).orderBy(F.asc_nulls_last("id"), "vector").limit(entries)
    start = _integers(first.select("vector").toArrow().column(0).combine_chunks(), scale)
    books = Codebooks(start.reshape(len(start), parts, start.shape[1] // parts).transpose(1, 0, 2).copy(), scale)
    for _ in range(rounds if len(start) else 0):
        books = _moved(sound.select(F.col(vector).alias("vector")), books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """One training round."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    parts, entries, width = books.entries.shape

    def add_up(batches):
        known = shared.value
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for at in range(0, len(batch), STEP):
                rows = _integers(batch.column(0).slice(at, STEP), known.scale)
                own = (known.encode(rows)[0] + np.arange(parts) * entries).ravel()
                order = np.argsort(own, kind="stable")
                used, begin = np.unique(own[order], return_index=True)
                sums[used] += np.add.reduceat(rows.reshape(-1, width)[order], begin, axis=0)
                counts += np.bincount(own, minlength=parts * entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["entry", "n", "total"])

    totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)]
    found = vectors.mapInArrow(add_up, "entry bigint, n bigint, total array<bigint>").groupBy("entry").agg(F.sum("n").alias("n"), *totals)
    moved = books.entries.reshape(-1, width).copy()
    for entry, n, *total in found.collect():           # one row per codebook entry
        moved[entry] = np.array(total, np.int64) // n
    return Codebooks(moved.reshape(books.entries.shape), books.scale)


def encode(sound: DataFrame, books: Codebooks, vector: str = "embedding", vec_id: str = "vec_id", label: str = "label") -> DataFrame:
    """(id, label, code, error) of every row: one byte per part with its entry's number, and the summed squared distances."""
    shared = sound.sparkSession.sparkContext.broadcast(books)
    rows = sound.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))

    def run(batches):
        known = shared.value
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch.slice(at, STEP)
                entry, apart = known.encode(_integers(part.column("vector"), known.scale))
                codes = pa.array([row.tobytes() for row in entry.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), codes, pa.array(apart.sum(axis=1))],
                                                 names=["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, code binary, error bigint")


def with_label_error(coded: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``coded`` plus ``label_error``, the error summed over all rows with the same label (NULLs are one label).

    The few labels with more than ``hot_rows`` rows are joined by broadcast, so none of them lands in one task.
    ``coded`` is read several times; store it first.
    """
    checkpoint_dir(coded.sparkSession)
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_n")).withColumnRenamed("label", "_label")
    totals = totals.checkpoint()
    frequent = F.broadcast(totals.filter(F.col("_n") > hot_rows).select("_label", F.col("label_error").alias("_often")))
    seldom = totals.filter(F.col("_n") <= hot_rows).select(F.col("_label").alias("_rare"), "label_error")
    known = coded.join(frequent, coded["label"].eqNullSafe(frequent["_label"]), "left")
    often = known.filter("_often IS NOT NULL").select(*coded.columns, F.col("_often").alias("label_error"))
    rest = known.filter("_often IS NULL").select(*coded.columns)
    return often.unionByName(rest.join(seldom, rest["label"].eqNullSafe(seldom["_rare"])).select(*coded.columns, "label_error"))
