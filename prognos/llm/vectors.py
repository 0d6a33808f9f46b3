"""Embedding near-duplicates by p-stable hashing for Euclidean distance.

On unit vectors a cosine bound is a bound on the Euclidean distance.  Each hash
table joins several quantised random projections into one bucket key, so near
vectors share a bucket in some table with high probability; pairs that share one
are checked with their exact cosine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm import components, pairing
from prognos.session import checkpoint_dir

#: With these values two vectors at cosine 0.95 share a bucket of some table with probability
#: 0.99, nearer ones more often, unrelated ones in one table of 2,500.
TABLES = 26
PROJECTIONS = 6
WIDTH = 1.0
BLOCK_ROWS = 2048


@lru_cache(maxsize=4)
def _hashers(dim: int, tables: int, projections: int, width: float, seed: int = 11):
    rng = np.random.default_rng(seed)
    normal, shift = rng.standard_normal((dim, tables * projections)), rng.uniform(0, width, tables * projections)
    factors = rng.integers(1, 1 << 62, (tables, projections), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(unit: np.ndarray) -> np.ndarray:
        """(vectors, tables) bucket keys of unit vectors."""
        cells = np.floor((unit @ normal + shift) / width).astype(np.int64).view(np.uint64).reshape(len(unit), tables, projections)
        return (cells * factors).sum(axis=2, dtype=np.uint64) + np.arange(tables, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    return keys


def _unit_rows(column) -> np.ndarray:
    """A list column of equally long vectors as a matrix of unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)          # keeps very small and very large components exact
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicates(table: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", min_cosine: float = 0.95,
                    tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, n_links, component) for every row; ``component`` is the smallest id reachable by links.

    Two vectors of one length link at a cosine of ``min_cosine`` or more.  Vectors that are NULL, zero
    or hold NULL or non-finite components link with nothing.  Equal vectors always link and
    are compared as one, so thousands of copies cost no more than one vector.
    """
    checkpoint_dir(table.sparkSession)
    v = F.col("vector")
    sound = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(v, lambda x: x != 0)
    rows = table.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).withColumn("sound", F.coalesce(sound, F.lit(False)))
    kind = rows.schema["id"].dataType.simpleString()
    sole = (rows.filter("sound").groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
            .select("id", "copies", "vector", F.size("vector").alias("dim")).checkpoint())

    def bucket(batches):
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims).tolist():
                part = batch.filter(pa.array(dims == dim))
                keys = _hashers(dim, tables, projections, width)(_unit_rows(part.column("vector"))).view(np.int64)
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays([pa.array(keys[:, t] + dim), pa.array(np.full(len(part), t, np.int32)), *part.columns],
                                                     names=["bucket", "table", *part.schema.names])

    vector_type = rows.schema["vector"].dataType.simpleString()
    keyed = sole.mapInArrow(bucket, f"bucket bigint, table int, id {kind}, copies bigint, vector {vector_type}, dim int")

    def links(t: pa.Table) -> pa.RecordBatch | None:
        dims = t.column("dim").to_numpy()
        if (dims != dims[0]).any():                    # a chance collision of two buckets
            t = t.filter(pa.array(dims == dims[0]))
        unit, copies = _unit_rows(t.column("vector")), t.column("copies").to_numpy()
        keys = _hashers(int(dims[0]), tables, projections, width)(unit)
        table_no = int(t.column("table")[0].as_py())
        second = t.column("side").to_numpy() == 1
        a, b = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else (np.arange(len(unit)),) * 2
        n, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
        for at in range(0, len(a), 512):
            i, j = np.nonzero(unit[a[at: at + 512]] @ unit[b].T >= min_cosine)
            i, j = a[at + i], b[j]
            fresh = (i != j) & ~(keys[i, :table_no] == keys[j, :table_no]).any(axis=1)   # counted where they first meet
            i, j = i[fresh], j[fresh]
            np.add.at(n, i, copies[j])
            if second.any():
                np.add.at(n, j, copies[i])
            root = components.join_roots(root, i, j)
        hit = n > 0
        ids = t.column("id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids.filter(pa.array(hit)), ids.take(pa.array(root[hit])), pa.array(n[hit])], names=["a", "b", "n"])

    dealt = pairing.deal(keyed, "bucket", F.col("id"), block_rows)
    met = pairing.per_unit(dealt, "bucket", links, f"a {kind}, b {kind}, n bigint").checkpoint()
    near = met.groupBy("a").agg(F.sum("n").alias("near"))
    groups = components.connected_components(met)
    named = (sole.select("id", "copies", "vector").join(near, F.col("id") == F.col("a"), "left").drop("a")
             .join(groups.withColumnRenamed("id", "g"), F.col("id") == F.col("g"), "left")
             .select("vector", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
             .checkpoint())
    linked = rows.filter("sound").join(named, "vector").select("id", "n_links", "component")
    return linked.unionByName(rows.filter("NOT sound").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component")))
