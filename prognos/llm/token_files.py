"""Token-id files: one Parquet row per document with its ids as a list column, in document order.

Ids of a vocabulary repeat, so the list column is dictionary-encoded; small
counts and offsets are, too.  Row groups and pages are small enough for Parquet's page index
to skip to some documents, and the metadata columns can be read without touching the ids.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.llm import tokens
from prognos.llm.words import as_bytes

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> str:
    """Writes (doc_id, part, start_in_part, n_tokens, tokens) in ascending ``doc_id`` order; returns ``path``.

    ``end_id`` closes every document; a NULL or empty text is just that id.
    ``part`` numbers the sorted partitions, so (part, start_in_part) places a document in the token stream.
    """
    shared = tokens.share(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()
    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def encode(batches):
        encoder, at, part = tokens.encoder(shared), 0, TaskContext.get().partitionId()
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a in range(0, len(texts), 512):
                ids = [encoder.encode(t) + end for t in texts.slice(a, 512).to_pylist()]
                n = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                offsets = np.concatenate(([0], np.cumsum(n)))
                flat = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, 512), pa.array(np.full(len(ids), part, np.int32)), pa.array(at + offsets[:-1]),
                     pa.array(n), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), flat)],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "tokens"])
                at += int(offsets[-1])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = ordered.mapInArrow(encode, f"doc_id {kind}, part int, start_in_part bigint, n_tokens bigint, tokens array<int>")
    (rows.write.option("parquet.enable.dictionary", "true").option("parquet.block.size", str(ROW_GROUP_BYTES))
     .option("parquet.page.size", str(PAGE_BYTES)).option("compression", "zstd").parquet(path))
    return path


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) from the files; ``start`` counts the ids of all documents before."""
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()          # one row per file
    starts, total = [], 0
    for r in sorted(parts, key=lambda r: r["part"]):
        starts.append((r["part"], total))
        total += r["n"]
    offsets = spark.createDataFrame(starts, "part int, before bigint")
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def with_checksum(rows: DataFrame, tokens_column: str = "tokens") -> DataFrame:
    """``rows`` with ``ids_crc32``, the unsigned CRC-32 of the ids as little-endian 32-bit integers, in place of the ids."""
    rest = [c for c in rows.columns if c != tokens_column]

    def check(batches):
        for batch in batches:
            lists = batch.column(tokens_column)
            flat, at = lists.values.to_numpy(), lists.offsets.to_numpy()
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(crc, pa.int64())], names=[*rest, "ids_crc32"])

    return rows.mapInArrow(check, rows.select(*rest, F.lit(0).cast("bigint").alias("ids_crc32")).schema)
