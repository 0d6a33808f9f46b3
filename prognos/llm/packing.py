"""Best-fit packing of token pieces into training sequences by the sum-of-squares rule.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut.  Each piece goes where the sum of squares of the counts of open
sequences per remaining gap becomes smallest (Csirik et al., 2006), which keeps
gaps of every size at hand for the pieces to come.  Pieces are packed in groups of bounded size,
each by one task, so the work spreads over the cluster; a group leaves a few sequences part-filled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm import pairing, tokens
from prognos.llm.words import as_bytes

#: Pieces packed together.
GROUP_PIECES = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, piece, start, length, tokens): each document's ids and ``end_id``, cut only beyond ``capacity``.

    ``tokens`` holds little-endian 32-bit ids.  A NULL or empty text is one piece with just ``end_id``.
    """
    shared = tokens.share(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()
    step = capacity * 4

    def cut(batches):
        encoder = tokens.encoder(shared)
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a in range(0, len(texts), 512):
                row, piece, ids = [], [], []
                for i, t in enumerate(texts.slice(a, 512).to_pylist()):
                    own = encoder.encode(t) + end
                    for k in range(0, len(own), step):
                        row.append(a + i)
                        piece.append(k // step)
                        ids.append(own[k: k + step])
                number = np.array(piece, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(number), pa.array(number.astype(np.int64) * capacity),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, tokens binary")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for each piece, placed from the longest to the shortest."""
    open_with = [[] for _ in range(capacity + 1)]      # sequences per remaining gap
    count = np.zeros(capacity + 1, dtype=np.int64)     # how many; full sequences don't count
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if size == capacity:
            sequence[i] = used
            used += 1
            continue
        # Moving a sequence from gap g to gap g - size changes the sum of squares by 2 (count[g - size] - count[g]) + 2.
        change = count[: capacity + 1 - size] - count[size:]
        change[0] = -count[size]                       # an exactly filled sequence leaves the count
        usable = np.flatnonzero(count[size:])
        best = int(usable[np.argmin(change[usable])]) if len(usable) else -1
        gain = (2 * int(change[best]) + (2 if best else 1)) if best >= 0 else None
        if gain is None or 2 * int(count[capacity - size]) + 1 < gain:
            s, gap = used, capacity
            used += 1
        else:
            gap = best + size
            s = open_with[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = s, capacity - gap
        if gap > size:
            open_with[gap - size].append(s)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (any columns, with ``doc_id``, ``piece`` and ``length`` up to ``capacity``) plus ``sequence_id`` and ``offset``.

    Offsets in a sequence are gapless from 0.  An empty table gives an empty result.
    """
    groups = max(1, -(-pieces.select("length").count() // group_pieces))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    ordered = dealt.repartition("_group").sortWithinPartitions("_group")

    def place(batches):
        for table in pairing.unit_groups(batches, ["_group"]):
            sequence, offset = sum_of_squares(table.column("length").to_numpy(), capacity)
            group = table.column("_group")[0].as_py()
            out = table.drop(["_group"]).append_column("sequence_id", pa.array((group << 32) + sequence)).append_column("offset", pa.array(offset))
            yield from out.combine_chunks().to_batches(max_chunksize=4096)

    schema = pieces.limit(0).withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    return ordered.mapInArrow(place, schema)
