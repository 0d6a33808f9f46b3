"""Exact substring deduplication by suffix order: removes bytes that lie in a long string standing earlier in the corpus.

A window is ``length`` consecutive bytes of one text.  To compare windows on many machines, each one is anchored at the
smallest hash among the short byte runs inside it.  Equal windows have equal anchors, so they
meet when stretches of text (consecutive windows with one anchor) are dealt by anchor.  A count-min sketch first
drops the stretches whose anchor occurs only once.  Equal stretches are then merged, and blocks of
different ones are searched for equal windows through their sorted suffixes (see ``suffixes``).

An anchor with very many different stretches, such as a common line in changing company, is dealt again by longer and longer
shared contents, up to the whole window, so no block grows with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm import sketch, suffixes
from prognos.llm.words import CHUNK_BYTES, as_bytes, byte_sums, chunks, mix, sliding
from prognos.session import checkpoint_dir

#: Bytes of the runs that anchor a window, at most (short windows have shorter ones).
RUN_BYTES = 32
#: Different stretches of one anchor that are searched together.
GROUP_ROWS = 6000
#: Bytes gathered before a block is searched.
BLOCK_BYTES = 1 << 20
#: Window positions (relative to the anchor) that stay together when a large group is dealt again.
FINER = (8, 1)
_PLACE = np.uint64((1 << 28) - 1)


def _run_bytes(length: int) -> int:
    return max(1, min(RUN_BYTES, length // 3))


def _stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first window, end window, anchor hash, place of the anchor) of all stretches in texts that end at ``ends``."""
    run = _run_bytes(length)
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none
    total, down = byte_sums(data)
    runs = mix((total[run:] - total[:-run]) * down[: len(data) - run + 1])
    places = np.arange(len(runs), dtype=np.uint64)
    least = (sliding((runs & ~_PLACE) | places, length - run + 1) & _PLACE).astype(np.int64)
    text_end = np.repeat(ends, np.diff(ends, prepend=0))[: len(least)]
    least[np.arange(len(least)) + length > text_end] = -1       # reaches into the next text
    cut = np.flatnonzero(np.diff(least, prepend=-2))
    stop = np.append(cut[1:], len(least))
    real = least[cut] >= 0
    anchor = least[cut[real]]
    return cut[real], stop[real], runs[anchor], anchor


def _scan(texts: pa.LargeBinaryArray, length: int) -> Iterator[tuple]:
    """(first row, end row, data, text offsets, start, stop, key, anchor) of the texts, piece by piece.

    A very long text comes as one piece, but its stretches are found part by part.
    """
    for a, b in chunks(texts):
        part = texts.slice(a, b - a)
        offsets = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset: part.offset + len(part) + 1]
        buffer = part.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]: offsets[-1]] if buffer is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        if len(data) <= 2 * CHUNK_BYTES:
            yield a, b, data, offsets, *_stretches(data, offsets[1:], length)
            continue
        found = []
        for at in range(0, len(data), CHUNK_BYTES):
            piece = data[at: at + CHUNK_BYTES + length - 1]
            start, stop, key, anchor = _stretches(piece, np.array([len(piece)]), length)
            found.append((start + at, stop + at, key, anchor + at))
        yield a, b, data, offsets, *(np.concatenate(c) for c in zip(*found))


def _first_of_each(text: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Indexes of the first stretch of each kind in each text (stretches come in order)."""
    order = np.lexsort((*keys, text))
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for k in (text, *keys):
        new[1:] |= k[order][1:] != k[order][:-1]
    return np.sort(order[new])


def _owned(table: pa.Table, length: int) -> pa.RecordBatch | None:
    """Runs of windows that stand nowhere earlier, for whole groups of different stretches."""
    key = table.column("key").to_numpy()
    sizes = np.diff(np.append(np.flatnonzero(np.diff(key, prepend=~key[:1])), len(key)))
    alone = np.repeat(sizes == 1, sizes)
    texts = as_bytes(table.column("bytes"))
    count = pc.binary_length(texts).to_numpy() - length + 1
    start = table.column("start").to_numpy()
    rows, begin, end = [np.flatnonzero(alone)], [np.zeros(alone.sum(), np.int64)], [count[alone]]
    several = np.flatnonzero(~alone)
    if len(several):
        some = table.take(pa.array(several))
        order = pc.sort_indices(some, sort_keys=[("id", "ascending"), ("tag", "ascending")])
        ids, tags = (some.column(c).combine_chunks().take(order) for c in ("id", "tag"))
        change = pc.or_(pc.not_equal(ids[1:], ids[:-1]), pc.not_equal(tags[1:], tags[:-1])).to_numpy(zero_copy_only=False)
        owner = np.zeros(len(some), np.int64)
        owner[order.to_numpy()] = np.concatenate([[0], np.cumsum(change)])
        data = np.frombuffer(b"".join(as_bytes(some.column("bytes")).to_pylist()), np.uint8)
        sizes = count[several] + length - 1
        ends = np.cumsum(sizes)
        at, group = suffixes.equal_windows(data, ends, length)
        text = np.searchsorted(ends, at, side="right")
        inside = at - (ends - sizes)[text]
        age = owner[text] << 32 | (start[several][text] + inside)
        oldest = np.minimum.reduceat(age, np.flatnonzero(np.diff(group, prepend=-1)))
        first = np.zeros(len(data) + 1, np.int8)
        first[at[age == oldest[group]]] = 1
        # A stretch's last bytes start no window, so runs never reach over its end.
        edge = np.flatnonzero(np.diff(first, prepend=0))
        run_text = np.searchsorted(ends, edge[::2], side="right")
        base = (ends - sizes)[run_text]
        rows.append(several[run_text]), begin.append(edge[::2] - base), end.append(edge[1::2] - base)
    rows, begin, end = map(np.concatenate, (rows, begin, end))
    took = table.select(["id", "tag"]).take(pa.array(rows)).combine_chunks()
    return pa.RecordBatch.from_arrays([*(took.column(c).combine_chunks() for c in ("id", "tag")), pa.array((start[rows] + begin) << 32 | (end - begin))],
                                      names=["id", "tag", "run"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of a partition sorted by ``key``, about ``BLOCK_BYTES`` at a time."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), 2048):
            part = batch.slice(at, 2048)
            held.append(part)
            size += part.column("bytes").nbytes
            if size > BLOCK_BYTES:
                table = pa.Table.from_batches(held)
                key = table.column("key").to_numpy()
                cut = int(np.flatnonzero(key == key[-1])[0])
                if cut:
                    yield table.slice(0, cut)
                    held = table.slice(cut).to_batches()
                    size = sum(b.column("bytes").nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _merged(stretches: DataFrame) -> DataFrame:
    """One row per different stretch, with the place where it stands first."""
    place = F.min(F.struct("id", "tag", "start")).alias("place")
    return stretches.groupBy("key", "bytes").agg(F.min("lead").alias("lead"), place).select("key", "bytes", "lead", "place.*")


def _dealt_again(stretches: DataFrame, length: int, width: int) -> DataFrame:
    """Stretches cut so that the windows of each part start at most ``width`` bytes apart, keyed by all they share."""
    last = F.length("bytes") - length                  # the last window's start
    slots = F.explode(F.sequence(F.floor((F.col("lead") - last) / width), F.floor(F.col("lead") / width))).alias("slot")
    cut = stretches.select("*", slots, last.alias("last"))
    near, far = F.col("lead") - F.col("slot") * width, F.col("lead") - F.col("slot") * width - width + 1
    begin = F.greatest(far, F.lit(0)).cast("int")
    size = (F.least(near, F.col("last")) - begin + length).cast("int")
    shared = F.substring("bytes", (near + 1).cast("int"), F.lit(length - width + 1))
    return _merged(cut.select(F.xxhash64(shared, "slot").alias("key"), F.substring("bytes", begin + 1, size).alias("bytes"),
                              (F.col("lead") - begin).cast("int").alias("lead"), "id", "tag", (F.col("start") + begin).alias("start")))


def _first_windows(stretches: DataFrame, length: int, group_rows: int) -> DataFrame:
    """(id, tag, run): all runs of windows that stand nowhere earlier; a run is its start and its length in one number."""
    spark = stretches.sparkSession
    kind = stretches.schema["id"].dataType.simpleString()
    found, left = None, _merged(stretches)
    for width in (*FINER, None):
        path = f"{checkpoint_dir(spark).rstrip('/')}/stretches-{uuid.uuid4().hex}"
        left.write.option("compression", "zstd").parquet(path)
        left = spark.read.parquet(path)
        # At most rows / group_rows keys, so this list is small by construction.
        large = left.groupBy("key").count().filter(F.col("count") > group_rows).select("key").checkpoint()
        more = width is not None and not large.isEmpty()
        ready = left.join(F.broadcast(large), "key", "left_anti") if more else left

        def search(batches):
            for block in _blocks(batches):
                yield _owned(block, length)

        part = ready.repartition("key").sortWithinPartitions("key").mapInArrow(search, f"id {kind}, tag bigint, run bigint")
        found = part if found is None else found.unionByName(part)
        if not more:
            return found
        left = _dealt_again(left.join(F.broadcast(large), "key", "left_semi"), length, width)


def _removed_spans(start: np.ndarray, stop: np.ndarray, kept: np.ndarray, kept_end: np.ndarray, offsets: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, begin, end) of the byte runs covered by windows in [start, stop) but not in [kept, kept_end)."""
    points = np.concatenate([start, stop, kept, kept_end])
    steps = np.repeat([1, -1, -1, 1], [len(start), len(stop), len(kept), len(kept_end)])
    at, where = np.unique(points, return_inverse=True)
    depth = np.cumsum(np.bincount(where, weights=steps, minlength=len(at)).astype(np.int64))
    gone = np.flatnonzero(depth == 1)
    begin, end = at[gone], at[np.minimum(gone + 1, len(at) - 1)] + length - 1
    text = np.searchsorted(offsets, begin, side="right") - 1
    new = np.ones(len(begin), dtype=bool)
    new[1:] = (begin[1:] > end[:-1]) | (text[1:] != text[:-1])
    lasts = np.append(np.flatnonzero(new)[1:] - 1, len(begin) - 1) if len(begin) else np.zeros(0, np.int64)
    return text[new], begin[new], end[lasts]


def remove_repeated_bytes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 100,
                          sketch_bits: int | None = None, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) for every row: the UTF-8 bytes left of its text, and what was cut.

    A byte is cut if a string of ``length`` bytes around it also starts earlier: in a text with a smaller id, or
    further ahead in the same text.  Strings never reach over a text's end.  ``n_spans`` counts the runs of cut bytes.
    ``kept`` is binary, since a cut may fall inside a character.

    A NULL text counts as empty; texts shorter than ``length`` stay whole.  Rows that share id and text are one document and all
    keep its first occurrences; rows that share only the id are ordered by a hash of their texts.  Rows without an id are neither cut nor
    compared.  An empty table gives an empty result, and other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(value).alias("tag"), value.alias("text"))
    known = rows.filter("id IS NOT NULL")
    if sketch_bits is None:
        size = rows.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
        sketch_bits = sketch.bits_for(2 * size // max(1, length - _run_bytes(length)))

    def anchors_of(batch):
        for *_, key, _anchor in _scan(as_bytes(batch.column("text")), length):
            yield key

    repeated = sketch.build(known, anchors_of, sketch_bits)

    def suspects(batches):
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, _, data, offsets, start, stop, key, anchor in _scan(texts, length):
                some = np.flatnonzero(repeated.may_repeat(key))
                start, stop, key, anchor = start[some], stop[some], key[some], anchor[some]
                text_at = np.searchsorted(offsets, start, side="right") - 1
                total, down = byte_sums(data)
                content = (total[stop + length - 1] - total[start]) * down[start]
                one = _first_of_each(text_at, key, content, stop - start)
                raw = data.tobytes()
                for at in range(0, len(one), 8192):
                    i = one[at: at + 8192]
                    owner = pa.array(text_at[i] + a)
                    parts = [raw[x:y] for x, y in zip(start[i].tolist(), (stop[i] + length - 1).tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[i].view(np.int64)), pa.array(parts, pa.binary()), pa.array((anchor[i] - start[i]).astype(np.int32)),
                         batch.column("id").take(owner), batch.column("tag").take(owner), pa.array(start[i] - offsets[text_at[i]])],
                        names=["key", "bytes", "lead", "id", "tag", "start"])

    kind = rows.schema["id"].dataType.simpleString()
    stretches = known.mapInArrow(suspects, f"key bigint, bytes binary, lead int, id {kind}, tag bigint, start bigint")
    own = _first_windows(stretches, length, group_rows).groupBy("id", "tag").agg(F.collect_list("run").alias("runs"))
    joined = rows.join(own.withColumnsRenamed({"id": "_id", "tag": "_tag"}), (F.col("id") == F.col("_id")) & (F.col("tag") == F.col("_tag")), "left")

    def cut(batches):
        for batch in batches:
            texts, runs = as_bytes(batch.column("text")), batch.column("runs")
            named = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            for a, b, data, offsets, start, stop, key, _ in _scan(texts, length):
                suspect = repeated.may_repeat(key) & named[a + np.searchsorted(offsets, start, side="right") - 1]
                mine = runs.slice(a, b - a)
                run = mine.flatten().to_numpy()
                base = np.repeat(offsets[:-1], pc.fill_null(pc.list_value_length(mine), 0).to_numpy())
                kept = base + (run >> 32)
                where, begin, end = _removed_spans(start[suspect], stop[suspect], kept, kept + (run & 0xFFFFFFFF), offsets, length)
                bounds = np.searchsorted(where, np.arange(b - a + 1))
                raw, out = data.tobytes(), []
                for t in range(b - a):
                    spans = slice(bounds[t], bounds[t + 1])
                    edges = [int(offsets[t]), *np.column_stack([begin[spans], end[spans]]).ravel().tolist(), int(offsets[t + 1])]
                    out.append(b"".join([raw[x:y] for x, y in zip(edges[::2], edges[1::2])]))
                gone = np.bincount(where, weights=end - begin, minlength=b - a).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.array(out, pa.binary()), pa.array(np.diff(offsets)), pa.array(gone), pa.array(np.diff(bounds))],
                    names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.select("id", "text", "runs").mapInArrow(cut, f"id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
