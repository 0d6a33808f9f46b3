"""Substring deduplication: removes passages that already stand earlier in the corpus.

A window is ``window`` consecutive words of one document.  A window whose words
also start earlier (in a document with a smaller id, or earlier in the same one)
is a repeat, and all its words are removed.

Grouping every window of a corpus would move many times its size.  A count-min
sketch therefore first overestimates how often each window occurs; only windows
estimated to repeat are grouped exactly.  The sketch counts anchors instead of
windows: the smallest hash of the shorter word runs inside a window.  Equal windows
have equal anchors, so an anchor's count is never below that of its windows,
and there are several times fewer anchors than windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm import sketch
from prognos.llm.words import (GRAM_BASES, SPACED, Words, as_bytes, chunks, gram_hashes, sliding, split_words,
                               word_hashes)

#: Text bytes per anchor in ordinary prose with 20-word windows; only sizes the sketch.
BYTES_PER_ANCHOR = 40


def _anchors(hashes: np.ndarray, valid: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor of each window, hashes of all word runs that are an anchor of some window in ``valid``)."""
    run = max(1, window * 2 // 5)
    span = window - run + 1
    runs = gram_hashes(hashes, run)
    anchor = sliding(runs, span)
    # A run is an anchor if it equals the largest of the anchors of the windows around it.
    used = np.concatenate([np.zeros(span - 1, np.uint64), np.where(valid, anchor, np.uint64(0)), np.zeros(span - 1, np.uint64)])
    return anchor, runs[(sliding(used, span, np.maximum) == runs) & (runs > 0)]


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, whether the window starting at each position stays inside its text)."""
    hashes = word_hashes(words)
    n = max(0, len(hashes) - window + 1)
    return hashes, np.arange(n) + window <= words.text_end()[:n]


def _candidates(words: Words, window: int, repeated: sketch.RepeatSketch):
    """(start word, text, hash, second hash) of each window that may repeat."""
    hashes, valid = _windows(words, window)
    if not valid.any():
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    at = np.flatnonzero(valid)
    anchor, _ = _anchors(hashes, valid, window)
    at = at[repeated.may_repeat(anchor[at])]
    text = np.searchsorted(words.first, at, side="right") - 1
    one, two = (gram_hashes(hashes, window, base)[at].view(np.int64) for base in GRAM_BASES)
    return at, text, one, two


def _first_in_text(text: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Indexes of the first window of each kind in each text (windows come in text order)."""
    order = np.lexsort((two, one, text))
    t, a, b = text[order], one[order], two[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (t[1:] != t[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return order[new]


def _kept_text(data: bytes, start: np.ndarray, end: np.ndarray, keep: np.ndarray, joiner: bytes | None) -> bytes:
    if joiner is not None:
        return joiner.join([data[a:b] for a, b in zip(start[keep].tolist(), end[keep].tolist())])
    # Cut each run of removed words together with the space behind it.
    out, at = [], 0
    edge = np.flatnonzero(np.diff(np.concatenate(([True], keep, [True])).astype(np.int8)))
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
        out.append(data[at: start[a]])
        at = int(start[b]) if b < len(start) else len(data)
    return b"".join([*out, data[at:]])


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = 20,
                   sketch_bits: int | None = None, joiner: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed`` (bigint).

    Words are runs of anything but ASCII white space.  Texts without a repeat are
    returned unchanged; with ``joiner``, every text is returned as its kept words
    joined by that string.  A NULL text stays NULL with 0 words (empty with ``joiner``).
    Texts shorter than a window are never cut.  Rows that share an id are copies of one
    document and all keep its first occurrences; rows without an id are neither cut nor compared.
    The sketch is sized from the amount of text unless ``sketch_bits`` is given; its size never changes the result.
    """
    spark = docs.sparkSession
    rows = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def anchors_of(batch):
        texts = as_bytes(batch.column("text"))
        for a, b in chunks(texts):
            hashes, valid = _windows(split_words(texts.slice(a, b - a), SPACED), window)
            if valid.any():
                yield _anchors(hashes, valid, window)[1]

    if sketch_bits is None:
        size = rows.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
        sketch_bits = sketch.bits_for(size // BYTES_PER_ANCHOR)
    repeated = sketch.build(rows, anchors_of, sketch_bits)

    def suspects(batches):
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in chunks(texts):
                _, doc, one, two = _candidates(split_words(texts.slice(a, b - a), SPACED), window, repeated)
                first = _first_in_text(doc, one, two)
                ids = batch.column("id").take(pa.array(doc[first] + a))
                yield pa.RecordBatch.from_arrays([ids, pa.array(one[first]), pa.array(two[first])], names=["id", "one", "two"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(suspects, f"id {kind}, one bigint, two bigint")
    owners = found.groupBy("one", "two").agg(F.min("id").alias("_owner"))
    owned = owners.groupBy("_owner").agg(F.collect_list("one").alias("_owned"))

    extra = [c for c in docs.columns if c != text]
    joined = docs.select(F.struct(*extra).alias("row"), F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(
        owned, F.col("_id") == F.col("_owner"), "left").select("row", "text", "_owned", F.col("_id").isNotNull().alias("_known"))
    glue = None if joiner is None else joiner.encode()

    def cut(batches):
        for batch in batches:
            column = batch.column("text")
            texts = as_bytes(column)
            owned_lists = batch.column("_owned")
            known = batch.column("_known").to_numpy(zero_copy_only=False)
            for a, b in chunks(texts):
                part = texts.slice(a, b - a)
                words = split_words(part, SPACED)
                at, doc, one, two = _candidates(words, window, repeated)
                keep_window = np.zeros(len(at), dtype=bool)
                first = _first_in_text(doc, one, two)
                keep_window[first] = True
                bounds = np.searchsorted(doc, np.arange(b - a + 1))
                covered = np.zeros(len(words.start) + 1, dtype=np.int64)
                for t in np.unique(doc).tolist():
                    lo, hi = bounds[t], bounds[t + 1]
                    if not known[a + t]:
                        keep_window[lo:hi] = True
                    else:
                        mine = owned_lists[a + t].values
                        mine = np.zeros(0, np.int64) if mine is None else mine.to_numpy()
                        keep_window[lo:hi] &= np.isin(one[lo:hi], mine)
                gone = at[~keep_window]
                np.add.at(covered, gone, 1)
                np.add.at(covered, gone + window, -1)
                keep = np.cumsum(covered[:-1]) == 0
                removed = np.add.reduceat(np.append(~keep, False).astype(np.int64), words.first[:-1]) * (words.counts > 0)
                out = []
                for t, raw in enumerate(part.to_pylist()):
                    if glue is None and not removed[t]:
                        out.append(raw if column[a + t].is_valid else None)
                        continue
                    lo, hi, base = words.first[t], words.first[t + 1], words.offsets[t]
                    if glue == b" " and not removed[t]:
                        out.append(b" ".join(raw.split()))
                        continue
                    out.append(_kept_text(raw, words.start[lo:hi] - base, words.end[lo:hi] - base, keep[lo:hi], glue))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(a, b - a), pa.array(out, pa.binary()).cast(pa.string()),
                     pa.array(words.counts.astype(np.int64)), pa.array(removed)], names=["row", "text", "n_words", "n_removed"])

    inner = joined.schema["row"].dataType.simpleString()
    result = joined.mapInArrow(cut, f"row {inner}, text string, n_words bigint, n_removed bigint")
    columns = [F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return result.select(*columns, "n_words", "n_removed")
