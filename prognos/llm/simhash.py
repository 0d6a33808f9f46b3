"""SimHash near-duplicates: fingerprints of word shingles, linked when few of their 64 bits differ.

Distinct fingerprints are compared, never documents, so a group of exact copies
counts once.  Two fingerprints that differ in at most ``max_bits`` of 64 bits
agree on at least one of ``max_bits + 1`` bit segments; rows that share a
segment's value meet in one group.  Inside a group a hierarchical index over
the fingerprints in Gray-code order finds the pairs: neighbours in that order
share most of their bits, each node keeps the pattern that all fingerprints
below it have in common, and two nodes whose patterns already differ in too many
bits are dropped with everything below them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm import components, pairing
from prognos.llm.words import as_bytes
from prognos.session import checkpoint_dir

SEED = 42
FANOUT = 16
#: Distinct fingerprints in a block; larger groups are compared block by block.
BLOCK_ROWS = 8192


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """64-bit SimHash of a lower-cased text: a bit is set when over half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())),
                         dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 8192):
        bits = np.unpackbits(hashes[at: at + 8192].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint as signed 64-bit integer) of every document; NULL and wordless texts have fingerprint 0."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def run(batches):
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in as_bytes(batch.column("text")).to_pylist()]
            prints = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), prints], names=["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(pattern, mask of the bits it fixes) per node, from the codes themselves up to one short level."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        pattern, mask = levels[-1]
        at = np.arange(0, len(pattern), FANOUT)
        every = np.bitwise_and.reduceat(pattern, at)
        some = np.bitwise_or.reduceat(pattern, at)
        shared = np.bitwise_and.reduceat(mask, at) & ~(every ^ some)
        levels.append((every & shared, shared))
    return levels


def close_pairs(left: np.ndarray, right: np.ndarray, max_bits: int, step: int = 4096):
    """Yields (i, j) index arrays of all pairs within ``max_bits``; both inputs are in Gray order.

    The two indexes are descended together.  A pair of nodes survives only if the
    bits fixed in both differ in at most ``max_bits`` places.
    """
    a, b = _levels(left), _levels(right)
    depth = max(len(a), len(b))
    a += [a[-1]] * (depth - len(a))
    b += [b[-1]] * (depth - len(b))

    def near(level, i, j):
        (pa_, ma), (pb, mb) = a[level], b[level]
        return np.bitwise_count((pa_[i] ^ pb[j]) & ma[i] & mb[j]) <= max_bits

    def below(levels, level, nodes):
        """Children of each node, as a (nodes, fanout) array with -1 for none."""
        if levels[level] is levels[level - 1]:
            return nodes[:, None]
        kids = nodes[:, None] * FANOUT + np.arange(FANOUT)
        return np.where(kids < len(levels[level - 1][0]), kids, -1)

    top_i, top_j = (x.ravel() for x in np.meshgrid(np.arange(len(a[-1][0])), np.arange(len(b[-1][0])), indexing="ij"))
    stack = [(depth - 1, top_i, top_j)]
    while stack:
        level, i, j = stack.pop()
        keep = near(level, i, j)
        i, j = i[keep], j[keep]
        if level == 0:
            if len(i):
                yield i, j
            continue
        for at in range(0, len(i), step):
            ki, kj = below(a, level, i[at: at + step]), below(b, level, j[at: at + step])
            ii = np.repeat(ki, kj.shape[1], axis=1).ravel()
            jj = np.tile(kj, (1, ki.shape[1])).ravel()
            real = (ii >= 0) & (jj >= 0)
            stack.append((level - 1, ii[real], jj[real]))


def _unit_links(table: pa.Table, max_bits: int) -> pa.RecordBatch:
    codes = table.column("fingerprint").to_numpy().view(np.uint64)
    second = table.column("side").to_numpy() == 1
    sides = [codes[~second], codes[second]]
    sides = [s[np.argsort(gray_rank(s))] for s in sides]
    every = np.concatenate(sides)
    root = np.arange(len(every))
    left, right, shift = (sides[0], sides[1], len(sides[0])) if second.any() else (sides[0], sides[0], 0)
    for i, j in close_pairs(left, right, max_bits):
        root = components.join_roots(root, i, j + shift)
    linked = root != np.arange(len(every))
    return pa.RecordBatch.from_arrays([pa.array(every[linked].view(np.int64)), pa.array(every[root[linked]].view(np.int64))],
                                      names=["a", "b"])


def fingerprint_links(codes: DataFrame, max_bits: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Per group a spanning set of links is returned, not every pair.
    """
    parts = max_bits + 1
    edges = [round(64 * k / parts) for k in range(parts + 1)]
    keys = [F.xxhash64(F.lit(k), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - hi), 64 - hi + lo))
            for k, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    keyed = codes.select("fingerprint", F.explode(F.array(*keys)).alias("segment"))
    dealt = pairing.deal(keyed, "segment", F.col("fingerprint"), block_rows)
    return pairing.per_unit(dealt, "segment", lambda t: _unit_links(t, max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component) for every document; ``component`` is the smallest id reachable by links.

    Fingerprints link at ``max_bits`` or fewer differing bits.  NULL, empty and
    wordless texts share fingerprint 0.  Repeated ids keep one row each.  An
    empty table gives an empty result; a NULL id is kept but never names a component
    unless its whole component has no other id.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, text, doc_id, shingle_words).checkpoint()
    codes = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    groups = components.connected_components(fingerprint_links(codes, max_bits))
    grouped = codes.join(groups, codes["fingerprint"] == groups["id"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component"))
    named = grouped.join(smallest, "group").select("fingerprint", "component").checkpoint()
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id."""
    found = near_duplicates(docs, text, doc_id, shingle_words, max_bits)
    extra = found.filter(F.col("id") != F.col("component")).select(F.col("id").alias("_extra")).distinct()
    return docs.join(extra, docs[doc_id] == extra["_extra"], "left_anti")
