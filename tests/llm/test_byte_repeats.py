"""Byte-level repeats against a walk over all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from prognos.llm import byte_repeats, suffixes
from prognos.session import checkpoint_dir

SCHEMA = "doc_id long, text string, kept string, n_bytes int"


def test_equal_windows_of_small_texts():
    rng = np.random.default_rng(1)
    for case in range(150):
        length = int(rng.integers(1, 9))
        texts = [rng.integers(0, int(rng.integers(1, 4)), int(rng.integers(0, 40))).astype(np.uint8) for _ in range(int(rng.integers(1, 8)))]
        texts += texts[:1] if case % 3 else []
        at, group = suffixes.equal_windows(np.concatenate(texts), np.cumsum([len(t) for t in texts]), length)
        got, want, base = {}, {}, 0
        for a, g in zip(at.tolist(), group.tolist()):
            got.setdefault(g, set()).add(a)
        for t in texts:
            for i in range(len(t) - length + 1):
                want.setdefault(t[i:i + length].tobytes(), set()).add(base + i)
            base += len(t)
        assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def walked(rows, length):
    """(kept bytes, removed, spans) per id, first occurrences in order of id."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - length + 1):
            window = raw[p:p + length]
            if window in seen:
                gone[p:p + length] = [True] * length
            seen.add(window)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[i] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), spans)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["alpha", "Beta", "gamma,", "été", "\n", "\x00", "of", "the", "🙂"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    common = prose(30)
    texts = [f"{prose(rng.randint(0, 30))}{common[rng.randint(0, 40):]}{prose(rng.randint(0, 30))}" for _ in range(150)]
    texts += [texts[0], texts[1] + " tail", None, "", "a" * 3000, "ab" * 500, common, f"é{'x' * 40}", f"è{'x' * 40}"]
    return list(enumerate(texts))


def removed(spark, rows, **options):
    checkpoint_dir(spark)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    return byte_repeats.remove_repeated_bytes(docs, **options).collect()


@pytest.mark.parametrize("length, group_rows", [(40, 6000), (40, 3), (100, 6000), (5, 50)])
def test_cuts_what_stands_earlier(spark, rows, length, group_rows):
    got = removed(spark, rows, length=length, group_rows=group_rows)
    assert {r["id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got} == walked(rows, length)


def test_long_texts_are_scanned_in_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(byte_repeats, "CHUNK_BYTES", 1000)
    long = [(0, "".join(t or "" for _, t in rows)), *[(i + 1, t) for i, t in rows]]
    raw = long[0][1].encode()
    _, _, _, _, start, stop, _, _ = next(byte_repeats._scan(pa.array([raw], pa.large_binary()), 40))
    covered = np.concatenate([np.arange(a, b) for a, b in zip(start, stop)])
    assert covered.tolist() == list(range(len(raw) - 39))
    got = {r["id"]: r["n_removed"] for r in removed(spark, long, length=40)}
    assert got == {i: w[2] for i, w in walked(long, 40).items()}


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(chr(33 + i * i % 90) for i in range(200))
    got = removed(spark, [(1, text), (1, text), (None, text), (2, f"new {text}")], length=50)
    own = walked([(1, text)], 50)[1][2]                 # repeats inside the text itself
    assert sorted((r["id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, own), (1, own), (2, 200)]


def test_no_documents(spark):
    assert removed(spark, []) == []
