"""The corpus jobs' results, column by column, against plain recounts of a small invented corpus with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from prognos.llm import queries

SPACED, ALNUM = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ids_crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    vocabulary = [*"abcdefghijklmnopqrstuvwxyz", "MIT", "License", "Été", "x-1", "general", "public"]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = draw(35)
    out = [" ".join(draw(rng.randint(0, 60)) + (shared if i % 4 == 0 else []) + draw(5)) for i in range(40)]
    return [*out, out[0], None, "", " \n", "of " * 3000, "MIT License, apache\tLICENSE; General Public license", " ".join(shared[:12]), "🙂"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(3 * i, t, None if i % 9 == 0 else f"s{i % 4}", "en", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_words int").repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [(10, " ".join(texts[0].split()[-30:-15])), (9, "general, PUBLIC license"), (8, None), (7, "--"), (6, "not in any text at all")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, items


def by_id(df):
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def test_fingerprints(spark, folder, texts):
    got = by_id(queries.near_duplicate_documents(spark, folder[0]))
    for i, text in enumerate(texts):
        words = re.findall(SPACED, lowered(text))
        shingles = [" ".join(words[k: k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[3 * i]["fingerprint"] == f"{value:016x}"
    assert got[120]["component_id"] == 0 and len(got) == len(texts)


def test_shards(spark, folder, texts):
    got = by_id(queries.curve_shards(spark, folder[0]))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        assert (got[3 * i]["size"], got[3 * i]["text_crc32"], got[3 * i]["law"]) == (len(raw) + 16, zlib.crc32(raw), "rows")
    places = sorted((r["shard"], r["slot"]) for r in got.values())
    counts = [sum(s == k for s, _ in places) for k in range(40)]
    assert places == [(k, j) for k in range(40) for j in range(counts[k])] and max(counts) - min(counts) <= 1


def test_token_files_and_packing(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    files, start = by_id(queries.token_id_files(spark, folder[0])), 0
    for i, own in enumerate(ids):
        r = files[3 * i]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(own) + 1, ids_crc([*own, 2]))
        start += len(own) + 1
    pieces = {(r["doc_id"], r["piece"]): r for r in queries.packed_pieces(spark, folder[0]).collect()}
    want = {(3 * i, k // 2048): (k, [*own, 0][k: k + 2048]) for i, own in enumerate(ids) for k in range(0, len(own) + 1, 2048)}
    assert {k: (r["start"], r["length"], r["ids_crc32"]) for k, r in pieces.items()} == {k: (s, len(p), ids_crc(p)) for k, (s, p) in want.items()}
    ends = {}
    for r in sorted(pieces.values(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(ends.values()) // 2048) + 1


def test_benchmark_overlap(spark, folder, texts):
    path, items = folder
    got = by_id(queries.benchmark_overlap(spark, path))
    for i, text in enumerate(texts):
        words, hit, found = re.findall(ALNUM, lowered(text)), set(), set()
        for item, wording in items:
            own = re.findall(ALNUM, lowered(wording))
            n = min(10, len(own))
            for window in ({tuple(own[k: k + n]) for k in range(len(own) - n + 1)} if n else ()):
                for k in range(len(words) - n + 1):
                    if tuple(words[k: k + n]) == window:
                        hit.update(range(k, k + n))
                        found.add(str(item))
        r = got[3 * i]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(words), len(hit), len(found), bool(hit))
        assert r["items_sha256"] == sha(",".join(sorted(found)))
    assert got[0]["contaminated"]


def test_repeated_passages(spark, folder, texts):
    got, seen = by_id(queries.repeated_passages(spark, folder[0])), set()
    for i, text in enumerate(texts):
        words, gone = re.findall(SPACED, text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k: k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        r = got[3 * i]
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))
        assert r["kept_sha256"] == sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    assert got[12]["n_removed"] >= 35


def test_license_phrases(spark, folder, texts):
    got = by_id(queries.license_labels(spark, folder[0]))
    for i, text in enumerate(texts):
        words = re.findall(ALNUM, lowered(text))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k: k + len(phrase.split())] == phrase.split()]
        starts, r = [k for k, _ in places], got[3 * i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places})) and 0 <= r["score"] <= 1
        assert {label for _, label in places} <= set(r["labels"].split(","))


def test_reserved_rights_are_no_license(spark, tmp_path):
    notice = "Copyright (c) 2020 by Some Body all rights reserved"
    texts = ["Licensed under the Apache License, Version 2.0. " + notice, "mit license " + notice, notice, "nothing"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(queries.license_labels(spark, str(tmp_path)))
    assert [got[i]["score"] for i in range(4)] == [1.0, 0.5, 0.25, 0.0]
    assert got[2]["labels"] == "copyright-notice"
