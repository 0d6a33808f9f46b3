"""Corpus operators against brute-force versions on small invented texts, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from prognos.llm import (backoff, components, decontaminate, language, licenses, packing, repeats, sharding, simhash,
                         token_files, vectors)
from prognos.session import checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, id string, row int"


@pytest.fixture(scope="module", autouse=True)
def folder(spark):
    return checkpoint_dir(spark)


def corpus(spark, texts):
    """Invented documents with extra columns named like the operators' own helpers."""
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "xx", f"n{i}", i % 3) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "été", "x1", "of", "the"]
    out = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 70))) for _ in range(120)]
    return [*out, out[3], out[3], out[9] + " tail", None, "", "  \n ", "of " * 400, "ÉÉ 12 !!", "🙂 - 🙂"]


def roots(n, near):
    root = np.arange(n)
    for i in range(n):
        root = components.join_roots(root, np.array([i] * len(near[i]), dtype=int), np.array(near[i], dtype=int))
    return root


def test_simhash_matches_all_pairs(spark, texts):
    docs = corpus(spark, texts)
    got = {r["id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    near = [[j for j, q in enumerate(prints) if bin(p ^ q).count("1") <= 4] for p in prints]
    assert [got[i]["component"] for i in range(len(texts))] == roots(len(texts), near).tolist()
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component"] for r in got.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_bits_by_hand():
    import xxhash
    shingles = [b"a b c d", b"b c d e"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    assert simhash.fingerprint(b"A b\tc d  E") == hashes[0] & hashes[1]
    assert simhash.fingerprint(b"one Two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_large_groups_are_compared_block_by_block(spark):
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 2**63, 5, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 800)).astype(np.uint64)
    codes = np.unique(np.concatenate([centre[rng.integers(0, 5, 800)] ^ flips[0] ^ flips[1], rng.integers(0, 2**63, 200, dtype=np.uint64)]))
    near = [np.flatnonzero(np.bitwise_count(c ^ codes) <= 4).tolist() for c in codes]
    root, signed = roots(len(codes), near), codes.view(np.int64)
    want = {int(c): min(int(x) for x in signed[root == r]) for c, r in zip(signed, root) if (root == r).sum() > 1}
    df = spark.createDataFrame([(int(c),) for c in signed], "fingerprint long")
    got = components.connected_components(simhash.fingerprint_links(df, 4, block_rows=100)).collect()
    assert {r["id"]: r["component"] for r in got} == want


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(500, x) for x in range(501, 560)] + [(7, 7), (None, 3)]
    got = {r["id"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {i: 500 for i in range(500, 560)}


def cut_by_hand(texts, n):
    seen, out = set(), []
    for t in texts:
        words = (t or "").encode().split()
        gone = set()
        for p in range(len(words) - n + 1):
            key = tuple(words[p: p + n])
            gone |= set(range(p, p + n)) if key in seen else set()
            seen.add(key)
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("window,bits", [(4, 21), (20, 27)])
def test_repeats_match_exact_removal(spark, texts, window, bits):
    docs = corpus(spark, texts)
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs, window=window, sketch_bits=bits, joiner=" ").collect()}
    assert [(got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) for i in range(len(texts))] == cut_by_hand(texts, window)
    plain = {r["doc_id"]: r for r in repeats.remove_repeats(docs, window=window, sketch_bits=bits).collect()}
    assert all(plain[i]["text"] == t for i, t in enumerate(texts) if not plain[i]["n_removed"])
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_contamination_matches_word_by_word_search(spark, texts):
    items = [(1, texts[0] or "a b"), (2, "of THE"), (3, None), (4, ""), (5, texts[10]), (6, texts[10])]
    bench = spark.createDataFrame(items, "item_id long, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))

    grams = {}
    for item, t in items:
        w = words(t)
        n = min(10, len(w))
        for p in range(len(w) - n + 1 if n else 0):
            grams.setdefault(tuple(w[p: p + n]), set()).add(item)
    want = {}
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for gram, owners in grams.items():
            for p in range(len(w) - len(gram) + 1):
                if tuple(w[p: p + len(gram)]) == gram:
                    hit |= set(range(p, p + len(gram)))
                    found |= owners
        want[i] = (len(w), len(hit), sorted(found))
    docs = corpus(spark, texts)
    got = {r["id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in decontaminate.contamination(docs, bench).collect()}
    assert got == want
    clean = decontaminate.remove_contaminated(docs, bench)
    assert sorted(r["doc_id"] for r in clean.collect()) == [i for i, v in want.items() if not v[1]]
    assert decontaminate.contamination(docs, bench.limit(0)).filter("n_hit > 0").count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_round_trip(spark, texts, tokenizer, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    texts = [*texts, "<|endoftext|> <|ENDOFTEXT|>", "it's ΣΑΣ İx ﬁ é", "日本語 a b"]
    path = token_files.write(corpus(spark, texts), str(tmp_path / "ids"), tokenizer, end_id=2)
    rows = token_files.read(spark, path)
    at = 0
    for r, crc in zip(rows.orderBy("doc_id").collect(), token_files.with_checksum(rows).orderBy("doc_id").collect()):
        want = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["tokens"], r["start"], r["n_tokens"]) == (want, at, len(want))
        assert crc["ids_crc32"] == zlib.crc32(np.array(want, "<u4").tobytes())
        at += len(want)


def test_packing_places_every_piece_once(spark, texts, tokenizer):
    pieces = packing.token_pieces(corpus(spark, texts), tokenizer, end_id=0, capacity=64)
    placed = packing.pack(pieces, capacity=64).toPandas()
    assert len(placed) == pieces.count()
    for _, s in placed.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(s["length"])
        assert ends.iloc[-1] <= 64 and (s["offset"] == ends - s["length"]).all()
    whole = placed.sort_values("piece").groupby("doc_id")
    assert all((p["length"].iloc[:-1] == 64).all() for _, p in whole)
    assert placed["sequence_id"].nunique() <= 1.05 * placed["length"].sum() / 64 + 1
    assert packing.pack(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("share,min_count", [(1e-6, 2), (0.02, 2), (1.0, 2), (0.02, 1), (0.02, 5)])
def test_backoff_scores_match_counting_by_hand(spark, texts, share, min_count):
    texts = [*texts, "rare1 rare2 of rare1 rare2", "rare3 of once1 once2", "the rare3 rare1 rare2", "many few " * 300 + "few", "few many few"]
    words = [(t or "").encode().lower().split() for t in texts]
    one, two = Counter(w for d in words for w in d), Counter(p for d in words for p in zip(d, d[1:]))
    total = sum(one.values())

    def logs(d):
        mine, own = Counter(d), Counter(zip(d, d[1:]))           # a text doesn't vouch for itself
        for a, b in zip(d, d[1:]):
            n = two[a, b] - own[a, b]
            yield math.log(n / (one[a] - mine[a]) if n >= min_count else 0.4 * max(1, one[b] - mine[b]) / total)

    got = {r["id"]: r for r in backoff.score(corpus(spark, texts), min_share=share, min_count=min_count).collect()}
    for i, d in enumerate(words):
        assert got[i]["n_pairs"] == max(0, len(d) - 1)
        if len(d) > 1:
            assert got[i]["log_score"] == pytest.approx(sum(logs(d)) / (len(d) - 1))
        else:
            assert got[i]["log_score"] is None


def test_a_pair_counts_if_one_other_text_has_it_once(spark):
    # Made-up texts: the first two share one pair, the third is junk that only repeats itself.
    got = {r["id"]: r["log_score"] for r in backoff.score(corpus(spark, ["red kite", "a red kite", "xq zv xq zv xq zv"])).collect()}
    assert got[0] == pytest.approx(0)                            # after its only other "red" comes "kite"
    assert got[1] == pytest.approx(math.log(0.4 * 1 / 11) / 2)
    assert got[2] == pytest.approx(math.log(0.4 * 1 / 11))


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 32))
    rows = np.concatenate([base, base[:20] + 0.1 * rng.standard_normal((20, 32)), base[:5], 3 * base[:5], np.tile(base[7], (30, 1))])
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, []]
    data = [(i, v) for i, v in enumerate([*rows.tolist(), *odd])]
    got = {r["id"]: r for r in vectors.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<double>"), block_rows=16).collect()}
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    root = roots(len(rows), [np.flatnonzero(r).tolist() for r in linked])
    assert [got[i]["n_links"] for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i]["component"] for i in range(len(rows))] == root.tolist()
    assert all((got[i]["n_links"], got[i]["component"]) == (0, i) for i in range(len(rows), len(data)))


def test_vector_links_are_found_at_the_bound(spark):
    """Pairs at a cosine just above 0.95 are the hardest to find; at least 95 per cent of them have to be."""
    rng = np.random.default_rng(4)
    a, noise = rng.standard_normal((2, 1500, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    noise -= (noise * a).sum(axis=1)[:, None] * a
    b = 0.9501 * a + np.sqrt(1 - 0.9501**2) * noise / np.linalg.norm(noise, axis=1)[:, None]
    table = spark.createDataFrame(list(enumerate(np.concatenate([a, b]).tolist())), "vec_id long, embedding array<double>")
    got = {r["id"]: r["component"] for r in vectors.near_duplicates(table).collect()}
    assert sum(got[i + 1500] == i for i in range(1500)) >= 0.95 * 1500


def test_license_templates_and_phrases(spark):
    texts = ["x Released under the MIT License. MIT license", "Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 1.1",
             "Licensed under the terms of the GNU General Public License version 3", "Copyright (c) 2020 by Some Body all rights reserved",
             "Copyright by nobody all rights reserved", None, "", "the mit. License"]
    got = {r["id"]: r for r in licenses.scan(corpus(spark, texts)).collect()}
    assert [got[i]["template_labels"] for i in range(9)] == [["MIT"], ["Apache-2.0"], [], ["GPL-3.0"], ["copyright-notice"], [], [], [], []]
    assert [got[i]["phrase_labels"] for i in range(9)] == [["mit"], ["apache"], ["apache"], ["gpl"], [], [], [], [], ["mit"]]
    assert (got[0]["n_phrases"], got[0]["first_word"], got[0]["last_word"], got[6]["n_words"], got[6]["first_word"]) == (2, 4, 6, 0, None)


def test_common_licenses_are_known_by_notice_and_by_whole_text(spark):
    notices = {
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "GPL-3.0",
        "Licensed under the MIT License": "MIT", "Use of this source code is governed by a BSD-style license": "BSD",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "see https://creativecommons.org/licenses/by-nc-nd/3.0/": "CC-BY-NC-ND-3.0", "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0"}
    plain = lambda wording: re.sub(r"<<\d+>>", "Some Body", re.sub(r"\[\[.*?\]\] ?", "", wording.split("||")[0])).strip()
    whole = {label: plain(wording) for label, wording in licenses.TEMPLATES.items() if label.endswith("-text")}
    cut = [t.rsplit(" ", 1)[0] for t in whole.values()]                # the last word of the terms is missing
    texts = [*notices, *whole.values(), *cut]
    got = {r["id"]: r["template_labels"] for r in licenses.scan(corpus(spark, texts)).collect()}
    for i, label in enumerate([*notices.values(), *whole]):
        assert label in got[i]
    for i, label in enumerate(whole, len(notices) + len(whole)):
        assert label not in got[i]


def test_language_is_learned_from_labelled_texts(spark):
    rng = random.Random(1)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmné"}        # invented languages with letters of their own
    rows = [(i, " ".join("".join(rng.choice(letters[k]) for _ in range(5)) for _ in range(20)), k) for i, k in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id % 3 != 1 OR doc_id < 60"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !?", None), (902, "", "aa")], docs.schema)
    got = {r["doc_id"]: r for r in language.identify(docs.union(odd), model).collect()}
    assert all(got[i]["lang_pred"] == k for i, _, k in rows)
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert {r["lang_pred"] for r in language.identify(docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_hilbert_curve_visits_neighbours_in_turn():
    for dims, bits in ((2, 3), (3, 3)):
        cells = np.array(np.meshgrid(*[np.arange(1 << bits)] * dims)).reshape(dims, -1).T
        order = sharding.hilbert_index(cells, bits)
        assert sorted(order.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(order)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("shards", [7, 40, 500])
def test_shards_differ_by_one_row(spark, texts, shards):
    got = sharding.assign_shards(corpus(spark, texts), ["lang", "row", "doc_id"], shards=shards).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["count", "max"])
    assert len(got) == len(texts) and got["shard"].between(0, shards - 1).all()
    assert len(sizes) == min(shards, len(texts)) and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["count"] == sizes["max"] + 1).all() and not got.duplicated(["shard", "slot"]).any()


def test_shards_can_be_skipped_by_every_dimension(spark):
    """Four languages of 40, 30, 20 and 10 per cent, eight sources and even sizes, all independent of each other."""
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "element_at(array('de','de','de','de','en','en','en','fr','fr','it'), CAST(pmod(xxhash64(id, 1), 10) + 1 AS INT)) AS lang",
        "concat('s', pmod(xxhash64(id, 2), 8)) AS source", "pmod(xxhash64(id, 3), 100000) AS size")
    got = sharding.assign_shards(docs, ["source", "lang", "size"], shards=40).toPandas()
    assert got.groupby("lang")["shard"].nunique().mean() <= 20
    assert got.groupby("source")["shard"].nunique().mean() <= 20
    assert got.groupby(got["size"] // 25000)["shard"].nunique().mean() <= 28


def test_shards_are_written_whole_in_several_files(spark, tmp_path):
    docs = spark.range(1000).selectExpr("id AS doc_id", "id % 7 AS size", "'mine' AS position", "'old' AS shard")
    placed = sharding.assign_shards(docs, ["size"], shards=2).checkpoint()
    assert set(placed.columns) == {"doc_id", "size", "position", "curve", "shard", "slot"}
    sharding.write_shards(placed, str(tmp_path / "out"), files=6)
    assert all(len(list((tmp_path / "out" / f"shard={i}").glob("*.parquet"))) >= 2 for i in range(2))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.select(*placed.columns).exceptAll(placed).count() == 0 and back.count() == 1000


def test_texts_that_begin_alike_lie_in_different_cells(spark):
    names = [None, "", *(f"https://example.org/{i:02}" for i in range(14))]
    docs = spark.createDataFrame([(i, names[i % 16]) for i in range(320)], "doc_id long, source string")
    got = sharding.curve_positions(docs, ["source"]).toPandas().groupby("source", dropna=False)["curve"].agg(["min", "max"])
    assert (got["min"] == got["max"]).all() and got["min"].nunique() == 16
    known = got[got.index.notna()].sort_index()
    assert known["min"].is_monotonic_increasing and got[got.index.isna()]["min"].iloc[0] < known["min"].iloc[0]
