"""The corpus pipeline on a small folder of invented documents, with repeated and missing ids and clashing column names."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from prognos.llm import queries, tokens
from prognos.session import checkpoint_dir

SCHEMA = ("doc_id long, text string, lang string, n_chars int, score string, ambiguous int, lang_pred double, n_words string, "
          "n_removed string, row string, doc int, id string, fingerprint int, component string, sequence_id string")


def prose(seed, words=60):
    """Invented text of two languages that share no letter pair."""
    rng = random.Random(seed)
    sounds = ["ka", "lo", "mi", "tu", "re"] if seed % 2 else ["bsh", "gry", "vzd", "plj", "qwx"]
    return " ".join("".join(rng.choices(sounds, k=rng.randint(2, 4))) for _ in range(words))


def row(i, text, lang):
    return (i, text, lang, len(text or ""), "x", 1, 0.5, "y", "z", "r", 2, "i", 3, "c", "s")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    checkpoint_dir(spark)
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = prose(901, 30)
    texts = [(i, prose(i)) for i in range(30)]
    texts += [(30, texts[3][1]), (None, texts[4][1]), (7, prose(101)), (7, prose(102)), (7, prose(102)), (None, prose(103)), (None, prose(105))]
    texts += [(40, f"{prose(107)} {passage} {prose(109)}"), (41, f"{prose(111)} {passage} {prose(113)}"), (42, f"{prose(115)} {prose(903, 12)}")]
    texts += [(50, None), (51, ""), (52, "  12 !")]
    rows = [row(i, t, "ab"[(t or "")[:1] in "klmtr"] if n % 3 else None) for n, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", prose(903, 12)), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts, passage


def test_stages_keep_every_document_that_they_should(spark, folder):
    path, texts, passage = folder
    docs = queries.documents(spark, path)
    want = sorted(((i, t) for i, t in texts if t and t[:1].isalpha()), key=str)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, path)
        assert found.columns == docs.columns and found.dtypes == docs.dtypes
        found = found.checkpoint()
        rows = found.collect()
        if name == "near_duplicates":                  # the copies with id 30, without an id and with a repeated id go
            want.remove((30, texts[3][1])), want.remove((None, texts[4][1])), want.remove((7, prose(102)))
        if name == "repeated_passages":
            want = [(i, t.replace(f"{passage} ", "") if i == 41 else t) for i, t in want]
        if name == "benchmark_leaks":
            want = [(i, t) for i, t in want if i != 42]
        assert sorted(((r["doc_id"], r["text"]) for r in rows), key=str) == sorted(want, key=str), name
        assert all(r["n_chars"] == len(r["text"]) and r["score"] == "x" and r["row"] == "r" for r in rows)
        docs = found


def test_run_packs_the_tokens_of_every_document(spark, folder):
    path, _, _ = folder
    pieces = corpus_pipeline.run(spark, path).collect()
    docs = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.keep_known_languages(spark, queries.documents(spark, path), path), path)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, corpus_pipeline.cut_repeated_passages(spark, docs, path), path).collect()
    encoder = tokens.encoder(tokens.share(spark, queries.tokenizer_path()))
    want = sorted((str(r["doc_id"]), encoder.encode(r["text"].encode()) + np.zeros(1, "<u4").tobytes()) for r in kept)
    assert sorted((str(p["doc_id"]), bytes(p["tokens"])) for p in pieces) == want
    placed = {}
    for p in pieces:
        placed.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in placed.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_rows_without_usable_ids_are_packed_one_by_one(spark, folder):
    docs = spark.createDataFrame([row(1, "alpha", "a"), row(1, "beta", "a"), row(1, "alpha", "a"), row(None, "beta", "a"), row(None, None, "a")], SCHEMA)
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder[0]).collect()
    assert sorted((p["doc_id"] or 0, p["length"]) for p in pieces) == [(0, 1), (0, 2), (1, 2), (1, 2), (1, 2)]


def test_an_empty_table_passes_through(spark, tmp_path, folder):
    queries.documents(spark, folder[0]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    queries.benchmark(spark, folder[0]).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
