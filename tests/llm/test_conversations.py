"""Conversation repair against a search over all edits. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from prognos.llm import conversations
from prognos.session import checkpoint_dir

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place int"


@pytest.fixture(scope="module", autouse=True)
def folder(spark):
    return checkpoint_dir(spark)


def cheapest(rows):
    """(faults, illegal neighbours, cost, audit, lines) by trying edits in order of cost and spelling."""
    faults, seen, kinds = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        kind = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        kinds.append(kind)
        if kind:
            faults[kind] += 1
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, said, lines = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            return (*faults.values(), illegal, cost, audit, "\n".join(lines))
        if (i, said[-1:]) in done:
            continue
        done.add((i, said[-1:]))
        turn = "assistant" if said[-1:] == "u" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", i, said + turn[0], (*lines, f"{turn}:")))
        if i == len(rows):
            continue
        _, role, text = rows[i]
        heapq.heappush(queue, (cost + 3, audit + "D", i + 1, said, lines))
        if kinds[i] in (None, "truncated"):
            extra = cost + (kinds[i] is not None)
            if role[:1] == turn[0] or (role[:1] == "s" and not said):
                heapq.heappush(queue, (extra, audit + "K", i + 1, said + role[0], (*lines, f"{role}:{text}")))
            heapq.heappush(queue, (extra + 2, audit + "R", i + 1, said + turn[0], (*lines, f"{turn}:{text}")))


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(3)
    texts = ["Hello.", "Why?", "no end", " \n", "", "Fine!  ", "é.", "A B."]
    out = {}
    for c in range(150):
        turns = sorted(rng.choices([None, *range(9)], k=rng.randint(1, 9)), key=lambda t: (t is not None, t or 0))
        rows = [(t, rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), rng.choice(texts)) for t in turns]
        out[c] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    return out


def rows_of(spark, talks):
    rows = [(c, t, role or None, text or None, "x", 7) for c, turns in talks.items() for t, role, text in turns]
    random.Random(4).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_report_finds_the_cheapest_edits(spark, talks):
    got = {r["conv_id"]: r for r in conversations.report(rows_of(spark, talks)).collect()}
    assert got.keys() == talks.keys()
    for c, turns in talks.items():
        *figures, lines = cheapest(turns)
        r = got[c]
        assert [r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]] == figures
        assert r["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        known = {t for t, _, _ in turns if t is not None}
        assert r["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)


def test_repair_returns_the_turns(spark, talks):
    found = {}
    for r in conversations.repair(rows_of(spark, talks)).orderBy("conv_id", "place").collect():
        found.setdefault(r["conv_id"], []).append(r)
    for c, turns in talks.items():
        assert [r["place"] for r in found[c]] == list(range(1, len(found[c]) + 1))
        assert "\n".join(f"{r['role']}:{r['text']}" for r in found[c] if r["edit"] != "D") == cheapest(turns)[-1]
        assert [r["turn"] for r in found[c] if r["edit"] != "I"] == [t for t, _, _ in turns]


def test_conversations_longer_than_a_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        talk = {1: [(t, "user" if t % 3 else "assistant", f"Line {t}.") for t in range(100)], 2: [(0, "user", "Hi.")], None: [(0, "system", "Be kind.")]}
        got = {r["conv_id"]: r for r in conversations.report(rows_of(spark, talk)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for c, turns in talk.items():
        *_, cost, audit, lines = cheapest(turns)
        assert (got[c]["cost"], got[c]["audit"]) == (cost, audit)
        assert got[c]["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_no_conversations(spark):
    assert conversations.report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).collect() == []
