"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or user and assistant take turns, starting with the user
and ending with the assistant; one system turn may stand first.  Turns are kept, deleted or given to the other speaker, and
empty turns are inserted, at the smallest total cost.

Conversations are streamed, never gathered: rows are partitioned by conversation and
sorted by turn, and the optimisation carries four costs from row to row and from
batch to batch, so a conversation of any length needs the same memory.  It runs from the last turn to
the first and leaves one byte per row that says which edit is best in each of the four states;
a second walk, from the first turn on, follows these bytes.  They travel as a column, which Spark's sort spills to disk when it has to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Edits in the order that settles ties, and what each costs.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
COSTS = (3, 2, 0, 2)
#: Leaving a truncated turn in place costs this much on top.
TRUNCATED_COST = 1

#: States: nothing said yet, after the system turn, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next user or assistant turn; which of the two it is follows from the state.
ONWARD = (USER, USER, ASSISTANT, USER)
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
#: Costs of ending in each state: what is missing has to be inserted.
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

FAULTS = ("blank", "duplicate", "truncated")
WHITE = r"\x20\x09-\x0D"


def _edit_options(state: int, kind: int) -> Iterator[tuple[int, int, int]]:
    """(edit, cost, next state) of each way to use up a row; ``kind`` is its speaker (0 to 3) times 2 plus 1 if truncated, or 8."""
    yield DELETE, COSTS[DELETE], state
    if kind == 8:
        return
    speaker, extra = kind // 2, (kind % 2) * TRUNCATED_COST
    onward = ONWARD[state]
    if speaker == 0 and state == START:
        yield KEEP, extra, SYSTEM
    if speaker == onward - 1:
        yield KEEP, extra, onward
    yield REROLE, COSTS[REROLE] + extra, onward


@lru_cache(maxsize=None)
def _step_back(costs: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], int]:
    """Costs from before a row on, given those after it, and the best edit per state (two bits each).

    Costs are relative to the smallest, so only a few dozen different tuples ever occur.
    """
    used = [min(c + costs[to] for _, c, to in _edit_options(s, kind)) for s in range(4)]
    best = list(used)
    for _ in range(3):                                 # more insertions in a row never pay
        best = [min(used[s], COSTS[INSERT] + best[ONWARD[s]]) for s in range(4)]
    choices = 0
    for s in range(4):
        good = [e for e, c, to in _edit_options(s, kind) if c + costs[to] == best[s]]
        if COSTS[INSERT] + best[ONWARD[s]] == best[s]:
            good.append(INSERT)
        choices |= min(good) << 2 * s
    low = min(best)
    return tuple(c - low for c in best), choices


def _weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``choices`` to rows that come conversation by conversation, last turn first."""
    costs, before = AT_END, 1
    for frame in frames:
        choices = np.empty(len(frame), np.int16)
        for i, (at, kind) in enumerate(zip(frame["at"].tolist(), frame["kind"].tolist())):
            if before == 1:
                costs = AT_END
            costs, choices[i] = _step_back(costs, kind)
            before = at
        yield frame.assign(choices=choices)


def _follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edited turns of rows that come conversation by conversation, first turn first."""
    state, place, last = START, 0, None

    def missing():
        """Turns still to be inserted where a conversation ends."""
        nonlocal state, place
        while state in (SYSTEM, USER):
            state, place = ONWARD[state], place + 1
            yield INSERT, SPEAKER[state], place

    for frame in frames:
        rows, edits, roles, places = [], [], [], []    # row -1 is the last one of the batch before
        for i, (at, kind, choices) in enumerate(zip(frame["at"].tolist(), frame["kind"].tolist(), frame["choices"].tolist())):
            if at == 1:
                for edit, role, n in missing():
                    rows.append(i - 1), edits.append(edit), roles.append(role), places.append(n)
                state, place = START, 0
            while True:
                edit, place = choices >> 2 * state & 3, place + 1
                role = None
                if edit == KEEP and state == START and kind < 2:
                    state = SYSTEM
                elif edit != DELETE:
                    state = ONWARD[state]
                    role = None if edit == KEEP else SPEAKER[state]
                rows.append(i), edits.append(edit), roles.append(role), places.append(place)
                if edit != INSERT:
                    break
        yield _edited(frame, last, np.array(rows, np.int64), np.array(edits, np.int8), np.array(roles, object), places)
        last = frame.iloc[-1:] if len(frame) else last
    tail = list(missing())
    if tail:
        edits, roles, places = zip(*tail)
        yield _edited(last.iloc[:0], last, np.full(len(tail), -1), np.array(edits, np.int8), np.array(roles, object), places)


def _edited(frame: pd.DataFrame, last: pd.DataFrame | None, rows: np.ndarray, edits: np.ndarray, roles: np.ndarray, places) -> pd.DataFrame:
    def column(name, inserted=None):
        values = frame[name].to_numpy(dtype=object)
        before = [None] if last is None else last[name].to_numpy(dtype=object)
        out = np.concatenate([values, before])[rows]   # index -1 is the appended value
        if inserted is not None:
            out[edits == INSERT] = inserted[0]
        return out

    none, given = (None,), column("role", (None,))
    return pd.DataFrame({
        "conversation": column("conversation"), "place": np.array(places, np.int64), "edit": np.array(list(EDITS), object)[edits],
        "role": np.where(np.equal(roles, None), given, roles), "text": column("text", ("",)), "turn": column("turn", none),
        "given_role": given, "fault": column("fault", none)})


def _turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn with its number ``at``, its first ``fault`` and its ``kind``, partitioned by conversation."""
    t = F.coalesce(F.col(text), F.lit(""))
    own = rows.select(F.col(conversation).cast("string").alias("conversation"), F.col(turn).cast("string").alias("turn"),
                      F.col(turn).alias("_turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), t.alias("text"))
    order = [F.asc_nulls_first("_turn"), "role", "text"]
    same = Window.partitionBy("conversation", "role", F.xxhash64("text"), F.crc32("text")).orderBy(*order)
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE}]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated"))
    speaker = F.coalesce(*[F.when(F.startswith("role", F.lit(c)), i) for i, c in enumerate("sua")], F.lit(3))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 8).otherwise(speaker * 2 + F.col("fault").isNotNull().cast("int"))
    # Both windows and all sorts keep to this one partitioning.
    numbered = own.repartition("conversation").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).withColumn(
        "at", F.row_number().over(Window.partitionBy("conversation").orderBy(*order, "copy")))
    return numbered.select("conversation", "turn", "role", "text", "fault", F.col("at").cast("bigint"), kind.cast("int").alias("kind"))


def _repaired(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Edited turns; each conversation's rows follow each other in one partition, in order."""
    turns = _turns(rows, conversation, turn, role, text)
    fields = "conversation string, turn string, role string, text string, fault string, at bigint, kind int"
    weighed = turns.sortWithinPartitions("conversation", F.desc("at")).mapInPandas(_weigh, f"{fields}, choices smallint")
    return weighed.sortWithinPartitions("conversation", "at").mapInPandas(
        _follow, "conversation string, place bigint, edit string, role string, text string, turn string, given_role string, fault string")


def repair(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """All turns with the edit made to each, and the inserted ones; the repaired conversation is every row but the deleted ones.

    Columns: ``conversation`` id and ``turn`` named as in ``rows``, ``place`` (from 1), ``edit`` (D delete, I insert, K keep, R give to the
    other speaker), ``role``, ``text``, ``given_role`` and ``fault`` (blank, duplicate, truncated or NULL).

    Turns are taken in order of ``turn``, NULL first; equal ones by role and text.  A NULL role or text counts as empty.  A turn whose
    role and text stood earlier in the conversation is a duplicate, repeated rows included.  Rows with a
    NULL conversation id form one conversation.  An empty table gives an empty result; other columns are left out.
    """
    types = {c: rows.schema[c].dataType for c in (conversation, turn)}
    done = _repaired(rows, conversation, turn, role, text)
    return done.select(F.col("conversation").cast(types[conversation]).alias(conversation), "place", "edit", F.col("role"), F.col("text"),
                       F.col("turn").cast(types[turn]).alias("turn"), "given_role", "fault")


class _Tally:
    """Running figures of one conversation."""

    def __init__(self, conversation):
        self.conversation, self.audit, self.digest, self.lines = conversation, [], hashlib.sha256(), 0
        self.faults, self.illegal, self.cost = dict.fromkeys(FAULTS, 0), 0, 0
        self.first = self.turn = self.before = None
        self.turns = 0

    def add(self, edit, role, text, turn, given, fault):
        self.audit.append(edit)
        self.cost += COSTS[EDITS.index(edit)]
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
            self.cost += TRUNCATED_COST if fault == "truncated" else 0
        if edit == "I":
            return
        if fault is not None:
            self.faults[fault] += 1
        if self.before is not None:
            self.illegal += self.before[:1] + given[:1] not in ("su", "ua", "au")
        self.before = given
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1

    def row(self):
        gaps = int(self.turn) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


_REPORT = {"conversation": "string", "gaps": "bigint", **dict.fromkeys(FAULTS, "bigint"), "illegal": "bigint", "cost": "bigint",
           "audit": "string", "repaired_sha256": "string"}


def _fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tally = None
    for frame in frames:
        done = []
        columns = [frame[c].tolist() for c in ("conversation", "place", "edit", "role", "text", "turn", "given_role", "fault")]
        for conversation, place, *turn in zip(*columns):
            if place == 1:
                if tally is not None:
                    done.append(tally.row())
                tally = _Tally(conversation)
            tally.add(*turn)
        yield pd.DataFrame(done, columns=list(_REPORT))
    if tally is not None:
        yield pd.DataFrame([tally.row()], columns=list(_REPORT))


def report(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what was wrong, what the repair costs, and a digest of the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last one (``turn`` must be an integer), ``blank``, ``duplicate`` and ``truncated``
    each turn's first fault, ``illegal`` neighbouring turns that may not follow each other.  ``audit`` holds
    the edits' letters in order; ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    See ``repair`` for NULLs, ties and repeated rows.
    """
    # Edited turns come in order and conversation by conversation, so they are folded where they are.
    found = _repaired(rows, conversation, turn, role, text).mapInPandas(_fold, ", ".join(f"{k} {v}" for k, v in _REPORT.items()))
    key: Column = F.col("conversation").cast(rows.schema[conversation].dataType).alias(conversation)
    return found.select(key, *list(_REPORT)[1:])
