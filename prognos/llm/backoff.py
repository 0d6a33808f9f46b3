"""Language-model scores of documents by stupid backoff over the counts of words and word pairs in all other documents.

The score of a word after another is the share of that pair among the first
word's occurrences; a pair that no other text has falls back to the word's own share, discounted.  A text's own
occurrences are left out, or rare words would vouch for themselves.  So a pair seen once in the corpus never counts and needs
no table entry; every other word and pair has a count of its own.  The tables of these counts grow with the corpus: they are
partitioned by hash and joined to the words and pairs of each document.

Two shortcuts save work and leave the scores as they are.  Entries that reach a fixed share of the corpus, a bounded number,
travel to every task, so no common word is joined.  A bit field over the keys of each table keeps most entries that
stand in no table out of the join; a fuller field lets more of them through.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.llm.words import GRAM_BASES, SPACED, as_bytes, chunks, mix, split_words, word_hashes
from prognos.session import checkpoint_dir

#: Words and pairs with at least this share of all words travel to every task: a million of each at most.
MIN_SHARE = 1e-6
BACKOFF = 0.4

#: Frequent entries are known by their place, below 2**PLACE_BITS; all other keys lie outside that range.
PLACE_BITS = 28
FIELD_BITS = 27
HASHED = np.uint64(1 << 63)


@dataclass
class Level:
    """What every task knows of the words, or of the pairs: counts of the frequent ones, and a bit field over all keys."""

    keys: np.ndarray                                   # sorted
    n: np.ndarray
    n_head: np.ndarray                                 # of a pair's first word
    n_tail: np.ndarray                                 # of a pair's second word, or of the word
    field: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each frequent key, and the key itself of any other."""
        if not len(self.keys):
            return keys
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, keys)

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        """False only for entries that are in no table."""
        slot = _slots(ids)
        return _frequent(ids) | (self.field[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _frequent(ids: np.ndarray) -> np.ndarray:
    return (ids >= 0) & (ids < 1 << PLACE_BITS)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64)) >> np.uint64(64 - FIELD_BITS)).astype(np.int64)


def _pair_keys(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Keys of pairs, from the ids of both words: both places, or else a hash."""
    hashed = mix(head.view(np.uint64) * np.uint64(GRAM_BASES[0]) + tail.view(np.uint64) + np.uint64(2)) | HASHED
    return np.where(_frequent(head) & _frequent(tail), 2 << 2 * PLACE_BITS | head << PLACE_BITS | tail, hashed.view(np.int64))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, compressed by column."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/counts-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _words(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of each word."""
    found = split_words(texts, SPACED, lower=True)
    return np.repeat(np.arange(len(texts)), found.counts), (word_hashes(found) | HASHED).view(np.int64)


def _repeats(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order that puts equal keys of a text side by side, place there of each key's first one, how many there are)."""
    both = mix(key.view(np.uint64) + text.astype(np.uint64) * np.uint64(GRAM_BASES[0]))
    order = np.argsort(both)
    both = both[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(both)), bool), both[1:] != both[:-1])))
    return order, first, np.diff(np.append(first, len(both)))


def _level(table: DataFrame, often: Column) -> Level:
    """The part of a stored table that travels to every task."""

    def slots(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_slots(batch.column(0).to_numpy()))], names=["slot"])

    known = table.filter(often).toPandas().sort_values("key")
    field = np.zeros((1 << FIELD_BITS - 15, 4096), np.uint8)
    bits = table.filter(~often).select("key").mapInArrow(slots, "slot bigint").groupBy(F.shiftright("slot", 15).alias("row")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(32767))).alias("bits"))
    for row, part in bits.collect():
        field[row] = np.frombuffer(part, np.uint8)
    return Level(*(known[c].to_numpy() for c in ("key", "n", "n_head", "n_tail")), field.ravel())


def _word_table(rows: DataFrame) -> tuple[DataFrame, int]:
    """((key, n, n_head, n_tail) of every word seen more than once, number of words); all three figures are the word's count."""

    def count(batches):
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in chunks(texts):
                keys = _words(texts.slice(a, b - a))[1]
                word, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([*word.tolist(), None], pa.int64()), pa.array(np.append(n, len(keys)))], names=["key", "n"])

    counts = _stored(rows.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
                     .filter((F.col("n") > 1) | F.col("key").isNull()))
    total = counts.filter("key IS NULL").agg(F.sum("n")).collect()[0][0] or 0           # the NULL word counts all words
    return counts.filter("key IS NOT NULL").select("key", "n", F.col("n").alias("n_head"), F.col("n").alias("n_tail")), total


def _pair_table(rows: DataFrame, known, words: DataFrame, min_count: int) -> DataFrame:
    """(key, n, n_head, n_tail) of every pair that a text can find ``min_count`` times in others."""

    def count(batches):
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in chunks(texts):
                text, word = _words(texts.slice(a, b - a))
                ids = known.value.places(word)
                some = np.flatnonzero((text[1:] == text[:-1]) & known.value.may_hold(ids[:-1]) & known.value.may_hold(ids[1:]))     # no more frequent than its words
                head, tail = ids[some], ids[some + 1]
                key = _pair_keys(head, tail)
                order = np.argsort(key)
                new = np.flatnonzero(np.diff(key[order], prepend=key[order[:1]] ^ 1) != 0)
                yield pa.RecordBatch.from_arrays([pa.array(head[order[new]]), pa.array(tail[order[new]]), pa.array(np.diff(np.append(new, len(order))))],
                                                 names=["head", "tail", "n"])

    def complete(batches):
        for batch in batches:
            head, tail, n = (batch.column(i).to_numpy() for i in range(3))
            n_head, n_tail = (batch.column(i).fill_null(0).to_numpy().copy() for i in (3, 4))
            for ids, count in ((head, n_head), (tail, n_tail)):
                often = _frequent(ids)
                count[often] = known.value.n[ids[often]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (_pair_keys(head, tail), n, n_head, n_tail)], names=["key", "n", "n_head", "n_tail"])

    counts = _stored(rows.mapInArrow(count, "head bigint, tail bigint, n bigint").groupBy("head", "tail").agg(F.sum("n").alias("n"))
                     .filter(F.col("n") > min_count))
    place = lambda c: F.col(c).between(0, (1 << PLACE_BITS) - 1)
    # A frequent part needs no join: it gets a key that is in no table and spreads its rows.
    wanted = lambda c: F.when(place(c), F.xxhash64("head", "tail").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))).otherwise(F.col(c))
    both = place("head") & place("tail")
    rare = counts.filter(~both).withColumn("_head", wanted("head")).withColumn("_tail", wanted("tail"))
    rare = rare.join(words.select(F.col("key").alias("_head"), F.col("n").alias("n_head")), "_head", "left").join(
        words.select(F.col("key").alias("_tail"), F.col("n").alias("n_tail")), "_tail", "left")
    nothing = F.lit(None).cast("bigint")
    parts = counts.filter(both).select("head", "tail", "n", nothing.alias("n_head"), nothing.alias("n_tail")).union(
        rare.select("head", "tail", "n", "n_head", "n_tail"))
    return _stored(parts.mapInArrow(complete, "key bigint, n bigint, n_head bigint, n_tail bigint"))


def score(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_share: float = MIN_SHARE, backoff: float = BACKOFF,
          min_count: int = 1) -> DataFrame:
    """(id, n_pairs, log_score): the mean natural log of the backoff scores of a document's words after their first.

    Words are ASCII-lower-cased runs without white space.  Occurrences in the text itself don't count, but for the number of all words.  A
    pair that all other texts have fewer than ``min_count`` times falls back to its second word; a word that no other text has
    counts as seen once.  Texts of fewer than two words, and NULL texts, have 0 pairs and a NULL score.  Rows that share an
    id are texts of one document, whose score is the mean over all their pairs; so are rows without an id.
    ``min_share`` sets how much travels to every task and doesn't change the scores.
    """
    if min_count < 1:
        raise ValueError("min_count must be at least 1: a pair that no other text has always falls back")
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    words, total = _word_table(rows)
    often = F.col("n") >= max(1.0, total * min_share)
    known = _level(words, often)
    pairs = _pair_table(rows, spark.sparkContext.broadcast(known), words, min_count)
    levels = spark.sparkContext.broadcast((known, _level(pairs, often)))
    gain = float(np.log(max(1, total)) - np.log(backoff))        # of a pair that doesn't fall back, besides its counts

    def own_entries(batches):
        """A row for each rarer word or pair of a text, and one with a small key that sums up what needs no join."""
        of_words, of_pairs = levels.value
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in chunks(texts):
                text, word = _words(texts.slice(a, b - a))
                ids = of_words.places(word)
                order, first, n = _repeats(text, ids)
                own = np.empty(len(ids), np.int64)     # how often the text has each of its words
                own[order] = np.repeat(n, n)
                later = np.flatnonzero(text[1:] == text[:-1]) + 1
                n_pairs = np.bincount(text[later], minlength=b - a)
                sums = -gain * n_pairs
                after = np.zeros(len(ids), np.int64)
                after[later] = 1
                times = np.add.reduceat(after[order], first) if len(first) else n
                at = order[first][times > 0]
                entries = [(text[at], ids[at], times[times > 0], np.zeros(len(at), np.int64), own[at])]
                common = _frequent(ids[at])
                found = ids[at][common]
                sums += np.bincount(text[at][common], entries[0][2][common] * np.log(np.maximum(1, of_words.n[found] - own[at][common])), b - a)

                key = of_pairs.places(_pair_keys(ids[later - 1], ids[later]))
                order, first, times = _repeats(text[later], key)
                at = order[first]
                entries.append((text[later][at], key[at], times, own[later - 1][at], own[later][at]))
                common = np.flatnonzero(_frequent(key[at]))
                t, found, m, head, tail = (x[common] for x in entries[1])
                others = of_pairs.n[found] - m
                some = others >= min_count
                t, found, m, head, tail, others = (x[some] for x in (t, found, m, head, tail, others))
                sums += np.bincount(t, m * (np.log(others) - np.log(of_pairs.n_head[found] - head)
                                            - np.log(np.maximum(1, of_pairs.n_tail[found] - tail)) + gain), b - a)

                joined = [~_frequent(e[1]) & level.may_hold(e[1]) for e, level in zip(entries, levels.value)]
                t, k, n, head, tail = (np.concatenate([x[j] for x, j in zip(c, joined)]) for c in zip(*entries))
                order = np.argsort(t)
                t, k, n, head, tail = (x[order] for x in (t, k, n, head, tail))
                # Both counts in one number, their low bytes side by side: that takes the least room in a compressed shuffle.
                own = head >> 8 << 40 | tail << 8 | head & 255
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.concatenate((np.arange(b - a), t)) + a)),
                     pa.array(np.concatenate((np.arange(b - a) % (1 << PLACE_BITS), k))),
                     pa.array(np.concatenate((np.zeros(b - a, np.int64), own))), pa.array(np.concatenate((n_pairs, n))),
                     pa.array(np.concatenate((sums, np.zeros(len(t)))))],
                    names=["id", "key", "own", "n", "base"])

    kind = rows.schema["id"].dataType.simpleString()
    exploded = rows.mapInArrow(own_entries, f"id {kind}, key bigint, own bigint, n bigint, base double")
    # Words have no count as a pair.
    counts = words.filter(~often).select("key", F.lit(None).cast("bigint").alias("total"), "n_head", "n_tail").union(
        pairs.filter(~often))
    own_head = F.shiftright("own", 40) * 256 + F.col("own").bitwiseAND(F.lit(255))
    own_tail = F.shiftright("own", 8).bitwiseAND(F.lit((1 << 32) - 1))
    tail = F.log(F.greatest(F.lit(1), F.col("n_tail") - own_tail))
    more = F.when(F.col("total").isNull(), tail).when(
        F.col("total") - F.col("n") >= min_count,
        F.log(F.col("total") - F.col("n")) - F.log(F.col("n_head") - own_head) - tail + F.lit(gain))
    log = F.sum(F.col("base") + F.col("n") * F.coalesce(more, F.lit(0.0)))
    own = F.col("key").between(0, (1 << PLACE_BITS) - 1)
    summed = exploded.join(counts, "key", "left").groupBy("id").agg(F.sum(F.when(own, F.col("n"))).alias("n_pairs"), log.alias("log"))
    return summed.select("id", "n_pairs", F.when(F.col("n_pairs") > 0, F.col("log") / F.col("n_pairs")).alias("log_score"))
