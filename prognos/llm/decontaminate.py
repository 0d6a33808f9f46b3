"""Benchmark decontamination: finds word runs of benchmark items in training documents.

The distinct ``n``-word windows of the benchmark are a broadcast hash set; the
documents' windows are hashed in one generated loop per scan task and only
matching positions, verified word by word, leave it.  A benchmark larger than
``GRAMS_PER_PASS`` windows is searched in several passes, so what is
broadcast stays bounded.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Benchmark windows broadcast at a time (about 200 bytes each).
GRAMS_PER_PASS = 200_000

_CAPITALS, _SMALL = string.ascii_uppercase, string.ascii_lowercase
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of digits, ASCII letters (lower-cased) and non-ASCII characters; NULL has none."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, _CAPITALS, _SMALL), _GAP), ""), F.array().cast("array<string>"))


def _count_words(text: Column) -> Column:
    return F.coalesce(F.size(F.array_remove(F.split(text, _GAP_ANY_CASE), "")), F.lit(0)).cast("bigint")


def _hash(ws: Column, start: Column, n: int) -> Column:
    return F.xxhash64(*[F.get(ws, start + k) for k in range(n)])


def benchmark_grams(benchmark: DataFrame, n: int = 10, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """(key, len, gram, items): each distinct window of the items with the ids of the items that hold it.

    An item of fewer than ``n`` words is one window of its own length; an item without words has none.
    """
    item = benchmark.select(F.col(item_id).alias("item"), words(F.col(text)).alias("w")).filter(F.size("w") > 0)
    item = item.withColumn("len", F.least(F.size("w"), F.lit(n)))
    grams = item.select("item", "len", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - F.col("len") + 1), lambda i: F.slice("w", i, F.col("len")))).alias("gram"))
    return grams.groupBy("gram", "len").agg(F.collect_set("item").alias("items")).withColumn(
        "key", _hash(F.col("gram"), F.lit(0), n))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text", doc_id: str = "doc_id",
                  item_id: str = "item_id") -> DataFrame:
    """(id, pos, len, items): every place where a document holds a benchmark window, positions in words from 0."""
    grams = benchmark_grams(benchmark, n, "text", item_id).checkpoint()
    lengths = sorted(r["len"] for r in grams.select("len").distinct().collect())     # at most n values
    passes = max(1, -(-grams.count() // GRAMS_PER_PASS))
    split = docs.select(F.col(doc_id).alias("id"), words(F.col(text)).alias("w"))
    placed = split.select("id", "w", F.posexplode("w").alias("pos", "_word"))
    found = None
    for size in lengths or [n]:
        at = placed.filter(F.col("pos") + size <= F.size("w")).withColumn("key", _hash(F.col("w"), F.col("pos"), size))
        for k in range(passes):
            some = grams.filter((F.col("len") == size) & (F.pmod("key", F.lit(passes)) == k)).select("key", "gram", "items")
            hits = at.join(F.broadcast(some), "key").filter(F.slice("w", F.col("pos") + 1, size) == F.col("gram")).select(
                "id", "pos", F.lit(size).alias("len"), "items")
            found = hits if found is None else found.unionByName(hits)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text", doc_id: str = "doc_id",
                  item_id: str = "item_id") -> DataFrame:
    """(id, n_words, n_hit, items) per document: its words, those inside benchmark windows, and the items found.

    Overlapping windows count a word once.  Documents without a hit have 0 and an
    empty list; so have NULL and wordless texts.  Rows that share an id, or have none, count as one document.
    """
    hits = find_overlaps(docs, benchmark, n, text, doc_id, item_id).checkpoint()
    order = Window.partitionBy("id").orderBy("pos", "end")
    spans = hits.select("id", "pos", (F.col("pos") + F.col("len")).alias("end")).distinct()
    before = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fresh = spans.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("pos", before)))
    covered = fresh.groupBy("id").agg(F.sum("new").alias("n_hit"))
    items = hits.select("id", F.explode("items").alias("item")).groupBy("id").agg(F.collect_set("item").alias("items"))
    per_doc = covered.join(items, covered["id"].eqNullSafe(items["id"])).select(
        covered["id"].alias("_id"), "n_hit", "items")
    counted = docs.select(F.col(doc_id).alias("id"), _count_words(F.col(text)).alias("n_words"))
    none = F.array().cast(per_doc.schema["items"].dataType)
    return counted.join(per_doc, counted["id"].eqNullSafe(per_doc["_id"]), "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", none).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text", doc_id: str = "doc_id",
                        item_id: str = "item_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; rows without an id count as one document."""
    hit = find_overlaps(docs, benchmark, n, text, doc_id, item_id).select(F.col("id").alias("_hit")).distinct()
    return docs.join(hit, docs[doc_id].eqNullSafe(hit["_hit"]), "left_anti")
