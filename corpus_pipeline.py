"""Prepares a document corpus for language-model training, stage by stage.

Each stage reads what the stage before it kept and is stored before the next one starts.
``run`` applies them all to the ``documents`` table of a source folder and
returns the packed token pieces.

Every row counts as a document of its own, whatever its id: rows that share an id or have none are told apart by a
number (``_numbered``), so none of them is lost or multiplied.  Columns besides ``doc_id`` and ``text`` pass through, whatever their names.
An empty table passes through all stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.llm import decontaminate, language, packing, queries, repeats, simhash
from prognos.operators.ordering import distributed_positions
from prognos.session import checkpoint_dir


def _carried(docs: DataFrame) -> DataFrame:
    """(doc, text): all other columns as one, so that none can clash with a stage's own."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")


def _restored(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents' own ``columns`` again."""
    return rows.select(*[changed.get(c, F.col("text") if c == "text" else F.col("doc")[c]).alias(c) for c in columns])


def _numbered(docs: DataFrame) -> DataFrame:
    """(row, doc, text) with a different ``row`` for every row, in the order of ``doc_id`` (NULL last).

    Where all ids are filled and unique they serve as they are; otherwise the rows are sorted and numbered, and the numbers stored.
    """
    rows = _carried(docs)
    shared = docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    if shared.isEmpty():
        return rows.select(F.col("doc")["doc_id"].alias("row"), "doc", "text")
    return distributed_positions(rows, [], [F.asc_nulls_last(F.col("doc")["doc_id"])], position="row").select("row", "doc", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents without a letter (NULL and empty texts, too) and those whose language can't be told.

    Repeated rows share one fate.  Without any labelled document every text with a letter stays.
    """
    model = language.fit(docs)
    found = language.identify(_carried(docs), model)
    clear = ~F.col("ambiguous") & (F.lit(not model.languages) | (F.col("lang_pred") != language.UNDETERMINED))
    return _restored(found.filter(clear), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: that with the smallest id, one without an id only if no other is there.

    Of rows that share an id and are near-duplicates one stays.  NULL, empty and wordless texts are copies of each other.
    """
    return _restored(simhash.drop_near_duplicates(_numbered(docs), doc_id="row", shingle_words=4, max_bits=4), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages that stand earlier in the corpus; documents left without a word go, those that never had one stay.

    Rows that share an id follow each other, and rows without an id come last.  ``n_chars`` is brought up to date where text was cut.
    """
    cut = repeats.remove_repeats(_numbered(docs), doc_id="row", window=20)
    left = cut.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    if "n_chars" not in docs.columns:
        return _restored(left, docs.columns)
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("doc")["n_chars"])
    return _restored(left, docs.columns, n_chars=size.cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item; NULL and wordless texts stay.

    Each row is judged by its own text, whatever its id.
    """
    return _restored(decontaminate.remove_contaminated(_numbered(docs), queries.benchmark(spark, source_dir), n=10, doc_id="row"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 2048 tokens.

    A NULL or empty text is one piece with just the end token.  Rows that share an id, or have none, each bring their own pieces.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/pieces-{uuid.uuid4().hex}"
    rows = _numbered(docs).select(F.struct("row", F.col("doc")["doc_id"].alias("doc_id")).alias("doc_id"), "text")
    packing.token_pieces(rows, queries.tokenizer_path(), end_id=0, capacity=2048).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    placed = packing.pack(pieces.drop("tokens"), capacity=2048)
    return placed.join(pieces.select("doc_id", "piece", "tokens"), ["doc_id", "piece"]).withColumn("doc_id", F.col("doc_id")["doc_id"])


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; every stage's result is stored in the checkpoint folder."""
    docs = queries.documents(spark, source_dir)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
