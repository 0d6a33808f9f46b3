"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per document, piece or vector.

Texts themselves are not returned; digests stand for them, so results of two runs can be compared cheaply.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.llm import (backoff, byte_repeats, decontaminate, language, licenses, packing, repeats, sharding, simhash, token_files,
                         vector_codes, vectors)
from prognos.session import checkpoint_dir

VOCABULARY = "word_bpe_49k.json"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/benchmark.parquet")


def tokenizer_path() -> str:
    """The default vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(documents(spark, source_dir), shingle_words=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def curve_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty shards of equal row counts along a Hilbert curve over source, language and length."""
    raw = F.coalesce(F.encode("text", "UTF-8"), F.lit("").cast("binary"))
    rows = documents(spark, source_dir).select(
        "doc_id", "source", "lang", (F.octet_length(raw) + 16).cast("bigint").alias("size"), F.crc32(raw).alias("text_crc32"))
    placed = sharding.assign_shards(rows, ["source", "lang", "size"], shards=40, tie_break=("size", "text_crc32", "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the documents' token ids as list columns and describes each document from the files."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-ids-{uuid.uuid4().hex}"
    token_files.write(documents(spark, source_dir), path, tokenizer_path(), end_id=2)
    return token_files.with_checksum(token_files.read(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stand in windows of benchmark items, and which items."""
    found = decontaminate.contamination(documents(spark, source_dir), benchmark(spark, source_dir), n=10)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in passages standing earlier in the corpus, and a digest of the others."""
    cut = repeats.remove_repeats(documents(spark, source_dir).select("doc_id", "text"), window=20, joiner=" ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places the token pieces of all documents in sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, source_dir), tokenizer_path(), end_id=0, capacity=2048)
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")).checkpoint()
    return packing.pack(light, capacity=2048)


def backoff_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean stupid-backoff log score of every document against all other documents."""
    return backoff.score(documents(spark, source_dir)).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at a cosine of 0.95."""
    found = vectors.near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"), min_cosine=0.95)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and accepted licence templates of every document.

    ``score`` is 1 for an accepted licence, 0.5 for a phrase only, 0.25 for a mere notice of reserved rights.
    """
    found = licenses.scan(documents(spark, source_dir))
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    granted = F.size(F.array_remove("template_labels", licenses.RESERVED)) > 0
    score = F.when(granted, 1.0).when(F.col("n_phrases") > 0, 0.5).when(F.size("template_labels") > 0, 0.25).otherwise(0.0)
    return found.select(F.col("id").alias("doc_id"), "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        joined(F.col("phrase_labels")).alias("base_labels"),
                        joined(F.concat("phrase_labels", "template_labels")).alias("labels"), score.alias("score"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the others are held out."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def coded_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as 16 entry numbers of trained codebooks, with its error and that of its label."""
    checkpoint_dir(spark)
    sound = vector_codes.sound_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), parts=16)
    books = vector_codes.fit(sound, parts=16, entries=64, rounds=2, scale=256)
    coded = vector_codes.with_label_error(vector_codes.encode(sound, books).checkpoint())
    return coded.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(books.digest()).alias("codebooks_sha256"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of each document that lie in strings of 100 bytes standing earlier in the corpus, and a digest of the others."""
    cut = byte_repeats.remove_repeated_bytes(documents(spark, source_dir), length=100)
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
