"""Corpus jobs over a folder of tables: documents, pages, labels and benchmark.

Every job has the form ``job(spark, folder) -> DataFrame``. Tokenizer files are taken
from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kapflow.llm import (align, decontaminate, html, language, lines, pieces, quality, secrets, shards, simhash, tokens,
                         toxicity)
from kapflow.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-copies it belongs to."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which are longer than 512 tokens."""
    counted = tokens.count_tokens(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in 16 shards of near equal bytes."""
    return shards.assign_shards(read(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that several sources share."""
    return lines.remove_shared_lines(read(spark, folder, "documents")).select("doc_id", "text", "n_removed_lines")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_main_text(read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def piece_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    path = tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(read(spark, folder, "documents"), path)
    return pieces.decode_texts(encoded, path).select(
        "doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"),
        F.col("text").eqNullSafe(F.col("decoded")).alias("lossless"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, learned from the documents of known language."""
    model = language.learn_trigrams(read(spark, folder, "documents"))
    return language.identify_languages(read(spark, folder, "pages"), model)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document repeats, and how much of it they make up."""
    found = decontaminate.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_item_ids").cast("long").alias("n_near_items"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is good enough to keep."""
    return quality.apply_quality_rules(read(spark, folder, "documents")).select(
        "doc_id", *quality.METRICS, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train_on(read(spark, folder, "labels").where(~held_out), docs)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts and places of known forms, and the places of all finds."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("entropy"))
    counts = [F.size(F.filter("secrets", _is_kind(kind))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(secrets.KINDS)]
    return found.select("doc_id", *counts, F.sha2(secrets.written(known), 256).alias("base_sha256"),
                        secrets.written(F.col("secrets")).alias("spans"))


def _is_kind(kind: int):
    return lambda s: s["kind"] == kind


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece tokenizer cut every document, and how usual their links are in the corpus."""
    aligned = align.align_tokens(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.size(F.split("groups", ";"))).cast("long")
    return align.rate_links(aligned.select(
        "doc_id", "n_a", "n_b", n_groups.alias("n_groups"), "links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")))
