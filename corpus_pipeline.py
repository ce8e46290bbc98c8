"""From raw documents to piece sequences for training, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one before it
kept. Its result is written to the shared folder and read back, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kapflow.llm import decontaminate, jobs, lines, pieces, quality, simhash
from kapflow.llm.joins import broadcast_small
from kapflow.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their source."""
    judged = quality.apply_quality_rules(docs).where("kept")
    return _documents(judged.withColumn("text", F.col("cleaned")), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that several sources share."""
    return _documents(lines.remove_shared_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id, if any has one.

    Ids may be null or repeated. Rows are told apart by their id and a hash of all their
    columns, so only rows that are equal throughout share a key, and one of those is kept.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64(*docs.columns).alias("hash"))
    keyed = docs.withColumn("_row", key)
    groups = simhash.near_duplicates(keyed, id_col="_row")
    first = groups.where(F.col("_row") == F.col("component_id")).groupBy("_row").count().checkpoint()
    single = keyed.join(first.where("count = 1"), "_row", "left_semi")
    repeated = keyed.join(broadcast_small(first.where("count > 1").select("_row")), "_row", "left_semi")
    return _documents(single.union(repeated.dropDuplicates(["_row"])), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = decontaminate.find_contamination(docs, jobs.read(spark, folder, "benchmark"))
    return _documents(found.where(~F.col("contaminated")), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's sampled piece sequence."""
    encoded = pieces.encode_pieces(docs, jobs.tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"))


def _documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars following the text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast("long"))
    return changed.select(docs.columns)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = jobs.read(spark, folder, "documents")
    out = shared_dir(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
