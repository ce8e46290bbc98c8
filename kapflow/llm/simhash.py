"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; similar texts differ in few of them. To find all
pairs within ``max_bits`` of each other, fingerprints are cut into twice as many
blocks: two close ones agree on at least half of the blocks, so they meet in a
join on some choice of blocks, where their distance is then counted.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kapflow.llm.components import components
from kapflow.session import shared_dir

BITS = 64
# Block keys shared by more fingerprints than this are searched by shared
# neighbours, which costs as many rows as a join within such a group.
CROWD = 20
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number; 0 for a text without words."""
    words = (text or b"").lower().split()  # both treat ASCII only
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = words[start:min(count, start + SHINGLES_AT_ONCE) + shingle_words - 1]
        tails = [part[i:] for i in range(min(shingle_words, len(part)))]
        hashes = np.array([xxh64_intdigest(b" ".join(x), 42) for x in zip(*tails)], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints of a text column as signed longs."""
    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return of_batch(text.cast("binary"))


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``f`` within ``max_bits`` of each other.

    Every link joins fingerprints that close, and any two that close are
    linked directly or through others. Where up to ``CROWD`` fingerprints share
    a block key, all their pairs are compared. In a larger group that would grow
    with its square, so each member instead lists the numbers that differ from it
    in half of ``max_bits``: two close fingerprints have one in common, and all
    that list a number are linked to the smallest of them.
    """
    blocks = max(1, 2 * max_bits)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    fields = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(fields, blocks - max_bits)]
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = prints.select("f", F.posexplode(F.array(*[F.col("f").bitwiseAND(F.lit(m)) for m in masks]))
                          .alias("choice", "key"))
    sizes = keyed.groupBy("choice", "key").count().where("count > 1").checkpoint()
    few = keyed.join(sizes.where(F.col("count") <= CROWD), ["choice", "key"]).select("choice", "key", "f")
    pairs = (few.withColumnRenamed("f", "a").join(few.withColumnRenamed("f", "b"), ["choice", "key"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))

    near = max_bits // 2
    crowded = keyed.join(sizes.where(F.col("count") > CROWD), ["choice", "key"]).select("f").distinct()
    listed = crowded.select("f", F.col("f").alias("point"))
    for _ in range(max_bits - near):
        listed = listed.select("f", F.expr(
            "explode(array_append(transform(sequence(0, 63), b -> point ^ shiftleft(1L, b)), point)) AS point"))
    if max_bits - near > 1:
        listed = listed.distinct()
    # For an odd bound only the nearer members are certain to be close to all others.
    nearer = F.bit_count(F.col("f").bitwiseXOR(F.col("point"))) <= near
    heads = listed.where(nearer).groupBy("point").agg(F.min("f").alias("a"), F.count("*").alias("n"))
    if max_bits % 2 == 0:
        heads = heads.where("n > 1")
    stars = listed.join(heads, "point").where("a <> f").select("a", F.col("f").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hex digits. Documents whose fingerprints differ in
    at most ``max_bits`` bits are linked, and ``component_id`` is the smallest id
    in a document's connected component. Null texts and texts without words have fingerprint
    zero and are linked like any other. Rows with a null id get a
    fingerprint and their component's smallest id, null if it has none.
    Repeated rows come back repeated; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("f")).checkpoint()
    distinct = prints.groupBy("f").agg(F.min("id").alias("first")).checkpoint()
    found = components(close_links(distinct.select("f"), max_bits)).withColumnRenamed("vertex", "f")
    linked = distinct.join(found, "f").checkpoint()
    heads = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(heads, "component").select("f", "component_id")
    alone = distinct.join(linked, "f", "left_anti").select("f", F.col("first").alias("component_id"))
    labels = named.union(alone).checkpoint()
    return prints.join(labels, "f").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
