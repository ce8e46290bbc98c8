"""Splitting documents into shards of near equal bytes by histogram sort.

Documents are ordered by a 63-bit key: a hash of the text, then a hash of
the id. Equal texts are neighbours, yet a large group of them can still be cut
between two documents. The cuts between shards are found by counting the
exact bytes below candidate keys, refining the candidates around each cut until
it is close enough, and only then are the rows exchanged, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kapflow.session import shared_dir

KEY_BITS = 63
STEP_BITS = 9
# Rows of a shard that one task puts in order.
ROWS_A_PIECE = 1_000_000


def _key(text: Column, doc_id: Column) -> Column:
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 32)
    return high.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << 32) - 1)))


def find_splitters(weights: DataFrame, shards: int, tolerance: float) -> tuple[list[int], int]:
    """The first key of every shard but the first, and the number of rows, of a (key, size) table.

    Each round counts bytes and rows in up to 2 ** STEP_BITS cells around every
    open cut, so the driver gets at most that many numbers a cut. A cut is done when
    the nearer edge of its cell is within ``tolerance`` (a share of a shard's bytes),
    or when the cell holds a single row.
    """
    cuts: dict[int, int] = {}
    open_cuts = {j: (0, 0) for j in range(1, shards)}  # the cell around each cut, and the bytes below it
    total = rows = depth = 0
    while depth == 0 or open_cuts:
        depth += STEP_BITS
        shift = KEY_BITS - depth
        around = weights
        if depth > STEP_BITS:
            around = weights.where(F.shiftright("key", shift + STEP_BITS).isin(sorted({c for c, _ in open_cuts.values()})))
        cells = sorted(tuple(r) for r in around.groupBy(F.shiftright("key", shift).alias("cell"))
                       .agg(F.sum("size"), F.count("*")).collect())
        if depth == STEP_BITS:
            total, rows = sum(c[1] for c in cells), sum(c[2] for c in cells)
        for j, (parent, below) in list(open_cuts.items()):
            target = total * j / shards
            for cell, size, count in (c for c in cells if c[0] >> STEP_BITS == parent):
                if below + size >= target:
                    low, high = target - below, below + size - target
                    if min(low, high) <= tolerance * total / shards or count == 1 or shift == 0:
                        cuts[j] = (cell if low <= high else cell + 1) << shift
                        del open_cuts[j]
                    else:
                        open_cuts[j] = (cell, below)
                    break
                below += size
            else:
                cuts[j] = (parent + 1) << (shift + STEP_BITS)
                del open_cuts[j]
    return [min(cuts[j], (1 << KEY_BITS) - 1) for j in sorted(cuts)], rows


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                  tolerance: float = 0.001) -> DataFrame:
    """``docs`` with size, text_crc32, shard (0 to ``shards`` - 1) and slot (gapless from 0 in a shard).

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    Shards differ in bytes by little more than ``tolerance`` or one document,
    whichever is larger. Rows that repeat both id and text always stay together. An empty table
    gives an empty result. Columns of ``docs`` with the same names are replaced.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.withColumns({"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text.cast("binary")),
                              "_key": _key(text, F.col(id_col))})
    weights = sized.select(F.col("_key").alias("key"), "size").checkpoint()
    splitters, rows = find_splitters(weights, shards, tolerance)

    # Each shard is put in order in pieces; a piece's slots follow those of the pieces before it.
    pieces = 1 + rows // (shards * ROWS_A_PIECE)

    def place(key: str) -> dict[str, Column]:
        shard = sum((F.when(F.col(key) >= s, 1).otherwise(0) for s in splitters), F.lit(0))
        return {"shard": shard.cast("int"), "_piece": F.pmod(F.col(key), F.lit(pieces))}

    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (weights.withColumns(place("key")).groupBy("shard", "_piece").agg(F.count("*").alias("n"))
              .select("shard", "_piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("shard", "_piece").orderBy("_key", id_col)
    return (sized.withColumns(place("_key")).withColumn("slot", F.row_number().over(inside) - 1)
            .join(starts, ["shard", "_piece"])
            .withColumn("slot", (F.col("slot") + F.col("_start")).cast("long"))
            .select(*[c for c in docs.columns if c not in ("size", "text_crc32", "shard", "slot")],
                    "size", "text_crc32", "shard", "slot"))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write ``docs`` to a new folder with one subfolder per shard, in slot order within each file."""
    (assign_shards(docs, **options).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
