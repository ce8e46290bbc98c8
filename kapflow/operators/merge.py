"""Merging deliveries into tables with one row per key, and comparing two deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kapflow.operators.running import running_sums


def merged(table: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` with the rows of ``updates``: new keys are added, known ones get the new row.

    Rows of ``updates`` that share a key are taken to be copies. So the order and the number of deliveries
    don't matter, and merging the same rows again changes nothing. Without a ``table``, a new one begins.
    Write the result to a folder of its own and pass that on as the next merge's table.
    """
    once = updates.dropDuplicates(list(keys))
    if table is None:
        return once
    return table.join(once, list(keys), "left_anti").select(once.columns).unionByName(once)


def surplus_copies(rows: DataFrame, pair: Sequence[str], content: Sequence[str]) -> DataFrame:
    """Rows that one of two statements has in more copies than the other, compared by the ``content`` columns.

    ``pair`` names the columns that two statements share. Copies are numbered in line order within each statement, and
    those with equal numbers cancel out. So the surplus of a statement are its last copies, and the numbers of lines don't matter.
    """
    others = [c for c in rows.columns if c not in (*pair, *content)]
    keyed = rows.select(*pair, *others, F.struct(*content).alias("content"))
    numbered = running_sums(keyed, ["statement_id", "content"], "line_no", {"copy": F.lit(1)})
    return (numbered.groupBy(*pair, "content", "copy").agg(F.count("*").alias("statements"), F.max(F.struct(*others)).alias("row"))
            .filter("statements = 1").select(*pair, "row.*"))
