"""Removal of lines that many sites share.

How many distinct sites carry a line is estimated with a HyperLogLog sketch per
line, which merges in any order before and after the shuffle. Lines whose estimate lies near
the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kapflow.llm.joins import BROADCAST_ROWS, broadcast_small
from kapflow.llm.words import has_word, line_key, without_lines
from kapflow.session import shared_dir

# Estimates between the threshold divided and multiplied by this are counted exactly.
MARGIN = 1.5


def boilerplate_lines(lines: DataFrame, min_sites: int, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """(line, keeper) for lines on at least ``min_sites`` sites, from (id, site, line) rows.

    ``keeper`` is the smallest id among the documents with the line.
    """
    spread = (lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"),
                                        F.min("id").alias("keeper"))
              .where(F.col("sites") >= min_sites / MARGIN).checkpoint())
    unsure = spread.where(F.col("sites") < min_sites * MARGIN)
    exact = (lines.join(broadcast_small(unsure.select("line"), broadcast_rows), "line").groupBy("line").agg(F.countDistinct("site").alias("sites"))
             .where(F.col("sites") >= min_sites))
    sure = spread.where(F.col("sites") >= min_sites * MARGIN)
    return sure.select("line", "keeper").union(unsure.join(exact.select("line"), "line").select("line", "keeper"))


def remove_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                        min_sites: int = 4, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``docs`` without the lines found on ``min_sites`` or more sites, and n_removed_lines.

    Lines are compared in lower case without white space at their ends. The
    document with the smallest id keeps its copies, so no line leaves the corpus. Lines
    without a word stay. A document may end up with an empty text; a null text
    stays null. Documents without a site count as one further site. Rows with a
    null id keep all lines, though these count; rows that share an id share what is removed.
    Up to ``broadcast_rows`` shared lines are broadcast, which changes no result.
    """
    shared_dir(docs.sparkSession)
    found = F.filter(F.split(F.col(text_col), "\n"), has_word)
    lines = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
                        F.explode(F.transform(found, line_key)).alias("line"))
    shared = broadcast_small(boilerplate_lines(lines, min_sites, broadcast_rows).checkpoint(), broadcast_rows)
    removed = (lines.join(shared, "line").where("id <> keeper").groupBy("id")
               .agg(F.collect_set("line").alias("_removed"), F.count("*").alias("_n"))
               .withColumnRenamed("id", "_id"))
    return (docs.join(removed, F.col(id_col) == F.col("_id"), "left")
            .withColumns({text_col: without_lines(F.col(text_col), F.col("_removed")),
                          "n_removed_lines": F.coalesce("_n", F.lit(0))})
            .drop("_id", "_removed", "_n"))
