"""Loading delivered statement text files into the line table from which ingestion starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kapflow.functions.csvtext import BYTE_ORDER_MARK
from kapflow.session import shared_dir


def load_statement_files(spark: SparkSession, folder: str, id_pattern: str = r"(\d+)[^/\d]*$",
                         out: str | None = None) -> DataFrame:
    """``(statement_id, line_no, line)`` of every physical line of the files under ``folder``, written to ``out``.

    The first group of ``id_pattern`` finds the statement id in a file's path, by
    default the last number in its name. Lines are numbered from 1 in each
    file. A line ends with a line feed, or a carriage return and a line feed; a byte-order
    mark before the first line is dropped. All other characters stay, quotes don't
    join lines, and blank lines count.

    Large files are read in blocks by many tasks. Lines are numbered within their block
    first, and then moved on by the lines of the blocks before it, so no file is gathered
    in one task. ``out`` defaults to a new folder under the session's shared folder.
    """
    staged = shared_dir(spark, "kapflow", "delivered", fresh=True)
    (spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
     .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
             F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
     .write.parquet(staged))
    lines = spark.read.parquet(staged)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("move")))
    line_no = F.col("place") + F.col("move")
    text = F.regexp_replace("line", "\r$", "")
    path = out or shared_dir(spark, "kapflow", "statement_lines", fresh=True)
    (lines.join(blocks, ["file", "block"])
     .select(F.regexp_extract("file", id_pattern, 1).cast("bigint").alias("statement_id"), line_no.alias("line_no"),
             F.when(line_no == 1, F.ltrim(text, F.lit(BYTE_ORDER_MARK))).otherwise(text).alias("line"))
     .write.parquet(path))
    return spark.read.parquet(path)
