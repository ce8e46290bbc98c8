"""Jobs that write tables: report datasets and keyed ledger tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kapflow.operators.merge import merged
from kapflow.operators.reports import export_reports
from kapflow.plans.ledger import ledger_book
from kapflow.session import shared_dir
from kapflow.sources.tables import SCHEMAS, read_table


def write_reports(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the withholding, dividend, P/L and detailed P/L reports of all statements to ``out_dir``.

    Returns one row per report with the number of rows, counted from the written data.
    """
    b = ledger_book(spark, folder)
    paths = export_reports({"withholding": b.withholding, "dividends": b.dividends, "pl": b.pl, "pl_detail": b.pl_detail}, out_dir)
    counts = [spark.read.parquet(path).agg(F.lit(name).alias("report"), F.count("*").alias("rows")) for name, path in paths.items()]
    return reduce(DataFrame.unionByName, counts)


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """The reports as datasets under the shared folder; returns rows per report. A rerun in one session replaces them."""
    return write_reports(spark, folder, shared_dir(spark, "kapflow", "reports", spark.sparkContext.applicationId))


def merge_ledger(spark: SparkSession, folder: str, name: str, out: str, table: DataFrame | None = None) -> DataFrame:
    """Merge a delivered ledger into ``table``, one row per statement and line; the new table is written to ``out``."""
    merged(table, read_table(spark, folder, name), ["statement_id", "line_no"]).write.parquet(out)
    return spark.read.schema(SCHEMAS[name]).parquet(out)


def trade_ledger_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Trade ledger rows merged into a table keyed by statement and line."""
    return merge_ledger(spark, folder, "trade_ledger", shared_dir(spark, "kapflow", "trade_ledger_table", fresh=True))


def cash_ledger_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Cash ledger rows merged into a table keyed by statement and line."""
    return merge_ledger(spark, folder, "cash_ledger", shared_dir(spark, "kapflow", "cash_ledger_table", fresh=True))
