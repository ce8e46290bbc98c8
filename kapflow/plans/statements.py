"""Jobs over delivered CSV statements (``statement_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kapflow.operators import quality, statements, tax
from kapflow.operators.ingest import ParsedStatements, ingest_statements
from kapflow.operators.book import LedgerBook
from kapflow.session import shared_dir
from kapflow.sources.tables import read_table

S = "statement_id"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return statements.scan_records(read_table(spark, folder, "statement_lines"))


def statement_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank line as an array of CSV fields, in file order."""
    return _records(spark, folder)


def statement_width(spark: SparkSession, folder: str) -> DataFrame:
    """Widest line of each statement by comma count."""
    return statements.statement_width(read_table(spark, folder, "statement_lines"))


def section_select(spark: SparkSession, folder: str, name: str = "Dividends") -> DataFrame:
    """Records of one named section, header and summary rows included."""
    return statements.section_records(read_table(spark, folder, "statement_lines"), name)


def prune_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Field positions holding a value, per statement and section."""
    return statements.prune_empty_columns(_records(spark, folder))


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Trades records with fields bound to the names of the section's first header."""
    return statements.promote_trade_header(read_table(spark, folder, "statement_lines"))


def section_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records per statement, section and row kind, with first and last line."""
    return statements.section_profile(_records(spark, folder))


def trade_subtotal_check(spark: SparkSession, folder: str) -> DataFrame:
    """Trades SubTotal lines that disagree with the data lines they sum."""
    return quality.subtotal_mismatches(read_table(spark, folder, "statement_lines"))


def ingest_all(spark: SparkSession, folder: str, out: str | None = None) -> ParsedStatements:
    """Parse all delivered statements once and write the typed tables.

    ``out`` defaults to a new folder under the session's shared folder.
    """
    path = out or shared_dir(spark, "kapflow", "ingest", fresh=True)
    return ingest_statements(spark, read_table(spark, folder, "statement_lines"), path)


def ingest_statement_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trade rows of the delivered statements."""
    return ingest_all(spark, folder).trades


def ingest_statement_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Typed dividend, withholding, 871(m) and interest rows of the delivered statements."""
    return ingest_all(spark, folder).cash


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines ingestion could not type, with the reason."""
    return ingest_all(spark, folder).rejects


def statements_book(spark: SparkSession, folder: str, parsed: ParsedStatements) -> LedgerBook:
    lines = read_table(spark, folder, "statement_lines")
    return LedgerBook(parsed.trades, parsed.cash, read_table(spark, folder, "fx_rates"),
                      category_rows=parsed.trade_categories, statements=lines.select(S),
                      trades_are_clean=True)


def tax_form_from_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV statements to the five form lines, written as a table."""
    parsed = ingest_all(spark, folder)
    form = tax.tax_form(statements_book(spark, folder, parsed))
    path = shared_dir(spark, "kapflow", "statement_forms", fresh=True)
    form.write.parquet(path)
    return spark.read.schema("statement_id bigint, name string, value double").parquet(path)

