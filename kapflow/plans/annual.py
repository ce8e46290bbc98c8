"""Jobs per account across its statements: the yearly tax report and matched stock sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kapflow.operators import catalog, quality, tax
from kapflow.operators.book import LedgerBook
from kapflow.operators.fx import RateBook
from kapflow.operators.lots import match_lots
from kapflow.operators.trades import trade_rows
from kapflow.plans.statements import ingest_all
from kapflow.session import shared_dir
from kapflow.sources.tables import load_tables

S = "statement_id"
FORM = [column for _, column in tax.FORM_LINES]


class StatementContent:
    """The trades and cash rows of chosen statements: by default the current one of every account and year.

    Each statement's content comes from the table that its catalog entry names: the typed ledgers or
    the delivered lines, which are parsed and written to ``out`` first. ``statements`` has one row per
    chosen statement with its ``source``.
    """

    def __init__(self, spark: SparkSession, folder: str, out: str | None = None, statements: DataFrame | None = None):
        self.tables = load_tables(spark, folder)
        self.parsed = ingest_all(spark, folder, out)
        shared_dir(spark)
        if statements is None:
            statements = catalog.current_statements(self.tables.statement_catalog)
        self.statements = statements.checkpoint()

    def rows(self, typed: DataFrame | None, delivered: DataFrame, *columns: str) -> DataFrame:
        """Rows of the chosen statements, with the given columns of the catalog."""
        parts = [catalog.rows_of(rows, self.statements.filter(F.col("source") == source).select(*columns))
                 for rows, source in ((typed, "ledger"), (delivered, "csv")) if rows is not None]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def trades(self, *columns: str) -> DataFrame:
        return self.rows(trade_rows(self.tables.trade_ledger), self.parsed.trades, *columns)

    def cash(self, *columns: str) -> DataFrame:
        return self.rows(self.tables.cash_ledger, self.parsed.cash, *columns)


def annual_tax_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account and tax year: form lines, tax withheld, and what the figures leave out.

    Only the current statement of each account and year counts, with the content
    of the table that its catalog entry names. Both kinds of statements are brought to
    one typed ledger, so every figure is computed once for all. The report, the rejected
    lines with their reasons and the rows without a rate are written under the
    session's shared folder.
    """
    out = shared_dir(spark, "kapflow", "annual", fresh=True)
    chosen = StatementContent(spark, folder, f"{out}/parsed")
    tables, parsed, current = chosen.tables, chosen.parsed, chosen.statements
    book = LedgerBook(
        chosen.trades(S), chosen.cash(S), tables.fx_rates, statements=current, trades_are_clean=True,
        category_rows=chosen.rows(tables.trade_ledger.select(S, "line_no", "asset_category"), parsed.trade_categories, S))
    quality.rows_without_rate(book).write.parquet(f"{out}/without_rate")

    withheld = book.withholding.groupBy(S).agg(F.sum("amount_eur").alias("withholding_eur"))
    rejected = chosen.rows(None, parsed.rejects, S).groupBy(S).agg(F.count("*").alias("rejected_rows"))
    unconverted = spark.read.parquet(f"{out}/without_rate").groupBy(S).agg(F.count("*").alias("unconverted_rows"))
    report = current.select("account_ref", "tax_year", S, "source")
    for part in (tax.form_lines(book), withheld, rejected, unconverted):
        report = report.join(part, S, "left")
    amounts = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in [*FORM, "withholding_eur"]]
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("rejected_rows", "unconverted_rows")]
    report.select("account_ref", "tax_year", S, "source", *amounts, *counts).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def fifo_stock_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's stock sales matched with its purchases across tax years, for gains by the first-in-first-out rule."""
    tables = load_tables(spark, folder)
    current = catalog.current_statements(tables.statement_catalog).filter(F.col("source") == "ledger").select(S, "account_ref")
    stocks = trade_rows(tables.trade_ledger.filter(
        F.col("asset_category").contains("Stock") & F.col("symbol").isNotNull()
        & F.col("trade_ts").isNotNull() & F.col("quantity").isNotNull()))
    return match_lots(catalog.rows_of(stocks, current), RateBook(tables.fx_rates))
