"""Jobs over the single bookings of chosen statements, whether delivered as text or typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kapflow.operators import catalog, journal, merge, quality
from kapflow.operators.cash import CASH_COLUMNS, bookings
from kapflow.operators.fx import RateBook
from kapflow.operators.trades import TRADE_COLUMNS, trade_rows
from kapflow.plans.annual import StatementContent
from kapflow.session import shared_dir
from kapflow.sources.tables import read_table

S = "statement_id"


def cash_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Journal of all money moved on each account, with EUR amounts and running balances.

    The journal is written to a new folder of the session's shared folder. Beside it lie the bookings without a date or
    amount (``incomplete``) and the parsed statements with their rejected lines (``parsed/kind=reject``).
    """
    out = shared_dir(spark, "kapflow", "journal", fresh=True)
    content = StatementContent(spark, folder, f"{out}/parsed")
    moved = journal.money_moved(content.trades(S, "account_ref"), bookings(content.cash(S, "account_ref"), carry=["account_ref"]))
    journal.incomplete(moved).write.parquet(f"{out}/incomplete")
    journal.cash_journal(moved, RateBook(content.tables.fx_rates)).write.parquet(f"{out}/journal")
    return spark.read.parquet(f"{out}/journal")


def currency_cash_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Gains that changed exchange rates made on each account's foreign cash, first in first out across years."""
    return journal.currency_gains(cash_journal(spark, folder), RateBook(read_table(spark, folder, "fx_rates")))


def restated_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings that a restated statement added to the one it replaced, or removed, though its lines are numbered anew."""
    restated = catalog.restated_statements(read_table(spark, folder, "statement_catalog"))
    content = StatementContent(spark, folder, statements=restated)
    pair = ["account_ref", "tax_year", "change"]
    ledgers = {"trade": (content.trades(S, *pair), TRADE_COLUMNS), "cash": (bookings(content.cash(S, *pair), carry=pair), CASH_COLUMNS)}
    changed = [merge.surplus_copies(rows, pair[:2], [c for c in columns if c not in (S, "line_no")])
               .select("account_ref", "tax_year", "change", F.lit(ledger).alias("ledger"), S, "line_no")
               for ledger, (rows, columns) in ledgers.items()]
    return changed[0].unionByName(changed[1])


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trades priced far outside their instrument's usual range over all accounts: wrong prices or units."""
    content = StatementContent(spark, folder)
    columns = [S, "line_no", "asset_category", "currency", "symbol", "trade_price"]
    trades = content.rows(trade_rows(content.tables.trade_ledger, columns), content.parsed.trades.select(columns), S)
    return quality.price_outliers(trades)
