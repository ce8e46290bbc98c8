"""Cash ledger: dividends, withholding tax, 871(m) withholding and interest.

Bookings are the cash rows without summary lines (currency containing
'Total'), each (statement_id, line_no) once. Descriptions name the security
as ``SYMBOL(ISIN) ...``; the symbol and the issuer country come from there,
and a symbol ending in a lowercase 'n' marks a CFD.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kapflow.functions.codes import dividend_asset, issuer_country, security_symbol, sum0
from kapflow.operators.fx import RateBook, to_eur

S = "statement_id"
CASH_COLUMNS = ["statement_id", "line_no", "section", "currency", "value_date", "description", "amount"]
DIVIDENDS = "Dividends"
WITHHOLDING = "Withholding Tax"
WITHHOLDING_871M = "871(m) Withholding"
INTEREST = "Interest"
SECURITY_SECTIONS = (DIVIDENDS, WITHHOLDING, WITHHOLDING_871M)


def bookings(cash_ledger: DataFrame, *sections: str, carry: Sequence[str] = ()) -> DataFrame:
    """Bookings of the given sections, or of all. Repeats are identical copies, so the
    sections are chosen before repeats are removed and the scan skips the others.
    ``carry`` names columns to keep beside those of the ledger."""
    keep = F.coalesce(~F.col("currency").contains("Total"), F.lit(True))
    if sections:
        keep = F.col("section").isin(*sections) & keep
    return cash_ledger.filter(keep).select(*CASH_COLUMNS, *carry).distinct()


def with_security(rows: DataFrame) -> DataFrame:
    """Add ``symbol``, ``country`` and ``asset`` ('Stocks' or 'CFDs')."""
    return (rows.withColumn("symbol", security_symbol(F.col("description")))
            .withColumn("country", issuer_country(F.col("description")))
            .withColumn("asset", dividend_asset(F.col("section"), F.col("symbol"))))


def security_bookings(cash_ledger: DataFrame) -> DataFrame:
    return with_security(bookings(cash_ledger, *SECURITY_SECTIONS))


def withholding_union(cash_ledger: DataFrame) -> DataFrame:
    """Withholding tax and 871(m) rows together, all rows kept; either may be absent."""
    rows = with_security(bookings(cash_ledger, WITHHOLDING, WITHHOLDING_871M))
    cols = [S, "line_no", "section", "currency", "value_date", "amount", "symbol", "country", "asset"]
    return rows.select(*cols)


def _converted(rows: DataFrame, rates: RateBook) -> DataFrame:
    conv = rates.convert(rows, "currency", "value_date")
    return conv.withColumn("amount_eur", to_eur(F.col("amount"), F.col("rate")))


def summary_by_security(rows: DataFrame, rates: RateBook) -> DataFrame:
    return (_converted(rows, rates).groupBy(S, "currency", "asset", "country")
            .agg(sum0(F.col("amount")).alias("amount"), sum0(F.col("amount_eur")).alias("amount_eur")))


def dividends_summary(cash_ledger: DataFrame, rates: RateBook) -> DataFrame:
    rows = with_security(bookings(cash_ledger, DIVIDENDS))
    return summary_by_security(rows, rates)


def withholding_summary(cash_ledger: DataFrame, rates: RateBook) -> DataFrame:
    return summary_by_security(withholding_union(cash_ledger), rates)


def interest_summary(cash_ledger: DataFrame, rates: RateBook) -> DataFrame:
    rows = _converted(bookings(cash_ledger, INTEREST), rates)
    amt, eur = F.col("amount"), F.col("amount_eur")
    return rows.groupBy(S, "currency").agg(
        sum0(F.when(amt > 0, amt)).alias("received"),
        sum0(F.when(amt < 0, amt)).alias("paid"),
        sum0(F.when(eur > 0, eur)).alias("received_eur"),
        sum0(F.when(eur < 0, eur)).alias("paid_eur"),
    )


def dividend_calendar(cash_ledger: DataFrame, rates: RateBook) -> DataFrame:
    """Dividends and withholding in EUR per statement, calendar month and currency.

    Bookings without a rate are left out; EUR bookings without a date form a null month.
    """
    rows = _converted(bookings(cash_ledger, *SECURITY_SECTIONS), rates)
    dividend = F.col("section") == DIVIDENDS
    return rows.groupBy(S, F.trunc("value_date", "month").alias("month"), "currency").agg(
        sum0(F.when(dividend, F.col("amount_eur"))).alias("dividends_eur"),
        sum0(F.when(~dividend, F.col("amount_eur"))).alias("withholding_eur"))
