"""Experimental currency-gain estimate per statement, asset and currency.

Only meaningful when every position was opened and closed within the year.
``open_position`` sums the cost basis in the trade currency and
``pl_forex_eur`` sums it in EUR, each row rounded to cents before summing.
``avg_rate`` is the plain mean EUR value of one currency unit over all of the
asset's rows, whatever their currency, so it repeats across currencies, and
``pl_forex_adj_eur`` subtracts the native open position from the EUR figure.
These mixed-unit rules are kept deliberately; the table is an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kapflow.functions.numbers import round_cents_half_even
from kapflow.operators.book import LedgerBook
from kapflow.operators.fx import to_eur
from kapflow.operators.reports import with_total_row

S = "statement_id"


def _rated(book: LedgerBook) -> DataFrame:
    return book.converted


def forex_basis(book: LedgerBook) -> DataFrame:
    basis = F.coalesce(F.col("basis"), F.lit(0.0))
    return _rated(book).groupBy(S, "asset", "currency").agg(
        F.coalesce(F.sum(round_cents_half_even(basis)), F.lit(0.0)).alias("open_position"),
        F.coalesce(F.sum(round_cents_half_even(to_eur(basis, F.col("rate")))), F.lit(0.0)).alias("pl_forex_eur"),
    )


def forex_avg_rate(book: LedgerBook) -> DataFrame:
    return _rated(book).groupBy(S, "asset").agg(F.avg(to_eur(F.lit(1.0), F.col("rate"))).alias("avg_rate"))


def forex_pnl(book: LedgerBook) -> DataFrame:
    return (forex_basis(book).join(forex_avg_rate(book), [S, "asset"])
            .withColumn("pl_forex_adj_eur", F.col("pl_forex_eur") - F.col("open_position"))
            .select(S, "asset", "currency", "avg_rate", "pl_forex_eur", "open_position", "pl_forex_adj_eur"))


def forex_report(book: LedgerBook, label: str = "Column_Total") -> DataFrame:
    return with_total_row(forex_pnl(book), [S], ["asset", "currency"],
                          ["avg_rate", "pl_forex_eur", "open_position", "pl_forex_adj_eur"], label)
