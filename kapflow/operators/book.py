"""All derived ledgers of a set of statements, built once and shared by the reports.

``LedgerBook`` wires the operators together: clean trade rows, asset labels,
EUR conversion, P/L summaries, round trips and the cash reports. Each property
is a lazy DataFrame, so a report that reads several of them is one Spark plan
in which identical shuffles are computed once and reused.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kapflow.functions.codes import DOMESTIC_OPTION_PATTERN, HOME_COUNTRY, MULTIPLIERS, asset_classes
from kapflow.operators import cash, trades, trips
from kapflow.operators.fx import RateBook

S = "statement_id"


class LedgerBook:
    def __init__(self, trade_ledger: DataFrame, cash_ledger: DataFrame, fx_rates: DataFrame,
                 category_rows: DataFrame | None = None, statements: DataFrame | None = None,
                 trades_are_clean: bool = False, multipliers: dict[str, int] | None = None,
                 domestic_pattern: str = DOMESTIC_OPTION_PATTERN, home_country: str = HOME_COUNTRY):
        """``trade_ledger`` and ``cash_ledger`` follow the typed ledger layout.

        ``category_rows`` (statement_id, line_no, asset_category) decide where asset
        categories split; by default all trade ledger rows. ``statements`` is
        the list of statements that get a tax form; by default every statement
        of either ledger. ``trades_are_clean`` skips the summary-row and repeat
        removal for rows that are already one per line. ``multipliers`` (per
        derivative class), ``domestic_pattern`` (option symbols counted as
        German) and ``home_country`` (issuer country of domestic dividends)
        default to the rules of the form.
        """
        self.trade_ledger = trade_ledger
        self.cash_ledger = cash_ledger
        self.rates = RateBook(fx_rates)
        self._category_rows = category_rows
        self._statements = statements
        self._clean = trades_are_clean
        self.multipliers = dict(multipliers or MULTIPLIERS)
        self.domestic_pattern = domestic_pattern
        self.home_country = home_country

    @cached_property
    def statements(self) -> DataFrame:
        if self._statements is not None:
            return self._statements.select(S).distinct()
        return self.trade_ledger.select(S).union(self.cash_ledger.select(S)).distinct()

    @cached_property
    def category_rows(self) -> DataFrame:
        if self._category_rows is not None:
            return self._category_rows
        return self.trade_ledger.select(S, "line_no", "asset_category")

    @cached_property
    def trades(self) -> DataFrame:
        if self._clean:
            return self.trade_ledger.select(*trades.TRADE_COLUMNS)
        return trades.trade_rows(self.trade_ledger)

    @cached_property
    def realized(self) -> DataFrame:
        return trades.realized_rows(self.trades)

    @cached_property
    def realized_with_asset(self) -> DataFrame:
        return trades.asset_split(self.realized, self.category_rows)

    @cached_property
    def converted(self) -> DataFrame:
        return trades.convert_trades(self.realized_with_asset, self.rates)

    @cached_property
    def pl_detail(self) -> DataFrame:
        rows = self.trade_ledger if self._clean else trades.trade_rows(self.trade_ledger, trades.PL_COLUMNS)
        return trades.pl_by_currency_asset(trades.convert_trades(trades.realized_rows(rows), self.rates), self.category_rows)

    @cached_property
    def pl(self) -> DataFrame:
        return trades.pl_by_asset(self.pl_detail)

    @cached_property
    def classed(self) -> DataFrame:
        return trades.classed_rows(self.realized)

    @cached_property
    def flows(self) -> DataFrame:
        return trips.trade_cash_flow(self.classed, self.rates, self.multipliers)

    @cached_property
    def trip_rows(self) -> DataFrame:
        return trips.round_trip_id(self.flows)

    @cached_property
    def trips(self) -> DataFrame:
        return trips.round_trips(self.trip_rows)

    @cached_property
    def option_trips(self) -> DataFrame:
        """Trips of options alone, for reports that need no others."""
        return trips.round_trips(trips.round_trip_id(self.flows.filter(F.col("asset_class") == "options")))

    @cached_property
    def trip_totals(self) -> DataFrame:
        return trips.round_trip_totals(self.trips)

    @cached_property
    def dividends(self) -> DataFrame:
        return cash.dividends_summary(self.cash_ledger, self.rates)

    @cached_property
    def withholding(self) -> DataFrame:
        return cash.withholding_summary(self.cash_ledger, self.rates)

    @cached_property
    def interest(self) -> DataFrame:
        return cash.interest_summary(self.cash_ledger, self.rates)

    @cached_property
    def option_statements(self) -> DataFrame:
        """Statements with at least one realized options row. Repeated rows need not be removed for that."""
        rows = self.trade_ledger if self._clean else self.trade_ledger.filter(F.col("row_kind") == "Data")
        options = F.array_contains(asset_classes(F.col("asset_category")), "options")
        return (trades.realized_rows(rows).filter(options).select(S).distinct()
                .withColumn("has_options", F.lit(True)))
