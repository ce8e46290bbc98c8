"""Round-trip jobs over the typed trade ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kapflow.operators import trips
from kapflow.plans.ledger import LEDGER_CTES, ledger_book
from kapflow.session import shared_dir

S = "statement_id"


def trade_cash_flow(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """EUR cash flow of each classed trade: price x multiplier x -quantity + fee.

    Trades that lack an input are written with the reason to ``rejects_dir``, by
    default a new folder in the shared one.
    """
    b = ledger_book(spark, folder)
    rejects_dir = rejects_dir or shared_dir(spark, "kapflow", "cash_flow_rejects", fresh=True)
    trips.trade_cash_flow_rejects(b.classed, b.rates).write.parquet(rejects_dir)
    return b.flows.select(S, "asset_class", "line_no", "symbol", "code", "flow", "pnl_eur")


def trade_cash_flow_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Classed trades left out of the cash flows, with the reason."""
    b = ledger_book(spark, folder)
    return trips.trade_cash_flow_rejects(b.classed, b.rates)


def running_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Running EUR cash flow per statement and class in file order."""
    return (trips.running_pnl(ledger_book(spark, folder).flows)
            .select(S, "asset_class", "line_no", "pnl_eur", "running_eur"))


def round_trip_id(spark: SparkSession, folder: str) -> DataFrame:
    """Trip number of each classed trade; a close ends its own trip."""
    return ledger_book(spark, folder).trip_rows.select(S, "asset_class", "line_no", "is_close", "trip_id")


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Net EUR result, symbol and size of every round trip."""
    return ledger_book(spark, folder).trips.select(S, "asset_class", "trip_id", "symbol", "pnl_eur", "n_trades")


def round_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Winning and losing trips summed separately per statement and class."""
    return ledger_book(spark, folder).trip_totals.select(S, "asset_class", "gains_eur", "losses_eur", "trips")


def first_trips_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Net result of each statement's first three option trips."""
    return trips.first_trips_pnl(ledger_book(spark, folder).trips)


def top_losing_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The three worst trips per statement and class."""
    return trips.top_losing_trips(ledger_book(spark, folder).trips, 3)


def unmatched_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Trips without any opening trade."""
    return trips.unmatched_closes(ledger_book(spark, folder).trip_rows)


def mixed_symbol_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Round trips that mix several symbols, for review of interleaved positions."""
    return trips.mixed_symbol_trips(ledger_book(spark, folder).trip_rows).select(
        S, "asset_class", "trip_id", "symbols", "named_rows", "pnl_eur")


def trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days each round trip spans, to spot positions held across the year end."""
    return trips.trip_duration(ledger_book(spark, folder).trip_rows)


def trip_broker_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip results beside the broker's realized P/L, as the tax form mixes both sources."""
    b = ledger_book(spark, folder)
    return trips.trip_broker_reconciliation(b.classed, b.rates, b.multipliers)


# Reference SQL (DuckDB dialect) over the shared ledger CTEs.


TRADE_CASH_FLOW_SQL = LEDGER_CTES + "SELECT * FROM flows"
RUNNING_PNL_SQL = LEDGER_CTES + """
SELECT statement_id, asset_class, line_no, pnl_eur,
       sum(pnl_eur) OVER (PARTITION BY statement_id, asset_class ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS running_eur
FROM flows"""
ROUND_TRIP_ID_SQL = LEDGER_CTES + "SELECT statement_id, asset_class, line_no, is_close, trip_id FROM trip_rows"
ROUND_TRIPS_SQL = LEDGER_CTES + "SELECT * FROM trips"
ROUND_TRIP_TOTALS_SQL = LEDGER_CTES + "SELECT * FROM trip_totals"
FIRST_TRIPS_PNL_SQL = LEDGER_CTES + """
SELECT statement_id, sum(pnl_eur) AS first3_eur FROM trips
WHERE asset_class = 'options' AND trip_id < 3 GROUP BY ALL"""
TOP_LOSING_TRIPS_SQL = LEDGER_CTES + """
SELECT statement_id, asset_class, CAST(rank AS INTEGER) AS rank, trip_id, symbol, pnl_eur FROM (
  SELECT *, row_number() OVER (PARTITION BY statement_id, asset_class ORDER BY pnl_eur, trip_id) AS rank
  FROM trips WHERE pnl_eur < 0) WHERE rank <= 3"""
UNMATCHED_CLOSES_SQL = LEDGER_CTES + """
SELECT statement_id, asset_class, trip_id, count(*) AS n_trades, min(line_no) AS first_line_no
FROM trip_rows GROUP BY ALL HAVING NOT bool_or(coalesce(starts_with(code, 'O'), false))"""
MIXED_SYMBOL_TRIPS_SQL = LEDGER_CTES + """
SELECT statement_id, asset_class, trip_id, count(DISTINCT symbol) AS symbols, count(*) AS named_rows,
       sum(pnl_eur) AS pnl_eur
FROM trip_rows WHERE symbol IS NOT NULL GROUP BY ALL HAVING count(DISTINCT symbol) > 1"""
TRIP_DURATION_SQL = LEDGER_CTES + """
SELECT r.statement_id, r.asset_class, r.trip_id, min(d) AS first_date, max(d) AS last_date,
       CAST(max(d) - min(d) AS INTEGER) AS days, year(min(d)) <> year(max(d)) AS crosses_year
FROM trip_rows r JOIN (SELECT statement_id, line_no, CAST(trade_ts AS DATE) AS d FROM trades) USING (statement_id, line_no)
GROUP BY ALL"""
TRIP_BROKER_RECONCILIATION_SQL = LEDGER_CTES + """
SELECT statement_id, asset_class, broker_eur, trips_eur, trips_eur - broker_eur AS difference, left_out FROM (
  SELECT k.statement_id, k.asset_class, sum(c.pl_eur) AS broker_eur, coalesce(sum(f.pnl_eur), 0.0) AS trips_eur,
         count(*) FILTER (WHERE k.quantity IS NULL OR k.trade_price IS NULL) AS left_out
  FROM classed k JOIN converted c USING (statement_id, line_no)
  LEFT JOIN flows f ON f.statement_id = k.statement_id AND f.line_no = k.line_no AND f.asset_class = k.asset_class
  GROUP BY ALL)"""
