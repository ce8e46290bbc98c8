"""Edge cases of the ledger rules, on small invented ledgers built in the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from kapflow.functions.codes import is_close, issuer_country, security_symbol
from kapflow.operators import cash, tax, trades, trips
from kapflow.operators.book import LedgerBook
from kapflow.operators.fx import RateBook
from sample_statement import sample_rates

TRADE_SCHEMA = ("statement_id bigint, line_no bigint, row_kind string, asset_category string, currency string, "
                "symbol string, trade_ts timestamp_ntz, quantity bigint, trade_price double, comm_fee double, "
                "basis double, realized_pl double, code string")
CASH_SCHEMA = ("statement_id bigint, line_no bigint, section string, currency string, value_date date, "
               "description string, amount double")
TS = datetime.datetime(2020, 3, 6, 10, 0)


def trade(sid, line, category, symbol="X", code="O", currency="EUR", pl=0.0, qty=1, price=1.0, kind="Data",
          ts=TS):
    return (sid, line, kind, category, currency, symbol, ts, qty, price, 0.0, 0.0, pl, code)


def trade_df(spark, rows):
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def empty_cash(spark):
    return spark.createDataFrame([], CASH_SCHEMA)


def test_close_codes(spark):
    codes = ["C", "C;Ep", "C;O", "O", "Ca", "A;C", "Ep;C", None]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(is_close(F.col("code"))).collect()]
    assert got == [True, True, True, False, False, False, False, False]


def test_trip_ids_follow_closes(spark):
    codes = ["O", "C", "O", "O", "C", "O"]
    rows = [trade(1, i + 1, "Futures", code=c) for i, c in enumerate(codes)]
    book = LedgerBook(trade_df(spark, rows), empty_cash(spark), sample_rates(spark))
    got = [r["trip_id"] for r in book.trip_rows.orderBy("line_no").collect()]
    assert got == [0, 0, 1, 1, 1, 2]


def test_interleaved_symbols_share_a_trip(spark):
    rows = [trade(1, 1, "Futures", "A", "O"), trade(1, 2, "Futures", "B", "O"),
            trade(1, 3, "Futures", "A", "C"), trade(1, 4, "Futures", "B", "C")]
    book = LedgerBook(trade_df(spark, rows), empty_cash(spark), sample_rates(spark))
    got = sorted((r["trip_id"], r["symbol"], r["n_trades"]) for r in book.trips.collect())
    assert got == [(0, "A", 3), (1, "B", 1)]


def test_options_on_futures_is_in_two_classes(spark):
    rows = [trade(1, 1, "Options On Futures")]
    got = sorted(r["asset_class"] for r in trades.classed_rows(trade_df(spark, rows)).collect())
    assert got == ["futures", "options"]


def test_category_split_per_statement(spark):
    rows = [trade(1, 1, "Stocks - Held"), trade(1, 2, "Futures"),
            trade(2, 1, "Stocks - Held"), trade(2, 2, "Warrants - Listed - Retail", kind="SubTotal")]
    df = trade_df(spark, rows)
    got = {(r["statement_id"], r["line_no"]): (r["asset"], r["category"])
           for r in trades.asset_split(trades.trade_rows(df), df).collect()}
    assert got == {(1, 1): ("Stocks ", " Held"), (1, 2): ("Futures", None), (2, 1): ("Stocks - Held", None)}


@pytest.mark.parametrize("description, symbol, country", [
    ("X(BMG000000003) Cash Dividend", "X", "BMG"),
    ("X(123) Payment in Lieu", "X", "CFD"),
    ("No parenthesis here", "Noparenthesishere", "CFD"),
    ("BBB (DE0000000002) Cash Dividend", "BBB", "DE"),
    (None, None, "CFD"),
])
def test_security_description(spark, description, symbol, country):
    df = spark.createDataFrame([(description,)], "d string")
    r = df.select(security_symbol(F.col("d")).alias("s"), issuer_country(F.col("d")).alias("c")).first()
    assert (r["s"], r["c"]) == (symbol, country)


def test_cfd_symbol_is_case_sensitive(spark):
    rows = [(1, 1, "Dividends", "EUR", datetime.date(2020, 3, 6), "ABCn(1) x", 1.0),
            (1, 2, "Dividends", "EUR", datetime.date(2020, 3, 6), "ABCN(US1) x", 1.0),
            (1, 3, "871(m) Withholding", "EUR", datetime.date(2020, 3, 6), "ABC(US1) x", -1.0),
            (1, 4, "Dividends", "Total", None, None, 2.0)]
    got = {r["line_no"]: r["asset"] for r in cash.security_bookings(spark.createDataFrame(rows, CASH_SCHEMA)).collect()}
    assert got == {1: "CFDs", 2: "Stocks", 3: "CFDs"}


def _form(spark, trade_rows, cash_rows=()):
    book = LedgerBook(trade_df(spark, trade_rows), spark.createDataFrame(list(cash_rows), CASH_SCHEMA),
                      sample_rates(spark))
    return {(r["statement_id"], r["name"]): r["value"] for r in tax.tax_form(book).collect()}


def test_domestic_pattern_is_unanchored(spark):
    rows = [trade(1, 1, "Equity and Index Options", "FREQ 20MAR20 5 P", "O", qty=-1, price=2.0),
            trade(1, 2, "Equity and Index Options", "FREQ 20MAR20 5 P", "C", qty=1, price=0.0, pl=200.0)]
    form = _form(spark, rows)
    assert form[(1, "Line 18")] == pytest.approx(200.0)


def test_futures_loss_without_options_is_dropped(spark):
    rows = [trade(1, 1, "Futures", code="O"), trade(1, 2, "Futures", code="C", pl=-40.0)]
    form = _form(spark, rows)
    assert form[(1, "Line 22")] == 0.0
    assert form[(1, "Line 19")] == 0.0


def test_statement_without_sections_gets_five_zero_lines(spark):
    cash_rows = [(9, 1, "Withholding Tax", "USD", datetime.date(2020, 3, 6), "A(US1) tax", -1.0)]
    form = _form(spark, [trade(1, 1, "Stocks", currency="USD", pl=10.0)], cash_rows)
    assert sorted(k for k in form if k[0] == 9) == [(9, n) for n in ("Line 18", "Line 19", "Line 20", "Line 22",
                                                                     "Line 23")]
    assert all(form[(9, n)] == 0.0 for n in ("Line 18", "Line 19", "Line 20", "Line 22", "Line 23"))


def test_unconvertible_rows_are_left_out(spark):
    rows = [trade(1, 1, "Stocks", currency="CNH", pl=5.0),
            trade(1, 2, "Stocks", currency="USD", pl=5.0, ts=datetime.datetime(2021, 1, 1)),
            trade(1, 3, "Stocks", currency="USD", pl=5.0)]
    book = LedgerBook(trade_df(spark, rows), empty_cash(spark), sample_rates(spark))
    assert [r["line_no"] for r in book.converted.collect()] == [3]


def test_filled_rates_interpolate_between_quotes(spark):
    filled = {r["rate_date"].isoformat(): r["rate"] for r in RateBook(sample_rates(spark)).filled.collect()}
    assert filled["2020-03-07"] == pytest.approx(1.2)
    assert filled["2020-03-08"] == pytest.approx(1.4)
    assert "2020-03-10" not in filled and "2020-03-01" not in filled
    assert filled["2020-03-02"] == 1.25


def test_cash_flow_rejects_have_reasons(spark):
    rows = [trade(1, 1, "Futures", qty=None), trade(1, 2, "Futures", price=None),
            trade(1, 3, "Futures", currency="CNH"), trade(1, 4, "Futures")]
    df = trades.classed_rows(trades.realized_rows(trade_df(spark, rows)))
    rates = RateBook(sample_rates(spark))
    got = {r["line_no"]: r["reason"] for r in trips.trade_cash_flow_rejects(df, rates).collect()}
    assert got == {1: "missing_quantity", 2: "missing_price", 3: "no_rate"}
    assert [r["line_no"] for r in trips.trade_cash_flow(df, rates).collect()] == [4]
