"""Matched stock sales equal a plain queue of purchases and sales."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kapflow.operators.fx import RateBook
from kapflow.operators.lots import match_lots
from kapflow.plans import annual, catalog, ledger
from sample_statement import sample_rates

TRADES = ("account_ref string, currency string, symbol string, statement_id long, line_no long, trade_ts timestamp_ntz, "
          "quantity long, trade_price double, comm_fee double")


def queue_matches(trades, rate_of):
    """{(buy, sale): (units, gain)} by walking both queues of every position."""
    positions = defaultdict(lambda: ([], []))
    for t in sorted(trades, key=lambda t: (t["trade_ts"], t["statement_id"], t["line_no"])):
        if t["quantity"]:
            positions[t["account_ref"], t["currency"], t["symbol"]][t["quantity"] < 0].append([t, abs(t["quantity"])])
    found = {}
    for buys, sales in positions.values():
        while buys and sales:
            units = min(buys[0][1], sales[0][1])
            gain = 0.0
            for t, _ in (buys[0], sales[0]):
                rate = 1.0 if t["currency"] == "EUR" else rate_of.get((t["currency"], t["trade_ts"].date()))
                if gain is None or rate is None or t["trade_price"] is None:
                    gain = None
                else:
                    gain += (t["trade_price"] * -t["quantity"] + t["comm_fee"]) / rate * units / abs(t["quantity"])
            found[tuple((side[0][0]["statement_id"], side[0][0]["line_no"]) for side in (buys, sales))] = (units, gain)
            for side in (buys, sales):
                side[0][1] -= units
                if not side[0][1]:
                    side.pop(0)
    return found


def as_matches(df):
    rows = df.collect()
    found = {((r["buy_statement_id"], r["buy_line_no"]), (r["sell_statement_id"], r["sell_line_no"])):
             (r["quantity"], r["gain_eur"]) for r in rows}
    assert len(found) == len(rows)
    return found


def assert_same(got, want):
    assert got.keys() == want.keys()
    for key, (units, gain) in want.items():
        assert got[key][0] == units
        assert got[key][1] == (None if gain is None else pytest.approx(gain, abs=1e-6))


def test_matches_a_queue_over_the_ledgers(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        current = catalog.catalog_current_statements(spark, folder).filter("source = 'ledger'")
        trades = (spark.read.parquet(f"{folder}/trade_ledger.parquet")
                  .filter("row_kind = 'Data' AND asset_category LIKE '%Stock%' AND symbol IS NOT NULL "
                          "AND trade_ts IS NOT NULL AND quantity IS NOT NULL")
                  .dropDuplicates(["statement_id", "line_no"]).join(current.select("statement_id", "account_ref"), "statement_id"))
        rates = {(r["currency"], r["rate_date"]): r["rate"] for r in ledger.fx_rate_fill(spark, folder).collect()}
        want = queue_matches(trades.collect(), rates)
        assert want
        assert_same(as_matches(annual.fifo_stock_gains(spark, folder)), want)


def test_short_sales_ties_and_huge_trades(spark):
    """Made-up trades: a short sale, two buys at one time, and trades of very many units."""
    import datetime
    at = lambda day, hour=9: datetime.datetime(2020, 3, day, hour)
    rows = [("A", "EUR", "X", 1, 1, at(2), -30, 10.0, -1.0), ("A", "EUR", "X", 1, 3, at(3), 25, 8.0, -1.0),
            ("A", "EUR", "X", 1, 2, at(3), 10, 9.0, 0.0), ("A", "EUR", "X", 2, 1, at(6), 500, None, 0.0),
            ("A", "EUR", "X", 2, 2, at(9), -505, 11.0, 0.0), ("B", "USD", "X", 3, 1, at(2), 5, 1.0, 0.0),
            ("B", "USD", "X", 3, 2, at(9), -9, 2.0, 0.0), ("A", "EUR", "Y", 1, 9, at(2), 5, 1.0, 0.0),
            ("C", "EUR", "Z", 4, 1, at(2), 3 * 10**12, 1.0, 0.0), ("C", "EUR", "Z", 4, 2, at(3), -1, 2.0, 0.0),
            ("C", "EUR", "Z", 4, 3, at(4), -(10**12), 2.0, 0.0)]
    trades = spark.createDataFrame(rows, TRADES)
    book = RateBook(sample_rates(spark))
    rates = {(r["currency"], r["rate_date"]): r["rate"] for r in book.filled.collect()}
    want = queue_matches([r.asDict() for r in trades.collect()], rates)
    assert want[(1, 2), (1, 1)][0] == 10 and want[(2, 1), (2, 2)] == (500, None)
    assert_same(as_matches(match_lots(trades, book)), want)
    assert match_lots(trades.filter(F.lit(False)), book).count() == 0
