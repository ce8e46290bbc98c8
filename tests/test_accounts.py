"""Jobs over an account's current statements equal plain loops over the same rows."""

import datetime
from collections import defaultdict

import pytest

from kapflow.operators.cash import security_bookings, with_security, bookings
from kapflow.operators.fx import RateBook
from kapflow.plans import annual
from sample_statement import sample_rates

OWNER = ("statement_id", "account_ref")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    """(folder, trades, dividends, rate of currency and day) of one set of tables."""
    folder = f"{data_dir}/{request.param}"
    content = annual.StatementContent(spark, folder)
    trades = [r.asDict() for r in content.trades(*OWNER).collect() if r["symbol"] and r["trade_ts"] and r["quantity"] is not None]
    owners = {r["statement_id"]: r["account_ref"] for r in content.statements.collect()}
    dividends = [r.asDict() | {"account_ref": owners[r["statement_id"]]}
                 for r in with_security(bookings(content.cash("statement_id"), "Dividends")).collect()]
    rates = {(r["currency"], r["rate_date"]): r["rate"] for r in RateBook(content.tables.fx_rates).filled.collect()}
    return folder, trades, dividends, lambda currency, day: 1.0 if currency == "EUR" else rates.get((currency, day))


def keyed(df, *columns):
    rows = df.collect()
    found = {(r["statement_id"], r["line_no"]): tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def assert_same(got, want):
    assert want and got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == (pytest.approx(b, abs=1e-6, rel=1e-9) if isinstance(b, float) else b), key


def average_gains(trades, rate_of):
    """{trade: (units closed, gain, currency gain)} by carrying each position's cost along."""
    found, state = {}, defaultdict(lambda: [0, 0.0, 0.0, True])
    for t in sorted(trades, key=lambda t: (t["trade_ts"], t["statement_id"], t["line_no"])):
        asset = t["asset_category"].split("-")[0].strip()
        quantity = t["quantity"]
        if not quantity or asset == "Forex":
            continue
        held, cost, cost_eur, known = state[t["account_ref"], t["currency"], asset, t["symbol"]]
        rate = rate_of(t["currency"], t["trade_ts"].date())
        flow = flow_eur = 0.0
        priced = t["trade_price"] is not None and rate is not None
        if priced:
            flow = t["trade_price"] * -quantity * (100 if "Options" in t["asset_category"] else 1) + (t["comm_fee"] or 0)
            flow_eur = flow / rate
        closed = min(abs(quantity), abs(held)) if held * quantity < 0 else 0
        if closed:
            out, out_eur = cost * closed / abs(held), cost_eur * closed / abs(held)
            good = known and priced
            found[t["statement_id"], t["line_no"]] = (
                closed, flow_eur * closed / abs(quantity) + out_eur if good else None,
                None if not good else 0.0 if t["currency"] == "EUR" else out_eur - out / rate)
            cost, cost_eur = cost - out, cost_eur - out_eur
        if held + quantity == 0 or closed == abs(held):
            cost, cost_eur, known = 0.0, 0.0, True
        opened = (abs(quantity) - closed) / abs(quantity)
        if opened:
            known = known and priced
        state[t["account_ref"], t["currency"], asset, t["symbol"]] = [
            held + quantity, cost + flow * opened, cost_eur + flow_eur * opened, known]
    return found


def later_purchases(trades, rate_of):
    want, positions = {}, defaultdict(list)
    for t in trades:
        if "Stock" in t["asset_category"]:
            positions[t["account_ref"], t["currency"], t["symbol"]].append(t)
    for rows in positions.values():
        for s in rows:
            if s["quantity"] < 0 and s["realized_pl"] is not None and s["realized_pl"] < 0:
                day = s["trade_ts"].date()
                buys = [b for b in rows if b["quantity"] > 0 and b["trade_ts"] > s["trade_ts"] and (b["trade_ts"].date() - day).days <= 30]
                rate = rate_of(s["currency"], day)
                if buys:
                    want[s["statement_id"], s["line_no"]] = (
                        -s["quantity"], s["realized_pl"] / rate if rate else None, sum(b["quantity"] for b in buys),
                        min(b["trade_ts"] for b in buys).date())
    return want


def plain_matches(rows, rate_of):
    """{withholding booking: (EUR, dividend, its amount, share withheld)} by cancelling and matching one at a time."""
    rows = sorted(rows, key=lambda r: r["line_no"])
    groups = defaultdict(lambda: ([], []))
    for r in rows:
        if r["symbol"] is not None and r["amount"]:
            groups[r["statement_id"], r["section"], r["symbol"], r["currency"], abs(r["amount"])][r["amount"] > 0].append(r)
    gone = {id(r) for pair in groups.values() for both in zip(*pair) for r in both}
    left = sorted((r for r in rows if id(r) not in gone), key=lambda r: (-abs(r["amount"] or 0), r["line_no"]))

    def same(r):
        name = r["symbol"].removesuffix("n") if r["asset"] == "CFDs" else r["symbol"]
        return r["statement_id"], r["asset"], name, r["currency"], r["value_date"]

    known = [r for r in left if r["symbol"] is not None and r["value_date"] and r["amount"] is not None]
    offered, found = defaultdict(list), {}
    for d in known:
        if d["section"] == "Dividends" and d["amount"] > 0:
            offered[same(d)].append(d)
    for w in left:
        if w["section"] != "Dividends":
            match = offered[same(w)].pop(0) if w in known and w["amount"] < 0 and offered[same(w)] else None
            rate = rate_of(w["currency"], w["value_date"])
            found[w["statement_id"], w["line_no"]] = (
                w["amount"] / rate if rate and w["amount"] is not None else None, match and match["line_no"],
                match and match["amount"], match and -w["amount"] / match["amount"])
    return found


MATCHED = ("amount_eur", "dividend_line_no", "dividend_amount", "withheld_share")


def test_made_up_positions(spark):
    """Made-up trades: a position that turns short, one without a price that is sold out, and ties in time."""
    from kapflow.operators import average_cost
    at = lambda day, hour=9: datetime.datetime(2020, 3, day, hour)
    rows = [("A", "USD", "Stocks", "X", 1, 1, at(2), 10, 10.0, None), ("A", "USD", "Stocks", "X", 1, 2, at(3), 10, 20.0, -1.0),
            ("A", "USD", "Stocks", "X", 1, 3, at(3), -5, 30.0, -1.0), ("A", "USD", "Stocks", "X", 1, 4, at(4), -25, 8.0, -1.0),
            ("A", "USD", "Stocks", "X", 2, 1, at(5), 4, 7.0, 0.0), ("A", "EUR", "Stocks", "Y", 1, 5, at(2), 3, None, 0.0),
            ("A", "EUR", "Stocks", "Y", 1, 6, at(3), -1, 5.0, 0.0), ("A", "EUR", "Stocks", "Y", 1, 7, at(4), -2, 5.0, 0.0),
            ("A", "EUR", "Stocks", "Y", 1, 8, at(5), 2, 5.0, 0.0), ("A", "EUR", "Stocks", "Y", 1, 9, at(6), -2, 6.0, 0.0)]
    names = "account_ref string, currency string, asset string, symbol string, statement_id long, line_no long, trade_ts timestamp_ntz, quantity long, trade_price double, comm_fee double"
    trades = spark.createDataFrame(rows, names).selectExpr("*", "1 as multiplier", "asset as asset_category")
    book = RateBook(sample_rates(spark))
    rates = {(r["currency"], r["rate_date"]): r["rate"] for r in book.filled.collect()}
    want = average_gains([r.asDict() for r in trades.collect()], lambda c, day: 1.0 if c == "EUR" else rates.get((c, day)))
    assert want[1, 4][0] == 15 and want[1, 7][1] is None and want[1, 9][1] == pytest.approx(2.0)
    got = keyed(average_cost.moving_average_gains(trades, book), "quantity", "gain_eur", "currency_gain_eur")
    assert_same(got, want)
