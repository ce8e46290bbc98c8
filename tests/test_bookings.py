"""Jobs over single bookings equal plain loops over statements read without the library."""

import datetime
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute_force
from kapflow.operators.fx import RateBook
from kapflow.operators.journal import currency_gains
from kapflow.operators.quality import price_outliers
from kapflow.plans import bookings

TRADE = ("asset_category", "currency", "symbol", "trade_ts", "quantity", "trade_price", "comm_fee", "basis", "realized_pl", "code")
CASH = ("section", "currency", "value_date", "description", "amount")


class Statements:
    """All registered statements, latest first per account and year, and the bookings of each by its source."""

    def __init__(self, spark, folder):
        def table(name):
            return spark.read.parquet(f"{folder}/{name}.parquet").distinct().collect()

        delivered = brute_force.ingest([tuple(r[c] for c in ("statement_id", "line_no", "line")) for r in table("statement_lines")])
        typed = ({(r["statement_id"], r["line_no"]): tuple(r[c] for c in TRADE) for r in table("trade_ledger") if r["row_kind"] == "Data"},
                 {(r["statement_id"], r["line_no"]): tuple(r[c] for c in CASH) for r in table("cash_ledger") if "Total" not in r["currency"]})
        self.by_year, self.content = defaultdict(list), {}
        for r in sorted(table("statement_catalog"), key=lambda r: (r["received_at"], r["statement_id"]), reverse=True):
            self.by_year[r["account_ref"].strip().upper(), r["tax_year"]].append(r["statement_id"])
            self.content[r["statement_id"]] = ({}, {})
            for ledger, rows in enumerate(delivered[:2] if r["source"] == "csv" else typed):
                self.content[r["statement_id"]][ledger].update({n: row for (s, n), row in rows.items() if s == r["statement_id"]})

    def current(self, ledger):
        for (account, _), ids in self.by_year.items():
            for line, row in self.content[ids[0]][ledger].items():
                yield account, ids[0], line, dict(zip((TRADE, CASH)[ledger], row, strict=True))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def statements(spark, folder):
    return Statements(spark, folder)


def test_restated_bookings(spark, folder, statements):
    want = set()
    for (account, year), (current, *others) in statements.by_year.items():
        if others:
            for ledger, name in enumerate(("trade", "cash")):
                both = [statements.content[s][ledger] for s in (current, others[0])]
                counts = [Counter(rows.values()) for rows in both]
                for side, (change, statement) in enumerate((("added", current), ("removed", others[0]))):
                    surplus = counts[side] - counts[1 - side]
                    for line, row in sorted(both[side].items(), reverse=True):
                        if surplus[row] > 0:
                            surplus[row] -= 1
                            want.add((account, year, change, name, statement, line))
    got = [tuple(r) for r in bookings.restated_bookings(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


def outliers(trades):
    prices, found = defaultdict(list), {}
    for *_, t in trades:
        if t["symbol"] is not None and (t["trade_price"] or 0) > 0:
            prices[t["currency"], t["asset_category"].split("-")[0].strip(), t["symbol"]].append(t["trade_price"])
    for key, values in prices.items():
        values.sort()
        low, high = (values[math.ceil(len(values) * part / 4) - 1] for part in (1, 3))
        found[key] = low - 3 * (high - low), high + 3 * (high - low)
    return {(s, line): (*key, t["trade_price"], *found[key]) for _, s, line, t in trades
            if (key := (t["currency"], (t["asset_category"] or "").split("-")[0].strip(), t["symbol"])) in found
            and t["trade_price"] and t["trade_price"] > 0 and not found[key][0] <= t["trade_price"] <= found[key][1]}


def test_price_outliers(spark, folder, statements):
    want = outliers(list(statements.current(0)))
    got = {(r[0], r[1]): tuple(r[2:]) for r in bookings.price_outliers(spark, folder).collect()}
    assert want and got == want


def test_price_outliers_without_broadcast(spark):
    """Made-up prices of one instrument, enough for more than one sketch, and of one without a currency."""
    rows = [(1, n, "Stocks - Held", "EUR", "A", 100.0 + n % 7) for n in range(3000)] + [(1, 5000, "Stocks", "EUR", "A", 1.0)]
    rows += [(2, n, "Stocks", None, "A", price) for n, price in enumerate([5.0, 5.0, 5.0, 5.5, 0.0, None])]
    names = ("statement_id", "line_no", "asset_category", "currency", "symbol", "trade_price")
    trades = spark.createDataFrame(rows, "statement_id long, line_no long, asset_category string, currency string, symbol string, trade_price double")
    want = outliers([(None, r[0], r[1], dict(zip(names, r, strict=True))) for r in rows])
    assert want.keys() == {(1, 5000), (2, 3)}
    for limit in (0, 10):
        got = price_outliers(trades.repartition(5), broadcast_rows=limit).collect()
        assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == 2


def test_journal_and_currency_gains(spark, folder, statements):
    rates = {(r["currency"], r["rate_date"]): r["rate"] for r in RateBook(spark.read.parquet(f"{folder}/fx_rates.parquet")).filled.collect()}
    rows = []
    for account, s, line, t in statements.current(0):
        category, quantity, price = t["asset_category"], t["quantity"], t["trade_price"]
        if "Futures" in category or "CFD" in category:
            amount = t["realized_pl"]
        else:
            amount = None if None in (price, quantity) else price * -quantity * (100 if "Options" in category else 1) + (t["comm_fee"] or 0)
        if t["trade_ts"] and amount is not None:
            rows.append((account, t["trade_ts"].date(), "trade", s, line, t["currency"], amount))
            if category.split("-")[0].strip() == "Forex" and t["symbol"] is not None:
                rows.append((account, t["trade_ts"].date(), "trade", s, line, t["symbol"].split(".")[0], quantity))
    rows += [(account, c["value_date"], "cash", s, line, c["currency"], c["amount"]) for account, s, line, c in statements.current(1)
             if c["value_date"] and c["amount"] is not None]
    got = {(r["account_ref"], r["booked_on"], r["ledger"], r["statement_id"], r["line_no"], r["currency"]): r
           for r in bookings.cash_journal(spark, folder).collect()}
    balances, moved = defaultdict(int), defaultdict(list)
    for *key, amount in sorted(rows, key=lambda r: r[:6]):
        found, rate = got.pop(tuple(key)), 1.0 if key[5] == "EUR" else rates.get((key[5], key[1]))
        cents = round(found["amount"] * 100)
        balances[key[0], key[5]] += cents
        assert abs(found["amount"] - amount) < 0.00501 and found["amount"] == cents / 100
        assert found["balance"] == pytest.approx(balances[key[0], key[5]] / 100)
        assert found["amount_eur"] == (pytest.approx(cents / 100 / rate) if rate else None)
        if key[5] != "EUR" and cents:
            moved[key[0], key[5]].append((key[1], cents, rate))
    assert not got and rows

    want = defaultdict(lambda: [0.0, 0.0, 0.0])
    for purse, movements in moved.items():
        waiting = []  # of one sign only: what was received and not yet paid, or the other way round
        for day, cents, rate in movements:
            while cents and waiting and waiting[0][1] * cents < 0:
                first_day, first, first_rate = waiting.pop(0)
                size = min(abs(first), abs(cents))
                total = want[*purse, day.year]
                total[0] += size / 100
                if rate and first_rate:
                    total[1] += size / 100 * (1 / rate - 1 / first_rate) * (1 if cents < 0 else -1)
                else:
                    total[2] += size / 100
                if abs(first) > size:
                    waiting.insert(0, (first_day, first - math.copysign(size, first), first_rate))
                cents -= int(math.copysign(size, cents))
            if cents:
                waiting.append((day, cents, rate))
    gains = {tuple(r[:3]): list(r[3:]) for r in bookings.currency_cash_gains(spark, folder).collect()}
    assert want and gains.keys() == want.keys()
    for key, values in want.items():
        assert gains[key] == pytest.approx(values, abs=1e-6), key


def test_gains_of_many_accounts(spark):
    """Made-up accounts that receive 100 dollars and pay 60 on the same day and 60 a year later. No task gets a large part of them."""
    first, later = datetime.date(2020, 3, 2), datetime.date(2021, 3, 1)
    rates = RateBook(spark.createDataFrame([("USD", first, 2.0), ("USD", later, 1.0)], "currency string, rate_date date, rate double"))
    rows = [(f"A{n}", "USD", day, amount) for n in range(400) for day, amount in ((first, 100.0), (first, -60.0), (later, -60.0))]
    moved = spark.createDataFrame(rows, "account_ref string, currency string, booked_on date, amount double")
    gains = currency_gains(moved, rates, task_rows=60).withColumn("task", F.spark_partition_id()).collect()
    assert {tuple(r)[:-1] for r in gains} == {
        (f"A{n}", "USD", *year) for n in range(400) for year in ((2020, 60.0, 0.0, 0.0), (2021, 40.0, 20.0, 0.0))}
    assert len(gains) == 800 and max(Counter(r["task"] for r in gains).values()) < 100


def test_incomplete_bookings(spark):
    """Made-up bookings that lack a date, a price or a result."""
    from kapflow.operators.journal import cash_journal, incomplete, money_moved
    at = datetime.datetime(2020, 3, 2, 9)
    trades = spark.createDataFrame(
        [("A", 1, 1, "Stocks", "EUR", "X", at, 2, 5.0, None, None), ("A", 1, 2, "Stocks", "EUR", "X", at, 2, None, 0.0, 1.0),
         ("A", 1, 3, "Futures", "EUR", "X", at, 2, 5.0, 0.0, None), ("A", 1, 4, "Forex", "USD", "EUR.USD", at, None, 1.1, 0.0, None),
         ("A", 1, 5, "Forex", "USD", "EUR.USD", at, 10, 1.1, 0.0, None)],
        "account_ref string, statement_id long, line_no long, asset_category string, currency string, symbol string, trade_ts timestamp_ntz, "
        "quantity long, trade_price double, comm_fee double, realized_pl double")
    cash = spark.createDataFrame([("A", 1, 6, "EUR", None, 3.0)], "account_ref string, statement_id long, line_no long, currency string, value_date date, amount double")
    moved = money_moved(trades, cash)
    assert {(r["line_no"], r["reason"]) for r in incomplete(moved).collect()} == {(2, "no_amount"), (3, "no_amount"), (4, "no_amount"), (6, "no_date")}
    journal = cash_journal(moved, RateBook(spark.createDataFrame([], "currency string, rate_date date, rate double")))
    assert {(r["line_no"], r["currency"], r["amount"], r["amount_eur"], r["balance"]) for r in journal.collect()} == {
        (1, "EUR", -10.0, -10.0, -10.0), (5, "USD", -11.0, None, -11.0), (5, "EUR", 10.0, 10.0, 0.0)}
