"""Daily cash totals from a stream: each day is written once, whatever the batches."""

import datetime
from collections import defaultdict

import pytest

from kapflow.sources.tables import SCHEMAS
from kapflow.streaming import cash_stream


def totals(rows):
    found = defaultdict(lambda: [0.0, 0.0, 0])
    for r in {(r[0], r[1]): r for r in rows if "Total" not in r[3] and r[4]}.values():
        day = found[r[0], r[4], r[3]]
        day[r[6] < 0] += r[6]
        day[2] += 1
    return found


def written(spark, out):
    rows = [tuple(r) for r in cash_stream.read_cash_days(spark, out).collect()]
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: list(r[3:]) for r in rows}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_ledger(spark, data_dir, name):
    rows = spark.read.parquet(f"{data_dir}/{name}/cash_ledger.parquet").select("statement_id", "line_no", "section", "currency", "value_date", "description", "amount")
    want = totals([tuple(r) for r in rows.collect()])
    got = {tuple(r[:3]): list(r[3:]) for r in cash_stream.cash_day_stream(spark, f"{data_dir}/{name}").collect()}
    assert want and got.keys() == want.keys()
    assert all(got[key] == pytest.approx(day) for key, day in want.items())


def test_days_close_once_and_late_bookings_count(spark, scratch):
    """Made-up deliveries: each run takes one batch and stops; the last booking that may still arrive is 31 days late."""
    start = datetime.date(2020, 1, 1)

    def booking(line, days, amount):
        return (1, line, "Interest", "EUR", None if days is None else start + datetime.timedelta(days), None, amount)

    batches = [[booking(1, 0, 5.0), booking(2, 31, 1.0), booking(3, None, 9.0)],
               [booking(4, 0, -2.0), booking(1, 0, 5.0), booking(5, 31, 0.0)],
               [booking(6, 32, 1.0), booking(2, 31, 1.0)],
               [booking(7, 40, 1.0), booking(8, 31, 4.0)]]
    closed, landing, out = [], f"{scratch}/landing", f"{scratch}/out"

    def run():
        for query in cash_stream.start_cash_days(spark, landing, out):
            query.awaitTermination()
        closed.append(written(spark, out))

    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["cash_ledger"]).coalesce(1).write.mode("append").parquet(landing)
        run()
    first = (1, start, "EUR")
    assert [list(days) for days in closed] == [[], [], [first], [first]] and closed[-1][first] == [5.0, -2.0, 2]
    cash_stream.end_cash_days(spark, out)
    run()
    run()
    assert closed[-1] == closed[-2] == totals([r for rows in batches for r in rows])
    assert [r["line_no"] for r in spark.read.parquet(f"{out}/undated").collect()] == [3]
