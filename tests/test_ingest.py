"""Statement parsing and ingestion against the plain-Python parser."""

import duckdb
import pytest

import brute_force
from kapflow.operators import ingest, statements

ODD_LINES = [
    # Made-up lines for the test: byte-order mark, carriage return, blank line,
    # quoted comma, escaped quote, trailing empty field, leading empty field.
    (1, 1, "﻿Trades,Header,Asset Category,Currency,Symbol,Date/Time,Quantity,T. Price,Comm/Fee,Basis,Realized P/L,Code"),
    (1, 2, 'Trades,Data,Stocks,USD,"A, ""B"" Corp","2020-03-02, 10:00:00","1,000",1.5,-1,10,0,O\r'),
    (1, 3, ""),
    (1, 4, "\r"),
    (1, 5, 'Trades,Data,Stocks,USD,X,"2020-03-02, 10:00:00",0.5,1,0,0,0,O'),
    (1, 6, 'Trades,Data,Stocks,USD,X,"2020-03-02, 10:00:00",1,--,0,0,0,O'),
    (1, 7, 'Trades,Data,Stocks,USD,X,"2020-02-30, 10:00:00",1,1,0,0,,'),
    (1, 8, "Trades,SubTotal,Stocks,USD,,,,,0,0,0,"),
    (1, 9, "Trades,Header,Asset Category,Currency,Symbol,Date/Time,Quantity,T. Price,Comm/Fee,Basis,Realized P/L,Code"),
    (1, 10, 'Trades,Data,Stocks,EUR,Y,"2020-03-03, 10:00:00",-3,2,0,,"1,234.5",C'),
    (1, 11, ",leading,empty"),
    (1, 12, "Interest,Header,Currency,Date,Description,Amount"),
    (1, 13, "Interest,Data,USD,2020-03-02,USD Credit Interest,12.5"),
    (1, 14, "Interest,Data,Total in EUR,,,8"),
    (1, 15, "Interest,Data,USD,2020-3-02,bad date,1"),
    (1, 16, "Interest,Data,USD,2020-03-02,bad amount,1.2.3"),
    (2, 1, "Dividends,Header,Currency,Date,Description,Amount"),
    (2, 2, "Dividends,Data,EUR,2020-03-06,X (DE1) Cash Dividend,20"),
    (2, 3, "Dividends,Data,EUR,2020-03-06,,20"),
    (3, 1, 'Trades,Data,Stocks,USD,X,"2020-03-02, 10:00:00",1,1,0,0,0,O'),
    (3, 2, "Interest,Data,USD,2020-03-02,before any header,1"),
]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "statement_id bigint, line_no bigint, line string")


def check_against_brute_force(spark, rows, scratch):
    want_t, want_c, want_r = brute_force.ingest(rows)
    parsed = ingest.ingest_statements(spark, lines_df(spark, rows), f"{scratch}/ingest")
    got_t = {(r[0], r[1]): tuple(r[2:]) for r in parsed.trades.collect()}
    got_c = {(r[0], r[1]): tuple(r[2:]) for r in parsed.cash.collect()}
    got_r = {(r[0], r[1]): r[3] for r in parsed.rejects.collect()}
    assert got_t == want_t
    assert got_c == want_c
    assert got_r == want_r


def test_records_match_csv_module(spark):
    got = {(r[0], r[1]): list(r[2]) for r in statements.scan_records(lines_df(spark, ODD_LINES)).collect()}
    want = {(s, n): f for s, n, f in brute_force.records(ODD_LINES)}
    assert got == want
    assert got[(1, 2)][4] == 'A, "B" Corp'
    assert got[(1, 11)] == [None, "leading", "empty"]


def test_odd_lines_ingest(spark, scratch):
    check_against_brute_force(spark, ODD_LINES, scratch)
    want_t, _, want_r = brute_force.ingest(ODD_LINES)
    assert want_r == {(1, 5): "bad_quantity", (1, 6): "bad_number", (1, 7): "bad_date",
                      (1, 15): "bad_date", (1, 16): "bad_number", (3, 1): "bad_date", (3, 2): "bad_date"}
    assert want_t[(1, 2)][4] == 1000


@pytest.mark.parametrize("size", ["sf0.001"])
def test_delivered_statements_ingest(spark, data_dir, scratch, size):
    rows = duckdb.sql(f"SELECT statement_id, line_no, line FROM '{data_dir}/{size}/statement_lines.parquet'").fetchall()
    check_against_brute_force(spark, rows, scratch)


def test_every_data_row_lands_once(spark, data_dir, scratch):
    rows = duckdb.sql(f"SELECT statement_id, line_no, line FROM '{data_dir}/sf0.001/statement_lines.parquet'").fetchall()
    parsed = ingest.ingest_statements(spark, lines_df(spark, rows), f"{scratch}/ingest")
    keys = [(r[0], r[1]) for df in (parsed.trades, parsed.cash, parsed.rejects)
            for r in df.select("statement_id", "line_no").collect()]
    assert len(keys) == len(set(keys))
