"""Invariants of the reports over the delivered ledgers."""

import pytest
from pyspark.sql import functions as F

from kapflow.operators import tax
from kapflow.operators.book import LedgerBook
from kapflow.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    return {n: read_table(spark, folder, n) for n in ("trade_ledger", "cash_ledger", "fx_rates")}


@pytest.fixture(scope="module")
def book(tables):
    return LedgerBook(tables["trade_ledger"], tables["cash_ledger"], tables["fx_rates"])


def test_gain_and_loss_add_up(book):
    bad = book.converted.filter(F.abs(F.col("profit_eur") + F.col("loss_eur") - F.col("pl_eur")) > 1e-9)
    assert bad.count() == 0
    assert book.converted.filter((F.col("profit_eur") < 0) | (F.col("loss_eur") > 0)).count() == 0


def test_detail_reaggregates_to_assets(book):
    again = book.pl_detail.groupBy("statement_id", "asset").agg(F.sum("pl_eur").alias("x"), F.sum("realized_pl").alias("y"))
    joined = again.join(book.pl, ["statement_id", "asset"], "full")
    assert joined.filter(F.col("pl_eur").isNull() | F.col("x").isNull()).count() == 0
    assert joined.filter((F.abs(F.col("x") - F.col("pl_eur")) > 1e-6) | (F.abs(F.col("y") - F.col("realized_pl")) > 1e-6)).count() == 0


def test_trips_sum_to_their_flows(book):
    flows = book.flows.groupBy("statement_id", "asset_class").agg(F.sum("pnl_eur").alias("f"), F.count(F.lit(1)).alias("n"))
    trips = book.trips.groupBy("statement_id", "asset_class").agg(F.sum("pnl_eur").alias("t"), F.sum("n_trades").alias("m"))
    joined = flows.join(trips, ["statement_id", "asset_class"], "full")
    assert joined.filter(F.col("f").isNull() | F.col("t").isNull() | (F.col("n") != F.col("m"))).count() == 0
    assert joined.filter(F.abs(F.col("f") - F.col("t")) > 1e-6).count() == 0


def test_a_statement_alone_gives_the_same_form(spark, tables, book):
    whole = {(r[0], r[1]): r[2] for r in tax.tax_form(book).collect()}
    biggest = (tables["trade_ledger"].groupBy("statement_id").count().orderBy(F.desc("count"), "statement_id")
               .first()["statement_id"])
    for sid in (biggest,):
        alone = LedgerBook(*(tables[n].filter(F.col("statement_id") == sid) if n != "fx_rates" else tables[n]
                             for n in ("trade_ledger", "cash_ledger", "fx_rates")))
        got = {(r[0], r[1]): r[2] for r in tax.tax_form(alone).collect()}
        assert set(got) == {k for k in whole if k[0] == sid}
        for k, v in got.items():
            assert v == pytest.approx(whole[k], rel=1e-9, abs=1e-6)


def test_repartitioning_changes_nothing(spark, tables, book):
    shuffled = LedgerBook(tables["trade_ledger"].repartition(7, "symbol"), tables["cash_ledger"].repartition(3),
                          tables["fx_rates"])
    a = {(r[0], r[1]): r[2] for r in tax.tax_form(book).collect()}
    b = {(r[0], r[1]): r[2] for r in tax.tax_form(shuffled).collect()}
    assert set(a) == set(b)
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-6)
