"""Streams over tables of several files, and the plan for large statements."""

import os

import pytest
from kapflow.operators.book import LedgerBook
from kapflow.plans import ledger, statements
from kapflow.sources.tables import read_table, stream_source
from kapflow.streaming import ledger_stream, statement_stream


@pytest.fixture()
def split_tables(spark, data_dir, scratch):
    """The smallest tables again, the two streamed ones as folders of three files."""
    source = f"{data_dir}/sf0.001"
    for name in ("statement_lines", "trade_ledger"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3, "statement_id").write.parquet(f"{scratch}/{name}.parquet")
    for name in ("cash_ledger", "fx_rates", "statement_catalog"):
        os.symlink(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_every_file_of_a_table(spark, data_dir, split_tables):
    for folder in (f"{data_dir}/sf0.001", split_tables):
        got = statement_stream.ingest_statement_stream(spark, folder)
        assert sorted(map(str, got.collect())) == sorted(map(str, statements.ingest_statement_trades(spark, folder).collect()))
        streamed = {(r["statement_id"], r["asset"]): r["pl_eur"] for r in ledger_stream.realized_pl_stream(spark, folder).collect()}
        batch = {(r["statement_id"], r["asset"]): r["pl_eur"] for r in ledger.pl_by_asset(spark, folder).collect()}
        assert streamed.keys() == batch.keys() and len(batch) > 0
        assert all(abs(streamed[k] - batch[k]) < 1e-6 for k in batch)


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        stream_source(spark, scratch, "trade_ledger")


def test_a_large_statement_is_summed_before_its_label_is_joined(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    book = LedgerBook(*[read_table(spark, folder, n) for n in ("trade_ledger", "cash_ledger", "fx_rates")])
    plan = book.pl_detail._jdf.queryExecution().optimizedPlan().toString()
    join = next(x for x in plan.splitlines() if "Join LeftOuter, (statement_id" in x)
    below = plan.splitlines()[plan.splitlines().index(join) + 1]
    assert "Aggregate [statement_id" in below
