"""Keyed upserts, report export and the streaming jobs."""

import datetime
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kapflow.operators import ingest
from kapflow.operators.book import LedgerBook
from kapflow.operators.merge import merged
from kapflow.operators.reports import export_reports
from kapflow.plans import exports, ledger
from kapflow.sources.tables import SCHEMAS, read_table
from kapflow.streaming import ledger_stream, statement_stream


KEYS = ["statement_id", "line_no"]


def test_merge_is_idempotent_and_order_free(spark, data_dir):
    ledger = read_table(spark, f"{data_dir}/odd", "cash_ledger")
    a, b = ledger.randomSplit([0.5, 0.5], seed=3)
    once = merged(merged(merged(None, b, KEYS), a, KEYS), ledger, KEYS)
    assert sorted(map(str, once.collect())) == sorted(map(str, ledger.distinct().collect()))


def test_merge_replaces_existing_keys(spark):
    first = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "statement_id bigint, line_no bigint, v string")
    second = spark.createDataFrame([(1, 2, "c"), (2, 1, "d")], "statement_id bigint, line_no bigint, v string")
    out = merged(merged(None, first, KEYS), second, KEYS)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, "a"), (1, 2, "c"), (2, 1, "d")]


def test_a_delivery_merged_twice_changes_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    once = exports.merge_ledger(spark, folder, "trade_ledger", f"{scratch}/1")
    again = exports.merge_ledger(spark, folder, "trade_ledger", f"{scratch}/2", once)
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect())) and once.count()


def test_report_folders_hold_the_reports(spark, data_dir, scratch):
    jobs = {"withholding": ledger.withholding_summary, "dividends": ledger.dividends_summary,
            "pl": ledger.pl_by_asset, "pl_detail": ledger.pl_by_currency_asset}
    for folder in (f"{data_dir}/odd", f"{data_dir}/sf0.001"):  # the second run replaces the first
        counts = {r["report"]: r["rows"] for r in exports.write_reports(spark, folder, scratch).collect()}
        assert counts.keys() == jobs.keys()
        for name, job in jobs.items():
            got, want = spark.read.parquet(f"{scratch}/{name}"), job(spark, folder)
            assert got.columns == want.columns and got.count() == counts[name]
            rounded = [[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes] for df in (got, want)]
            assert sorted(map(str, got.select(rounded[0]).collect())) == sorted(map(str, want.select(rounded[1]).collect()))


def test_reports_leave_other_data_alone(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/pl")
    with pytest.raises(AnalysisException):
        export_reports({"pl": spark.range(1)}, scratch)
    assert spark.read.parquet(f"{scratch}/pl").count() == 3


def _split_by_statement(spark, df, folder, parts):
    """Write df as several files, each holding whole statements."""
    ids = sorted(r[0] for r in df.select("statement_id").distinct().collect())
    for i in range(parts):
        chunk = ids[i::parts]
        df.filter(F.col("statement_id").isin(chunk)).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_statement_stream_restarts_without_loss(spark, data_dir, scratch):
    lines = read_table(spark, f"{data_dir}/sf0.001", "statement_lines")
    staged = _split_by_statement(spark, lines, f"{scratch}/staged", 3)
    source = f"{scratch}/landing"
    os.makedirs(source)
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(f"{part}/{name}", f"{source}/p{i}-{name}")
        q = statement_stream.start_statement_ingest(spark, source, table, checkpoint, files_per_batch=1)
        q.awaitTermination()
    got = statement_stream.read_ingested(spark, table).trades
    want = ingest.ingest_statements(spark, lines, f"{scratch}/batch").trades
    assert got.count() == want.count()
    assert got.select("statement_id", "line_no").distinct().count() == got.count()
    assert sorted(got.collect()) == sorted(want.collect())


def _land(df, scratch, tag):
    """Write df as one file and link it into the stream's landing folder."""
    staged = f"{scratch}/staged/{tag}"
    df.coalesce(1).write.parquet(staged)
    landing = f"{scratch}/landing"
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.link(f"{staged}/{name}", f"{landing}/{tag}-{name}")
    return landing


def test_realized_pl_stream_counts_repeats_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    trades = read_table(spark, folder, "trade_ledger")
    rates = read_table(spark, folder, "fx_rates")
    table, checkpoint = f"{scratch}/partials", f"{scratch}/checkpoint"
    data = trades.filter(F.col("row_kind") == "Data")
    landing = _land(data, scratch, "a")
    _land(data.sample(0.3, seed=1), scratch, "b")
    ledger_stream.start_realized_pl(spark, landing, table, checkpoint, files_per_batch=1).awaitTermination()
    # Summary rows land after a stop; the restart resumes from the checkpoint.
    _land(trades.filter(F.col("row_kind") != "Data"), scratch, "c")
    _land(data.sample(0.2, seed=2), scratch, "d")
    ledger_stream.start_realized_pl(spark, landing, table, checkpoint).awaitTermination()
    got = sorted(ledger_stream.realized_pl_report(spark, table, rates).collect())
    want = sorted(LedgerBook(trades, read_table(spark, folder, "cash_ledger"), rates).pl.collect())
    assert [(r[0], r[1]) for r in got] == [(r[0], r[1]) for r in want]
    for g, w in zip(got, want):
        for a, b in zip(g[2:], w[2:]):
            assert abs(a - b) < 1e-6


def test_summary_rows_decide_labels_even_when_late(spark, scratch):
    schema = ("statement_id bigint, line_no bigint, row_kind string, asset_category string, currency string, "
              "symbol string, trade_ts timestamp_ntz, quantity bigint, trade_price double, comm_fee double, "
              "basis double, realized_pl double, code string")
    ts = datetime.datetime(2020, 3, 6, 10, 0)
    trades = spark.createDataFrame([(1, 1, "Data", "Stocks - Held", "EUR", "X", ts, 1, 1.0, 0.0, 0.0, 5.0, "C")],
                                   schema)
    late = spark.createDataFrame([(1, 2, "SubTotal", "Warrants - Listed - Retail", "EUR", None, None, None, None,
                                   0.0, None, 0.0, None)], schema)
    rates = spark.createDataFrame([], "currency string, rate_date date, rate double")
    table, checkpoint = f"{scratch}/partials", f"{scratch}/checkpoint"
    landing = _land(trades, scratch, "a")
    ledger_stream.start_realized_pl(spark, landing, table, checkpoint).awaitTermination()
    assert [r["asset"] for r in ledger_stream.realized_pl_report(spark, table, rates).collect()] == ["Stocks "]
    _land(late, scratch, "b")
    ledger_stream.start_realized_pl(spark, landing, table, checkpoint).awaitTermination()
    assert [r["asset"] for r in ledger_stream.realized_pl_report(spark, table, rates).collect()] == ["Stocks - Held"]


def test_a_rate_that_arrives_after_its_trade_counts(spark, scratch):
    day = datetime.date(2020, 3, 6)
    trades = spark.createDataFrame(
        [(1, line, "Data", "Stocks", "USD", "X", datetime.datetime(2020, 3, 6, 10), 1, 1.0, 0.0, 0.0, pl, "C")
         for line, pl in ((1, 6.0), (2, -2.0))],
        SCHEMAS["trade_ledger"])
    table = f"{scratch}/partials"
    ledger_stream.start_realized_pl(spark, _land(trades, scratch, "a"), table, f"{scratch}/checkpoint").awaitTermination()
    schema = "currency string, rate_date date, rate double"
    assert ledger_stream.realized_pl_report(spark, table, spark.createDataFrame([], schema)).count() == 0
    rates = spark.createDataFrame([("USD", day, 2.0)], schema)
    assert [tuple(r) for r in ledger_stream.realized_pl_report(spark, table, rates).collect()] == [
        (1, "Stocks", 4.0, 2.0, 3.0, -1.0)]


def test_current_statements_rerun_changes_nothing(spark, data_dir, scratch):
    from kapflow.plans.catalog import update_current_statements
    cat = read_table(spark, f"{data_dir}/odd", "statement_catalog")
    first = sorted(update_current_statements(spark, cat, f"{scratch}/1").collect())
    registered = spark.read.parquet(f"{scratch}/1/registered")
    assert sorted(update_current_statements(spark, cat, f"{scratch}/2", registered).collect()) == first
    older = cat.filter(F.col("received_at") < F.lit(datetime.datetime(2020, 1, 1)))
    update_current_statements(spark, older, f"{scratch}/3")
    later = update_current_statements(spark, cat, f"{scratch}/4", spark.read.parquet(f"{scratch}/3/registered"))
    assert sorted(later.collect()) == first
