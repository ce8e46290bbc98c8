"""Shape of the physical plans: native expressions, broadcast rates, pushed-down scans."""

from kapflow.plans import form, ledger, statements


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tax_form_stays_on_the_jvm(spark, data_dir):
    text = plan_text(form.tax_form(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_rates_are_broadcast(spark, data_dir):
    text = plan_text(ledger.convert_currency(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastExchange" in text
    assert "BroadcastHashJoin" in text


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(ledger.fx_rate_gaps(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<currency:string,rate_date:date>" in text
    text = plan_text(ledger.realized_rows(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(row_kind), EqualTo(row_kind,Data)" in text


def test_statement_lines_split_once(spark, data_dir):
    text = plan_text(statements.ingest_all(spark, f"{data_dir}/sf0.001").table)
    assert text.count("regexp_extract_all") == 0
    from kapflow.operators import ingest
    from kapflow.sources.tables import read_table
    parse = plan_text(ingest.parse_statements(read_table(spark, f"{data_dir}/sf0.001", "statement_lines")))
    assert parse.count("regexp_extract_all") == 1
