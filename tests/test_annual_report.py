"""The yearly report beside the single jobs whose figures it gathers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kapflow.operators.running import join_by_range
from kapflow.plans import annual, catalog, form, ledger, statements

LINES = {"Line 18": "line_18", "Line 19": "line_19", "Line 20": "line_20", "Line 22": "line_22", "Line 23": "line_23"}


def test_report_gathers_the_figures_of_the_single_jobs(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        report = {r["statement_id"]: r for r in annual.annual_tax_report(spark, folder).collect()}
        current = {r["statement_id"]: r for r in catalog.catalog_current_statements(spark, folder).collect()}
        assert report.keys() == current.keys() and report
        assert {r["source"] for r in report.values()} == {"csv", "ledger"}
        forms = {"ledger": form.tax_form(spark, folder), "csv": statements.tax_form_from_statements(spark, folder)}
        values = {(source, r["statement_id"], LINES[r["name"]]): r["value"]
                  for source, rows in forms.items() for r in rows.collect()}
        rejects = Counter(r["statement_id"] for r in statements.ingest_rejects(spark, folder).collect())
        missing = Counter(r["statement_id"] for r in ledger.unconvertible_rows(spark, folder).collect())
        withheld = {r["statement_id"]: r["x"] for r in ledger.withholding_summary(spark, folder)
                    .groupBy("statement_id").agg(F.sum("amount_eur").alias("x")).collect()}
        for key, row in report.items():
            assert row["account_ref"] == current[key]["account_ref"] and row["source"] == current[key]["source"]
            for line in LINES.values():
                assert row[line] == pytest.approx(values.get((row["source"], key, line), 0), abs=1e-6)
            if row["source"] == "csv":
                assert row["rejected_rows"] == rejects[key]
            else:
                assert (row["rejected_rows"], row["unconverted_rows"]) == (0, missing[key])
                assert row["withholding_eur"] == pytest.approx(withheld.get(key, 0), abs=1e-6)


def test_facts_reach_every_line_range(spark):
    """Line 3 lies in the first range, line 25 in the third; a key without facts stays in a left join."""
    rows = spark.createDataFrame([(1, 3), (1, 25), (1, None), (2, 7)], "statement_id long, line_no long")
    facts = spark.createDataFrame([(1, "x", 25)], "statement_id long, fact string, last_line_no long")
    got = join_by_range(rows, facts, ["statement_id"], "left", block_width=10).select("statement_id", "line_no", "fact")
    assert Counter(map(tuple, got.collect())) == Counter([(1, 3, "x"), (1, 25, "x"), (1, None, "x"), (2, 7, None)])
    assert join_by_range(rows, facts, ["statement_id"], block_width=10).count() == 3


def test_single_lines_compute_only_their_own_inputs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    dividends = form.domestic_dividends(spark, folder)
    assert not any("trade_ledger" in x and "realized_pl" in x for x in _scans(dividends))
    assert not any("description" in x for x in _scans(form.tax_lines_20_23(spark, folder)))


def _scans(df):
    return [x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in x]
