"""Coverage of the statement catalog, against rows written by hand."""

from kapflow.operators.catalog import coverage_issues


def test_statements_whose_content_and_registration_disagree(spark):
    """Made-up statements, one for each way in which both can agree or not."""
    registered = spark.createDataFrame(
        [(1, "csv"), (2, "ledger"), (3, "csv"), (3, "csv"), (4, "ledger"), (5, "csv"), (6, "ledger"), (7, "csv"), (8, "fax")],
        "statement_id long, source string")
    lines = spark.createDataFrame([(1,), (1,), (6,), (7,), (9,)], "statement_id long")
    ledger = spark.createDataFrame([(2,), (5,), (7,), (10,), (10,)], "statement_id long")
    issues = sorted(tuple(r) for r in coverage_issues(registered, lines, ledger).collect())
    assert issues == [(3, "no_content"), (4, "no_content"), (5, "wrong_source"), (6, "wrong_source"), (8, "no_content"),
                      (9, "unregistered"), (10, "unregistered")]
