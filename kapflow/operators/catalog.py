"""The statement catalog: current statements, restatements and coverage.

An account may deliver a restated statement for a tax year; the restatement
replaces earlier ones. Account numbers compare trimmed and upper-cased, rows
registered twice count once, and the current statement is the one received
last (ties: the larger statement id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kapflow.operators.running import join_by_range

S = "statement_id"
# Up to this many statements (some 10 MB) are sent to every executor.
BROADCAST_STATEMENTS = 100_000


def normalised_catalog(catalog: DataFrame) -> DataFrame:
    """One row per statement id with ``account_ref`` trimmed and upper-cased."""
    account = F.upper(F.regexp_replace(F.col("account_ref"), r"^\s+|\s+$", ""))
    return catalog.dropDuplicates([S]).withColumn("account_ref", account)


def rows_of(rows: DataFrame, statements: DataFrame, limit: int = BROADCAST_STATEMENTS) -> DataFrame:
    """The ledger rows of the given statements (one row each), with the statements' other columns.

    Either way of joining leaves the rows of one huge statement spread over many tasks: statements are
    broadcast if there are at most ``limit``, and joined by line range if there are more.
    """
    if statements.count() <= limit:
        return rows.join(F.broadcast(statements), S)
    last = rows.groupBy(S).agg(F.max("line_no").alias("last_line_no"))
    return join_by_range(rows, statements.join(last, S), [S])


def _order_key():
    return F.struct(F.col("received_at"), F.col(S))


def current_statements(catalog: DataFrame) -> DataFrame:
    """One row per (account, tax year): the current statement and how many it replaced."""
    c = normalised_catalog(catalog)
    chosen = F.max_by(F.struct(S, "source", "received_at"), _order_key())
    g = c.groupBy("account_ref", "tax_year").agg(chosen.alias("w"), F.count(F.lit(1)).alias("_n"))
    return g.select("account_ref", "tax_year", F.col("w.statement_id").alias(S), F.col("w.source").alias("source"),
                    F.col("w.received_at").alias("received_at"), (F.col("_n") - 1).alias("replaced"))


def restated_pairs(catalog: DataFrame, source: str = "ledger") -> DataFrame:
    """For each (account, tax year) with two or more statements of ``source``:
    the current one and the latest other one it replaced."""
    c = normalised_catalog(catalog).filter(F.col("source") == source)
    g = c.groupBy("account_ref", "tax_year").agg(
        F.max_by(F.col(S), _order_key()).alias("current_statement_id"),
        F.count(F.lit(1)).alias("_n"))
    multi = g.filter(F.col("_n") >= 2)
    others = c.join(multi, ["account_ref", "tax_year"]).filter(F.col(S) != F.col("current_statement_id"))
    prev = others.groupBy("account_ref", "tax_year", "current_statement_id").agg(
        F.max_by(F.col(S), _order_key()).alias("previous_statement_id"))
    return prev.select("account_ref", "tax_year", "previous_statement_id", "current_statement_id")


def restated_statements(catalog: DataFrame) -> DataFrame:
    """The two latest statements of each (account, tax year) that has several, whatever their sources.

    ``change`` says what it means if only this statement has a booking: 'added' for the current one, 'removed' for the one before.
    """
    year = Window.partitionBy("account_ref", "tax_year")
    place = F.row_number().over(year.orderBy(F.desc("received_at"), F.desc(S)))
    ranked = normalised_catalog(catalog).withColumns({"place": place, "statements": F.count("*").over(year)})
    return ranked.filter("statements > 1 and place <= 2").select(
        "account_ref", "tax_year", S, "source", F.when(F.col("place") == 1, "added").otherwise("removed").alias("change"))


def coverage_issues(catalog: DataFrame, csv_statements: DataFrame, ledger_statements: DataFrame) -> DataFrame:
    """Statements whose registration and delivered content disagree.

    ``no_content``: registered, nothing in the table its source names;
    ``unregistered``: delivered but not in the catalog; ``wrong_source``:
    delivered only in the other kind of table.
    """
    reg = catalog.select(S, "source").dropDuplicates([S])
    csv = csv_statements.select(S).distinct().withColumn("in_csv", F.lit(True))
    led = ledger_statements.select(S).distinct().withColumn("in_ledger", F.lit(True))
    allk = (reg.join(csv, S, "full").join(led, S, "full")
            .withColumn("in_csv", F.coalesce("in_csv", F.lit(False)))
            .withColumn("in_ledger", F.coalesce("in_ledger", F.lit(False))))
    src = F.col("source")
    own = F.when(src == "csv", F.col("in_csv")).when(src == "ledger", F.col("in_ledger")).otherwise(F.lit(False))
    other = F.when(src == "csv", F.col("in_ledger")).when(src == "ledger", F.col("in_csv")).otherwise(F.lit(False))
    issue = (F.when(src.isNull(), F.lit("unregistered"))
             .when(~own & other, F.lit("wrong_source"))
             .when(~own, F.lit("no_content")))
    return allk.select(S, issue.alias("issue")).filter(F.col("issue").isNotNull())


def period_issues(periods: DataFrame) -> DataFrame:
    """Runs of days between an account's first and last period that no period covers ('gap') or several do ('overlap').

    ``periods`` have ``account_ref``, ``period_start`` and ``period_end``, both days included. Those that end before they start are ignored.
    The number of open periods changes only where one starts or has ended, so those days are summed up in order.
    """
    valid = periods.filter("period_start <= period_end")
    changes = valid.select("account_ref", F.inline(F.array(
        F.struct(F.col("period_start").alias("first_day"), F.lit(1).alias("change")),
        F.struct(F.date_add("period_end", 1).alias("first_day"), F.lit(-1).alias("change")))))
    days = Window.partitionBy("account_ref").orderBy("first_day")
    covered = F.sum("change").over(days)
    issue = F.when(F.col("covered") == 0, "gap").when(F.col("covered") > 1, "overlap").otherwise("")
    stretches = (changes.groupBy("account_ref", "first_day").agg(F.sum("change").alias("change"))
                 .withColumn("covered", covered).withColumn("issue", issue)
                 .withColumn("starts", ~F.col("issue").eqNullSafe(F.lag("issue").over(days))).filter("starts"))
    last = F.date_sub(F.lead("first_day").over(days), 1)
    return (stretches.withColumn("last_day", last).filter("issue <> '' and last_day is not null")
            .select("account_ref", "issue", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).cast("int").alias("days")))
