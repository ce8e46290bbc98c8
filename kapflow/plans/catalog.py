"""Jobs that combine the statement catalog with the ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kapflow.functions.codes import sum0
from kapflow.operators import catalog, tax
from kapflow.operators.book import LedgerBook
from kapflow.operators.merge import merged
from kapflow.plans.ledger import LEDGER_CTES
from kapflow.session import shared_dir
from kapflow.sources.tables import load_tables, read_table

S = "statement_id"


def update_current_statements(spark: SparkSession, catalog_rows: DataFrame, out: str, registered: DataFrame | None = None) -> DataFrame:
    """Merge catalog rows into the table of ``registered`` statements and derive the current ones.

    Both tables are written, to ``<out>/registered`` and ``<out>/current``. The current table is always made from all
    registrations, so merging the same rows again changes nothing and late restatements replace earlier ones.
    """
    merged(registered, catalog_rows, [S]).write.parquet(f"{out}/registered")
    catalog.current_statements(spark.read.parquet(f"{out}/registered")).write.parquet(f"{out}/current")
    return spark.read.parquet(f"{out}/current")


def catalog_current_statements(spark: SparkSession, folder: str) -> DataFrame:
    """One current statement per account and tax year; restatements replace earlier ones."""
    path = shared_dir(spark, "kapflow", "catalog", fresh=True)
    return update_current_statements(spark, read_table(spark, folder, "statement_catalog"), path)


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Statements registered without content, delivered without registration, or in the wrong table."""
    t = load_tables(spark, folder)
    ledger = t.trade_ledger.select(S).union(t.cash_ledger.select(S))
    return catalog.coverage_issues(t.statement_catalog, t.statement_lines.select(S), ledger)


def _chosen_ledger(spark: SparkSession, folder: str) -> DataFrame:
    cur = catalog.current_statements(read_table(spark, folder, "statement_catalog"))
    return cur.filter(F.col("source") == "ledger").select("account_ref", "tax_year", S)


def _book(spark: SparkSession, folder: str, statements: DataFrame) -> LedgerBook:
    """All reports of the given statements only; the rows of others are left out first."""
    trades, cash_rows = (catalog.rows_of(read_table(spark, folder, name), statements.select(S).distinct())
                         for name in ("trade_ledger", "cash_ledger"))
    return LedgerBook(trades, cash_rows, read_table(spark, folder, "fx_rates"), statements=statements)


def tax_form_current(spark: SparkSession, folder: str) -> DataFrame:
    """Form lines per account and tax year from the current ledger statement only."""
    chosen = _chosen_ledger(spark, folder)
    lines = tax.form_lines(_book(spark, folder, chosen.select(S)))
    return tax.unpivot_form(chosen.join(lines, S), ["account_ref", "tax_year", S])


def form_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's form lines across tax years, from the current statement of each year,
    with the change against the account's previous year that has a current statement."""
    lines = tax_form_current(spark, folder)
    w = Window.partitionBy("account_ref", "name").orderBy("tax_year")
    prior = F.lag("value").over(w)
    return lines.select("account_ref", "name", "tax_year", "statement_id", "value",
                        F.lag("tax_year").over(w).alias("prior_year"),
                        (F.col("value") - prior).alias("change"))


def restatement_diff(spark: SparkSession, folder: str) -> DataFrame:
    """How each form line changed between a restated statement and the one it replaced.

    The form is computed once for every statement of a pair; each pair is
    laid out as two (role, statement) rows, joined to the form and folded
    back with one aggregation.
    """
    pairs = catalog.restated_pairs(read_table(spark, folder, "statement_catalog"), "ledger")
    keys = ["account_ref", "tax_year", "previous_statement_id", "current_statement_id"]
    roles = pairs.select(*keys, F.inline(F.array(
        F.struct(F.lit("previous").alias("role"), F.col("previous_statement_id").alias(S)),
        F.struct(F.lit("current").alias("role"), F.col("current_statement_id").alias(S)))))
    form = tax.tax_form(_book(spark, folder, roles.select(S)))
    folded = roles.join(form, S).groupBy(*keys, "name").agg(
        F.sum(F.when(F.col("role") == "previous", F.col("value"))).alias("previous_value"),
        F.sum(F.when(F.col("role") == "current", F.col("value"))).alias("current_value"))
    return folded.select("account_ref", "tax_year", "name", "previous_statement_id", "current_statement_id",
                         "previous_value", "current_value",
                         (F.col("current_value") - F.col("previous_value")).alias("change"))


def account_year_income(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and tax year: realized P/L, dividends, withholding and interest in EUR."""
    chosen = _chosen_ledger(spark, folder)
    b = _book(spark, folder, chosen.select(S))
    pl = b.pl.groupBy(S).agg(sum0(F.col("pl_eur")).alias("realized_pl_eur"))
    dv = b.dividends.groupBy(S).agg(sum0(F.col("amount_eur")).alias("dividends_eur"))
    wh = b.withholding.groupBy(S).agg(sum0(F.col("amount_eur")).alias("withholding_eur"))
    it = b.interest.groupBy(S).agg(sum0(F.col("received_eur")).alias("interest_received_eur"),
                                   sum0(F.col("paid_eur")).alias("interest_paid_eur"))
    out = chosen.join(pl, S, "left").join(dv, S, "left").join(wh, S, "left").join(it, S, "left")
    values = ["realized_pl_eur", "dividends_eur", "withholding_eur", "interest_received_eur", "interest_paid_eur"]
    return out.select("account_ref", "tax_year", S, *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in values])


# Reference SQL (DuckDB dialect).

CATALOG_CTES = r"""
, registered AS (
  SELECT DISTINCT statement_id, upper(regexp_replace(account_ref, '^\s+|\s+$', '', 'g')) AS account_ref,
         tax_year, source, received_at FROM statement_catalog),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_ref, tax_year ORDER BY received_at DESC, statement_id DESC) AS rn,
         count(*) OVER (PARTITION BY account_ref, tax_year) AS n FROM registered),
current_st AS (SELECT account_ref, tax_year, statement_id, source, received_at, n - 1 AS replaced FROM ranked WHERE rn = 1),
chosen AS (SELECT account_ref, tax_year, statement_id FROM current_st WHERE source = 'ledger')
"""
_ALL_STATEMENTS = LEDGER_CTES.replace(
    "statements AS (SELECT statement_id FROM trade_ledger UNION SELECT statement_id FROM cash_ledger)",
    "statements AS (SELECT statement_id FROM trade_ledger UNION SELECT statement_id FROM cash_ledger "
    "UNION SELECT statement_id FROM statement_catalog)")

CATALOG_CURRENT_STATEMENTS_SQL = LEDGER_CTES + CATALOG_CTES + "SELECT * FROM current_st"
TAX_FORM_CURRENT_SQL = _ALL_STATEMENTS + CATALOG_CTES + """
, picked AS (SELECT c.account_ref, c.tax_year, f.* EXCLUDE (statement_id), c.statement_id
             FROM chosen c JOIN form f USING (statement_id))
SELECT account_ref, tax_year, statement_id, 'Line 18' AS name, line_18 AS value FROM picked UNION ALL
SELECT account_ref, tax_year, statement_id, 'Line 19', line_19 FROM picked UNION ALL
SELECT account_ref, tax_year, statement_id, 'Line 20', line_20 FROM picked UNION ALL
SELECT account_ref, tax_year, statement_id, 'Line 22', line_22 FROM picked UNION ALL
SELECT account_ref, tax_year, statement_id, 'Line 23', line_23 FROM picked"""
RESTATEMENT_DIFF_SQL = _ALL_STATEMENTS + CATALOG_CTES + """
, led AS (SELECT *, row_number() OVER (PARTITION BY account_ref, tax_year ORDER BY received_at DESC, statement_id DESC) AS r,
                 count(*) OVER (PARTITION BY account_ref, tax_year) AS k
          FROM registered WHERE source = 'ledger'),
pairs AS (SELECT a.account_ref, a.tax_year, b.statement_id AS previous_statement_id, a.statement_id AS current_statement_id
          FROM led a JOIN led b ON a.account_ref = b.account_ref AND a.tax_year = b.tax_year AND b.r = 2
          WHERE a.r = 1 AND a.k >= 2),
rows AS (SELECT statement_id, 'Line 18' AS name, line_18 AS value FROM form UNION ALL
         SELECT statement_id, 'Line 19', line_19 FROM form UNION ALL
         SELECT statement_id, 'Line 20', line_20 FROM form UNION ALL
         SELECT statement_id, 'Line 22', line_22 FROM form UNION ALL
         SELECT statement_id, 'Line 23', line_23 FROM form)
SELECT p.account_ref, p.tax_year, pr.name, p.previous_statement_id, p.current_statement_id,
       pr.value AS previous_value, cr.value AS current_value, cr.value - pr.value AS change
FROM pairs p JOIN rows pr ON pr.statement_id = p.previous_statement_id
JOIN rows cr ON cr.statement_id = p.current_statement_id AND cr.name = pr.name"""
ACCOUNT_YEAR_INCOME_SQL = LEDGER_CTES + CATALOG_CTES + """
SELECT c.account_ref, c.tax_year, c.statement_id,
       coalesce((SELECT sum(pl_eur) FROM pl p WHERE p.statement_id = c.statement_id), 0.0) AS realized_pl_eur,
       coalesce((SELECT sum(amount_eur) FROM dividends d WHERE d.statement_id = c.statement_id), 0.0) AS dividends_eur,
       coalesce((SELECT sum(amount_eur) FROM withholding w WHERE w.statement_id = c.statement_id), 0.0) AS withholding_eur,
       coalesce((SELECT sum(received_eur) FROM interest i WHERE i.statement_id = c.statement_id), 0.0) AS interest_received_eur,
       coalesce((SELECT sum(paid_eur) FROM interest i WHERE i.statement_id = c.statement_id), 0.0) AS interest_paid_eur
FROM chosen c"""
CATALOG_COVERAGE_SQL = """
WITH reg AS (SELECT DISTINCT statement_id, source FROM statement_catalog),
csv AS (SELECT DISTINCT statement_id FROM statement_lines),
led AS (SELECT statement_id FROM trade_ledger UNION SELECT statement_id FROM cash_ledger),
allk AS (SELECT statement_id FROM reg UNION SELECT statement_id FROM csv UNION SELECT statement_id FROM led),
flags AS (SELECT a.statement_id, r.source, c.statement_id IS NOT NULL AS in_csv, l.statement_id IS NOT NULL AS in_ledger
          FROM allk a LEFT JOIN reg r USING (statement_id) LEFT JOIN csv c USING (statement_id)
          LEFT JOIN led l USING (statement_id))
SELECT statement_id, CASE
    WHEN source IS NULL THEN 'unregistered'
    WHEN source = 'csv' AND NOT in_csv AND in_ledger THEN 'wrong_source'
    WHEN source = 'ledger' AND NOT in_ledger AND in_csv THEN 'wrong_source'
    WHEN source = 'csv' AND NOT in_csv THEN 'no_content'
    WHEN source = 'ledger' AND NOT in_ledger THEN 'no_content'
    WHEN source NOT IN ('csv', 'ledger') THEN 'no_content' END AS issue
FROM flags WHERE issue IS NOT NULL"""
FORM_LINE_HISTORY_SQL = TAX_FORM_CURRENT_SQL.replace(
    "\nSELECT account_ref, tax_year, statement_id, 'Line 18' AS name",
    "\n, cur_rows AS (SELECT account_ref, tax_year, statement_id, 'Line 18' AS name", 1) + """)
SELECT account_ref, name, tax_year, statement_id, value,
       lag(tax_year) OVER (PARTITION BY account_ref, name ORDER BY tax_year) AS prior_year,
       value - lag(value) OVER (PARTITION BY account_ref, name ORDER BY tax_year) AS change
FROM cur_rows"""
