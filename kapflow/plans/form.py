"""Tax form and currency-gain jobs over the typed ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kapflow.operators import forex, tax
from kapflow.plans.ledger import LEDGER_CTES, ledger_book

S = "statement_id"


def asset_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Asset labels standing for options, stocks, CFDs and futures per statement."""
    return tax.asset_labels(ledger_book(spark, folder))


def domestic_dividends(spark: SparkSession, folder: str) -> DataFrame:
    """All dividends and German dividends in EUR per statement."""
    return tax.domestic_dividends(ledger_book(spark, folder)).select(S, "dividends_eur", "dividends_de_eur")


def domestic_option_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Net EUR result of option trips on German underlyings per statement."""
    return tax.domestic_option_pnl(ledger_book(spark, folder))


def broker_option_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Broker-reported option gains, EUR-traded and other, per statement."""
    return tax.broker_option_gains(ledger_book(spark, folder))


def tax_line_18(spark: SparkSession, folder: str) -> DataFrame:
    """Line 18: interest received plus German option trips."""
    return tax.tax_line_18(ledger_book(spark, folder))


def tax_lines_20_23(spark: SparkSession, folder: str) -> DataFrame:
    """Lines 20 and 23: stock gains and losses."""
    return tax.tax_lines_20_23(ledger_book(spark, folder)).select(S, "line_20", "line_23")


def tax_line_22(spark: SparkSession, folder: str) -> DataFrame:
    """Line 22: futures losses and losing option trips."""
    return tax.tax_line_22(ledger_book(spark, folder))


def tax_line_19(spark: SparkSession, folder: str) -> DataFrame:
    """Line 19: foreign capital income."""
    return tax.tax_line_19(ledger_book(spark, folder))


def cfd_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """CFD gains, losses and dividends the form adds when CFDs are switched on."""
    return tax.cfd_adjustment(ledger_book(spark, folder))


def tax_line_25(spark: SparkSession, folder: str) -> DataFrame:
    """Line 25: losses from positions that expired worthless."""
    return tax.tax_line_25(ledger_book(spark, folder))


def tax_form(spark: SparkSession, folder: str) -> DataFrame:
    """The five form lines per statement, CFDs excluded."""
    return tax.tax_form(ledger_book(spark, folder), include_cfd=False)


def tax_form_with_cfd(spark: SparkSession, folder: str) -> DataFrame:
    """The five form lines per statement with CFD results added."""
    return tax.tax_form(ledger_book(spark, folder), include_cfd=True)


def forex_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Open position and EUR basis per statement, asset and currency."""
    return forex.forex_basis(ledger_book(spark, folder)).select(
        S, "asset", "currency", "open_position", "pl_forex_eur")


def forex_exposure_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Open basis per statement and currency across assets, native and in EUR."""
    basis = forex.forex_basis(ledger_book(spark, folder))
    return basis.groupBy(S, "currency").agg(
        F.sum("open_position").alias("open_position"), F.sum("pl_forex_eur").alias("pl_forex_eur"),
        F.count(F.lit(1)).alias("assets"))


def forex_avg_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean EUR value of one currency unit over each asset's trades."""
    return forex.forex_avg_rate(ledger_book(spark, folder))


def forex_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-gain estimate per statement, asset and currency."""
    return forex.forex_pnl(ledger_book(spark, folder))


def forex_report(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-gain table with one column-total row per statement."""
    return forex.forex_report(ledger_book(spark, folder))


# Reference SQL (DuckDB dialect) over the shared ledger CTEs.
ASSET_LABELS_SQL = LEDGER_CTES + "SELECT * FROM labels"
DOMESTIC_DIVIDENDS_SQL = LEDGER_CTES + "SELECT statement_id, dividends_eur, dividends_de_eur FROM form"
DOMESTIC_OPTION_PNL_SQL = LEDGER_CTES + "SELECT statement_id, has_options, dom_opt FROM form"
BROKER_OPTION_GAINS_SQL = LEDGER_CTES + """
SELECT l.statement_id,
       coalesce(sum(p.profit_eur) FILTER (WHERE p.currency = 'EUR'), 0.0) AS gains_eur_traded,
       coalesce(sum(p.profit_eur) FILTER (WHERE p.currency <> 'EUR'), 0.0) AS gains_other
FROM labels l LEFT JOIN pl_detail p ON p.statement_id = l.statement_id AND p.asset = l.option_label
GROUP BY l.statement_id"""
TAX_LINE_18_SQL = LEDGER_CTES + "SELECT statement_id, interest_received_eur, dom_opt, line_18 FROM form"
TAX_LINES_20_23_SQL = LEDGER_CTES + "SELECT statement_id, line_20, line_23 FROM form"
TAX_LINE_22_SQL = LEDGER_CTES + "SELECT statement_id, futures_loss, option_trip_losses, line_22 FROM form"
TAX_LINE_19_SQL = LEDGER_CTES + "SELECT statement_id, opt_prem, line_19 FROM form"
CFD_ADJUSTMENT_SQL = LEDGER_CTES + "SELECT statement_id, cfd_gains, cfd_losses, cfd_dividends FROM form"
FORM_ROWS = """
SELECT statement_id, 'Line 18' AS name, line_18 AS value FROM {src} UNION ALL
SELECT statement_id, 'Line 19', line_19 FROM {src} UNION ALL
SELECT statement_id, 'Line 20', line_20 FROM {src} UNION ALL
SELECT statement_id, 'Line 22', line_22 FROM {src} UNION ALL
SELECT statement_id, 'Line 23', line_23 FROM {src}"""
TAX_FORM_SQL = LEDGER_CTES + FORM_ROWS.format(src="form")
TAX_FORM_WITH_CFD_SQL = LEDGER_CTES + """, cfd_form AS (
  SELECT statement_id, line_18, line_19 + cfd_gains + cfd_dividends AS line_19, line_20,
         line_22 + cfd_losses AS line_22, line_23 FROM form)""" + FORM_ROWS.format(src="cfd_form")
FOREX_BASIS_SQL = LEDGER_CTES + """
SELECT statement_id, asset, currency,
       sum(round_even(coalesce(basis, 0.0) * 100, 0) / 100) AS open_position,
       sum(round_even(coalesce(basis, 0.0) / rate * 100, 0) / 100) AS pl_forex_eur
FROM converted GROUP BY ALL"""
FOREX_AVG_RATE_SQL = LEDGER_CTES + "SELECT statement_id, asset, avg(1.0 / rate) AS avg_rate FROM converted GROUP BY ALL"
FOREX_PNL_SQL = LEDGER_CTES + """
, basis AS (
SELECT statement_id, asset, currency,
       sum(round_even(coalesce(basis, 0.0) * 100, 0) / 100) AS open_position,
       sum(round_even(coalesce(basis, 0.0) / rate * 100, 0) / 100) AS pl_forex_eur
FROM converted GROUP BY ALL),
avg_rate AS (SELECT statement_id, asset, avg(1.0 / rate) AS avg_rate FROM converted GROUP BY ALL),
fx AS (SELECT b.statement_id, b.asset, b.currency, a.avg_rate, b.pl_forex_eur, b.open_position,
              b.pl_forex_eur - b.open_position AS pl_forex_adj_eur
       FROM basis b JOIN avg_rate a USING (statement_id, asset))
SELECT * FROM fx"""
FOREX_REPORT_SQL = FOREX_PNL_SQL.replace("SELECT * FROM fx", """
SELECT * FROM fx UNION ALL
SELECT statement_id, 'Column_Total', 'Column_Total', sum(avg_rate), sum(pl_forex_eur), sum(open_position),
       sum(pl_forex_adj_eur) FROM fx GROUP BY statement_id""")
FOREX_EXPOSURE_BY_CURRENCY_SQL = FOREX_BASIS_SQL.replace(
    "\nSELECT statement_id, asset, currency,", "\n, b AS (SELECT statement_id, asset, currency,", 1) + """)
SELECT statement_id, currency, sum(open_position) AS open_position, sum(pl_forex_eur) AS pl_forex_eur,
       count(*) AS assets FROM b GROUP BY ALL"""
TAX_LINE_25_SQL = LEDGER_CTES + """
SELECT s.statement_id, coalesce(sum(c.loss_eur), 0.0) AS line_25
FROM (SELECT statement_id FROM trade_ledger UNION SELECT statement_id FROM cash_ledger) s
LEFT JOIN converted c ON c.statement_id = s.statement_id AND list_contains(string_split(c.code, ';'), 'Ep')
GROUP BY ALL"""
