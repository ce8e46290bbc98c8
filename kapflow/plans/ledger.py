"""Jobs over the typed trade and cash ledgers and the rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kapflow.functions.codes import sum0
from kapflow.operators import cash, quality, trades
from kapflow.operators.book import LedgerBook
from kapflow.operators.fx import fill_rates, rate_gaps
from kapflow.operators.reports import ordered_report, with_total_column, with_total_row
from kapflow.sources.tables import read_table

S = "statement_id"
PL_VALUES = ["realized_pl", "pl_eur", "profit_eur", "loss_eur"]


def ledger_book(spark: SparkSession, folder: str, **options) -> LedgerBook:
    """All reports of the typed ledgers in ``folder``; ``options`` go to ``LedgerBook``."""
    return LedgerBook(read_table(spark, folder, "trade_ledger"), read_table(spark, folder, "cash_ledger"),
                      read_table(spark, folder, "fx_rates"), **options)


# Trade rows --------------------------------------------------------------------------------

def realized_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trades carrying a broker realized P/L, without summary rows and repeats."""
    return ledger_book(spark, folder).realized.select(*trades.TRADE_COLUMNS)


def asset_split(spark: SparkSession, folder: str) -> DataFrame:
    """Asset label of every trade row, split at a hyphen only where the statement allows it."""
    b = ledger_book(spark, folder)
    return (trades.asset_split(b.trades, b.category_rows)
            .select(S, "line_no", "asset_category", "asset", "category"))


def asset_class_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Realized trades per derivative class (futures, options, CFD) used for round trips."""
    return ledger_book(spark, folder).classed.select(S, "line_no", "asset_class")


def close_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Trades whose code closes a position and so ends a round trip."""
    return trades.close_flags(ledger_book(spark, folder).trades)


def convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Broker P/L of each realized trade in EUR at its trade date's rate."""
    return ledger_book(spark, folder).converted.select(S, "line_no", "currency", "trade_date", "rate", "pl_eur")


def gain_loss_split(spark: SparkSession, folder: str) -> DataFrame:
    """EUR P/L of each realized trade split into a gain and a (negative) loss part."""
    return ledger_book(spark, folder).converted.select(S, "line_no", "pl_eur", "profit_eur", "loss_eur")


def pl_by_currency_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Realized P/L per statement, currency and asset, native and EUR."""
    return ledger_book(spark, folder).pl_detail.select(S, "currency", "asset", *PL_VALUES)


def pl_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Realized P/L per statement and asset (native amounts add across currencies)."""
    return ledger_book(spark, folder).pl.select(S, "asset", *PL_VALUES)


def pl_by_asset_with_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per-asset P/L with one grand total row ('Sum') per statement."""
    return with_total_row(ledger_book(spark, folder).pl, [S], ["asset"], PL_VALUES, "Sum")


def pl_report_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Per-currency-and-asset P/L in presentation order, numbered, total row last."""
    rep = ordered_report(ledger_book(spark, folder).pl_detail, ["currency", "asset"], PL_VALUES, "Sum")
    return rep.select(S, "position", "currency", "asset", *PL_VALUES)


def asset_currency_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement's assets and their currencies, ranked by first appearance."""
    return trades.asset_currency_pairs(ledger_book(spark, folder).realized_with_asset)


def monthly_realized_pl(spark: SparkSession, folder: str) -> DataFrame:
    """Realized EUR P/L per statement and calendar month of the trade."""
    rows = ledger_book(spark, folder).converted.filter(F.col("trade_ts").isNotNull())
    return (rows.groupBy(S, F.trunc(F.to_date("trade_ts"), "month").alias("month"))
            .agg(sum0(F.col("pl_eur")).alias("pl_eur"), sum0(F.col("profit_eur")).alias("profit_eur"),
                 sum0(F.col("loss_eur")).alias("loss_eur"), F.count(F.lit(1)).alias("trades")))


def symbol_realized_pl(spark: SparkSession, folder: str) -> DataFrame:
    """Realized EUR P/L per statement, asset and instrument symbol."""
    rows = ledger_book(spark, folder).converted.filter(F.col("symbol").isNotNull())
    return rows.groupBy(S, "asset", "symbol").agg(sum0(F.col("pl_eur")).alias("pl_eur"),
                                                   F.count(F.lit(1)).alias("trades"))


def currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Realized P/L by trade currency and calendar year across all statements."""
    rows = ledger_book(spark, folder).converted
    return rows.groupBy("currency", F.year("trade_ts").alias("year")).agg(
        sum0(F.col("realized_pl")).alias("realized_pl"), sum0(F.col("pl_eur")).alias("pl_eur"),
        F.countDistinct(S).alias("statements"))


# Cash rows ---------------------------------------------------------------------------------

def drop_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cash bookings without summary rows and repeats."""
    return cash.bookings(read_table(spark, folder, "cash_ledger"))


def parse_security(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol and issuer country of dividend and withholding bookings."""
    rows = cash.security_bookings(read_table(spark, folder, "cash_ledger"))
    return rows.select(S, "line_no", "section", "symbol", "country")


def classify_dividend_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Stocks or CFDs for each dividend and withholding booking."""
    rows = cash.security_bookings(read_table(spark, folder, "cash_ledger"))
    return rows.select(S, "line_no", "section", "symbol", "asset")


def withholding_union(spark: SparkSession, folder: str) -> DataFrame:
    """Withholding tax and 871(m) withholding bookings in one table."""
    return cash.withholding_union(read_table(spark, folder, "cash_ledger"))


def dividends_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dividends per statement, currency, asset and country, native and EUR."""
    return ledger_book(spark, folder).dividends


def withholding_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Withholding per statement, currency, asset and country, 871(m) included."""
    return ledger_book(spark, folder).withholding


def interest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Interest received and paid per statement and currency, native and EUR."""
    return ledger_book(spark, folder).interest


def interest_total_column(spark: SparkSession, folder: str) -> DataFrame:
    """Interest summary with a column adding each row's four amounts."""
    return with_total_column(ledger_book(spark, folder).interest,
                             ["received", "paid", "received_eur", "paid_eur"], "total")


def withholding_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Effective withholding rate per issuer country over all statements."""
    b = ledger_book(spark, folder)
    d = b.dividends.groupBy("country").agg(sum0(F.col("amount_eur")).alias("dividends_eur"))
    w = b.withholding.groupBy("country").agg(sum0(F.col("amount_eur")).alias("withholding_eur"))
    j = (d.join(w, "country", "full")
         .withColumn("dividends_eur", F.coalesce("dividends_eur", F.lit(0.0)))
         .withColumn("withholding_eur", F.coalesce("withholding_eur", F.lit(0.0))))
    rate = F.when(F.col("dividends_eur") != 0, -F.col("withholding_eur") / F.col("dividends_eur"))
    return j.select("country", "dividends_eur", "withholding_eur", rate.alias("rate"))


# Rates and validation ----------------------------------------------------------------------

def fx_rate_fill(spark: SparkSession, folder: str) -> DataFrame:
    """A rate for every currency and calendar day between its first and last quote."""
    return fill_rates(read_table(spark, folder, "fx_rates"))


def fx_rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of more than four days without a quote, per currency."""
    return rate_gaps(read_table(spark, folder, "fx_rates"), min_days=5)


def unconvertible_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Realized trades and cash bookings that no rate covers, with the reason."""
    return quality.rows_without_rate(ledger_book(spark, folder))


def duplicate_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows delivered more than once, with their number of copies."""
    t = quality.repeated_rows(read_table(spark, folder, "trade_ledger"), "trade")
    c = quality.repeated_rows(read_table(spark, folder, "cash_ledger"), "cash")
    return t.unionByName(c)


def trades_outside_period(spark: SparkSession, folder: str) -> DataFrame:
    """Trades dated outside the period their statement covers."""
    b = ledger_book(spark, folder)
    return quality.trades_outside_period(b.trades, read_table(spark, folder, "statement_catalog"))


def dividend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Dividends and withholding per month, for checking bookings against monthly statements."""
    b = ledger_book(spark, folder)
    return cash.dividend_calendar(b.cash_ledger, b.rates)


def open_derivative_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Derivative positions open at the period's end, for which round-trip figures do not hold."""
    return trades.open_positions(ledger_book(spark, folder).trades, read_table(spark, folder, "statement_catalog"))


# Reference SQL (DuckDB dialect, input tables as views of the same names). The
# shared CTEs restate the ledger rules in plain SQL; each query's constant
# selects from them.

LEDGER_CTES = r"""
WITH trades AS (
  SELECT DISTINCT statement_id, line_no, asset_category, currency, symbol, trade_ts, quantity,
         trade_price, comm_fee, basis, realized_pl, code
  FROM trade_ledger WHERE row_kind = 'Data'),
realized AS (SELECT * FROM trades WHERE realized_pl IS NOT NULL),
quotes AS (SELECT DISTINCT currency, rate_date, rate FROM fx_rates),
nxt AS (SELECT currency, rate_date, rate,
               lead(rate_date) OVER (PARTITION BY currency ORDER BY rate_date) AS d1,
               lead(rate) OVER (PARTITION BY currency ORDER BY rate_date) AS r1 FROM quotes),
steps AS (SELECT currency, rate_date, rate, r1, g, unnest(range(0, g)) AS i
          FROM (SELECT *, coalesce(date_diff('day', rate_date, d1), 1) AS g FROM nxt)),
filled AS (SELECT currency, CAST(rate_date + CAST(i AS INTEGER) AS DATE) AS rate_date,
                  CASE WHEN i = 0 THEN rate ELSE (rate * (g - i) + r1 * i) / g END AS rate FROM steps),
pieces AS (SELECT statement_id, max(len(string_split(asset_category, '-'))) AS m
           FROM trade_ledger GROUP BY statement_id),
with_asset AS (
  SELECT t.*,
         CASE WHEN p.m = 2 AND contains(t.asset_category, '-') THEN split_part(t.asset_category, '-', 1)
              ELSE t.asset_category END AS asset,
         CASE WHEN p.m = 2 AND contains(t.asset_category, '-') THEN split_part(t.asset_category, '-', 2)
              END AS category
  FROM trades t LEFT JOIN pieces p USING (statement_id)),
rated AS (
  SELECT w.*, CAST(w.trade_ts AS DATE) AS trade_date,
         CASE WHEN w.currency = 'EUR' THEN 1.0 ELSE f.rate END AS rate
  FROM with_asset w LEFT JOIN filled f
    ON f.currency = w.currency AND f.rate_date = CAST(w.trade_ts AS DATE)
  WHERE w.realized_pl IS NOT NULL),
converted AS (
  SELECT *, realized_pl / rate AS pl_eur,
         CASE WHEN realized_pl / rate > 0 THEN realized_pl / rate ELSE 0.0 END AS profit_eur,
         CASE WHEN realized_pl / rate < 0 THEN realized_pl / rate ELSE 0.0 END AS loss_eur
  FROM rated WHERE rate IS NOT NULL),
pl_detail AS (
  SELECT statement_id, currency, asset, sum(realized_pl) AS realized_pl, sum(pl_eur) AS pl_eur,
         sum(profit_eur) AS profit_eur, sum(loss_eur) AS loss_eur
  FROM converted GROUP BY ALL),
pl AS (
  SELECT statement_id, asset, sum(realized_pl) AS realized_pl, sum(pl_eur) AS pl_eur,
         sum(profit_eur) AS profit_eur, sum(loss_eur) AS loss_eur
  FROM converted GROUP BY ALL),
bookings AS (
  SELECT DISTINCT statement_id, line_no, section, currency, value_date, description, amount
  FROM cash_ledger WHERE NOT contains(currency, 'Total')),
secured AS (
  SELECT *, split_part(replace(description, ' ', ''), '(', 1) AS symbol,
         CASE WHEN contains(replace(description, ' ', ''), '(')
                   AND regexp_extract(regexp_extract(replace(description, ' ', ''), '^[^(]*\(([^)]*)', 1),
                                      '^([^0-9]*)', 1) <> ''
              THEN regexp_extract(regexp_extract(replace(description, ' ', ''), '^[^(]*\(([^)]*)', 1),
                                  '^([^0-9]*)', 1)
              ELSE 'CFD' END AS country
  FROM bookings WHERE section IN ('Dividends', 'Withholding Tax', '871(m) Withholding')),
classified AS (
  SELECT *, CASE WHEN section = '871(m) Withholding' OR coalesce(ends_with(symbol, 'n'), false)
                 THEN 'CFDs' ELSE 'Stocks' END AS asset FROM secured),
cash_rated AS (
  SELECT b.*, CASE WHEN b.currency = 'EUR' THEN 1.0 ELSE f.rate END AS rate
  FROM bookings b LEFT JOIN filled f ON f.currency = b.currency AND f.rate_date = b.value_date),
classified_eur AS (
  SELECT c.*, c.amount / r.rate AS amount_eur
  FROM classified c JOIN cash_rated r USING (statement_id, line_no) WHERE r.rate IS NOT NULL),
dividends AS (
  SELECT statement_id, currency, asset, country, sum(amount) AS amount, sum(amount_eur) AS amount_eur
  FROM classified_eur WHERE section = 'Dividends' GROUP BY ALL),
withholding AS (
  SELECT statement_id, currency, asset, country, sum(amount) AS amount, sum(amount_eur) AS amount_eur
  FROM classified_eur WHERE section IN ('Withholding Tax', '871(m) Withholding') GROUP BY ALL),
interest AS (
  SELECT statement_id, currency,
         coalesce(sum(amount) FILTER (WHERE amount > 0), 0.0) AS received,
         coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS paid,
         coalesce(sum(amount / rate) FILTER (WHERE amount / rate > 0), 0.0) AS received_eur,
         coalesce(sum(amount / rate) FILTER (WHERE amount / rate < 0), 0.0) AS paid_eur
  FROM cash_rated WHERE section = 'Interest' AND rate IS NOT NULL GROUP BY ALL),
classed AS (
  SELECT r.*, c.asset_class FROM realized r
  JOIN (VALUES ('futures', 'Futures', 1), ('options', 'Options', 100), ('cfd', 'CFD', 1)) AS c(asset_class, kw, mult)
    ON contains(r.asset_category, c.kw)),
flows AS (
  SELECT k.statement_id, k.asset_class, k.line_no, k.symbol, k.code,
         k.trade_price * m.mult * (-k.quantity) + k.comm_fee AS flow,
         (k.trade_price * m.mult * (-k.quantity) + k.comm_fee)
           / CASE WHEN k.currency = 'EUR' THEN 1.0 ELSE f.rate END AS pnl_eur
  FROM classed k
  JOIN (VALUES ('futures', 1), ('options', 100), ('cfd', 1)) AS m(asset_class, mult) USING (asset_class)
  LEFT JOIN filled f ON f.currency = k.currency AND f.rate_date = CAST(k.trade_ts AS DATE)
  WHERE k.quantity IS NOT NULL AND k.trade_price IS NOT NULL AND k.comm_fee IS NOT NULL
    AND (k.currency = 'EUR' OR f.rate IS NOT NULL)),
trip_rows AS (
  SELECT *, coalesce(regexp_matches(code, '^C(\W|$)'), false) AS is_close,
         CAST(coalesce(sum(CAST(coalesce(regexp_matches(code, '^C(\W|$)'), false) AS BIGINT)) OVER (
           PARTITION BY statement_id, asset_class ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS trip_id
  FROM flows),
trips AS (
  SELECT statement_id, asset_class, trip_id,
         arg_max(symbol, line_no) FILTER (WHERE symbol IS NOT NULL) AS symbol,
         sum(pnl_eur) AS pnl_eur, count(*) AS n_trades
  FROM trip_rows GROUP BY ALL),
trip_totals AS (
  SELECT statement_id, asset_class,
         coalesce(sum(pnl_eur) FILTER (WHERE pnl_eur > 0), 0.0) AS gains_eur,
         coalesce(sum(pnl_eur) FILTER (WHERE pnl_eur < 0), 0.0) AS losses_eur,
         count(*) AS trips
  FROM trips GROUP BY ALL),
statements AS (SELECT statement_id FROM trade_ledger UNION SELECT statement_id FROM cash_ledger),
labels AS (
  SELECT s.statement_id,
         coalesce(min(p.asset) FILTER (WHERE contains(p.asset, 'Option')), '') AS option_label,
         coalesce(min(p.asset) FILTER (WHERE contains(p.asset, 'Stock')), '') AS stock_label,
         coalesce(min(p.asset) FILTER (WHERE contains(p.asset, 'CFD')), '') AS cfd_label,
         coalesce(min(p.asset) FILTER (WHERE contains(p.asset, 'Futures')), '') AS futures_label
  FROM statements s LEFT JOIN pl p USING (statement_id) GROUP BY s.statement_id),
has_opt AS (SELECT DISTINCT statement_id, true AS has_options FROM classed WHERE asset_class = 'options'),
figures AS (
  SELECT l.*, coalesce(h.has_options, false) AS has_options,
    coalesce((SELECT sum(profit_eur) FROM pl p WHERE p.statement_id = l.statement_id AND p.asset = l.stock_label), 0.0) AS line_20,
    coalesce((SELECT sum(loss_eur) FROM pl p WHERE p.statement_id = l.statement_id AND p.asset = l.stock_label), 0.0) AS line_23,
    coalesce((SELECT sum(loss_eur) FROM pl p WHERE p.statement_id = l.statement_id AND p.asset = l.futures_label), 0.0) AS futures_loss,
    coalesce((SELECT sum(profit_eur) FROM pl_detail p WHERE p.statement_id = l.statement_id AND p.asset = l.cfd_label), 0.0) AS cfd_gains,
    coalesce((SELECT sum(loss_eur) FROM pl_detail p WHERE p.statement_id = l.statement_id AND p.asset = l.cfd_label), 0.0) AS cfd_losses,
    coalesce((SELECT sum(amount_eur) FROM dividends d WHERE d.statement_id = l.statement_id AND d.asset = l.cfd_label), 0.0) AS cfd_dividends,
    coalesce((SELECT sum(amount_eur) FROM dividends d WHERE d.statement_id = l.statement_id), 0.0) AS dividends_eur,
    coalesce((SELECT sum(amount_eur) FROM dividends d WHERE d.statement_id = l.statement_id AND d.country = 'DE'), 0.0) AS dividends_de_eur,
    coalesce((SELECT sum(received_eur) FROM interest i WHERE i.statement_id = l.statement_id), 0.0) AS interest_received_eur,
    coalesce((SELECT sum(gains_eur) FROM trip_totals t WHERE t.statement_id = l.statement_id AND t.asset_class = 'options'), 0.0) AS option_trip_gains,
    coalesce((SELECT sum(losses_eur) FROM trip_totals t WHERE t.statement_id = l.statement_id AND t.asset_class = 'options'), 0.0) AS option_trip_losses,
    CASE WHEN coalesce(h.has_options, false) THEN coalesce((SELECT sum(pnl_eur) FROM trips t
         WHERE t.statement_id = l.statement_id AND t.asset_class = 'options'
           AND coalesce(regexp_matches(t.symbol, 'FRE|SAP'), false)), 0.0) ELSE 0.0 END AS dom_opt
  FROM labels l LEFT JOIN has_opt h USING (statement_id)),
lines AS (
  SELECT *, interest_received_eur + dom_opt AS line_18,
         CASE WHEN has_options THEN futures_loss + option_trip_losses ELSE 0.0 END AS line_22,
         CASE WHEN has_options THEN option_trip_gains - dom_opt ELSE 0.0 END AS opt_prem
  FROM figures),
form AS (
  SELECT *, line_20 + line_22 + line_23 + opt_prem + dividends_eur - dividends_de_eur AS line_19 FROM lines)
"""

REALIZED_ROWS_SQL = LEDGER_CTES + "SELECT * FROM realized"
ASSET_SPLIT_SQL = LEDGER_CTES + "SELECT statement_id, line_no, asset_category, asset, category FROM with_asset"
ASSET_CLASS_FILTER_SQL = LEDGER_CTES + "SELECT statement_id, line_no, asset_class FROM classed"
CLOSE_FLAG_SQL = LEDGER_CTES + (
    r"SELECT statement_id, line_no, code, coalesce(regexp_matches(code, '^C(\W|$)'), false) AS is_close FROM trades")
CONVERT_CURRENCY_SQL = LEDGER_CTES + "SELECT statement_id, line_no, currency, trade_date, rate, pl_eur FROM converted"
GAIN_LOSS_SPLIT_SQL = LEDGER_CTES + "SELECT statement_id, line_no, pl_eur, profit_eur, loss_eur FROM converted"
PL_BY_CURRENCY_ASSET_SQL = LEDGER_CTES + "SELECT * FROM pl_detail"
PL_BY_ASSET_SQL = LEDGER_CTES + "SELECT * FROM pl"
PL_BY_ASSET_WITH_TOTAL_SQL = LEDGER_CTES + """
SELECT * FROM pl UNION ALL
SELECT statement_id, 'Sum', sum(realized_pl), sum(pl_eur), sum(profit_eur), sum(loss_eur) FROM pl GROUP BY 1"""
PL_REPORT_ORDERED_SQL = LEDGER_CTES + """
SELECT statement_id, CAST(row_number() OVER (PARTITION BY statement_id ORDER BY t, currency COLLATE "C", asset COLLATE "C") AS INTEGER) AS position,
       currency, asset, realized_pl, pl_eur, profit_eur, loss_eur
FROM (SELECT 0 AS t, * FROM pl_detail UNION ALL
      SELECT 1, statement_id, 'Sum', 'Sum', sum(realized_pl), sum(pl_eur), sum(profit_eur), sum(loss_eur)
      FROM pl_detail GROUP BY statement_id)"""
ASSET_CURRENCY_PAIRS_SQL = LEDGER_CTES + """
, pairs AS (SELECT statement_id, asset, currency, min(line_no) AS first_line_no
            FROM with_asset WHERE realized_pl IS NOT NULL GROUP BY ALL),
asset_first AS (SELECT statement_id, asset, min(first_line_no) AS f FROM pairs GROUP BY ALL),
asset_rank AS (SELECT statement_id, asset, rank() OVER (PARTITION BY statement_id ORDER BY f) AS asset_rank
               FROM asset_first)
SELECT p.statement_id, p.asset, p.currency, p.first_line_no, CAST(a.asset_rank AS INTEGER) AS asset_rank,
       CAST(rank() OVER (PARTITION BY p.statement_id, p.asset ORDER BY p.first_line_no) AS INTEGER) AS currency_rank
FROM pairs p JOIN asset_rank a USING (statement_id, asset)"""
MONTHLY_REALIZED_PL_SQL = LEDGER_CTES + """
SELECT statement_id, CAST(date_trunc('month', trade_ts) AS DATE) AS month, sum(pl_eur) AS pl_eur,
       sum(profit_eur) AS profit_eur, sum(loss_eur) AS loss_eur, count(*) AS trades
FROM converted WHERE trade_ts IS NOT NULL GROUP BY ALL"""
SYMBOL_REALIZED_PL_SQL = LEDGER_CTES + """
SELECT statement_id, asset, symbol, sum(pl_eur) AS pl_eur, count(*) AS trades
FROM converted WHERE symbol IS NOT NULL GROUP BY ALL"""
CURRENCY_EXPOSURE_SQL = LEDGER_CTES + """
SELECT currency, CAST(year(trade_ts) AS INTEGER) AS year, sum(realized_pl) AS realized_pl, sum(pl_eur) AS pl_eur,
       count(DISTINCT statement_id) AS statements
FROM converted GROUP BY ALL"""
DROP_SUMMARY_ROWS_SQL = LEDGER_CTES + "SELECT * FROM bookings"
PARSE_SECURITY_SQL = LEDGER_CTES + "SELECT statement_id, line_no, section, symbol, country FROM secured"
CLASSIFY_DIVIDEND_ASSET_SQL = LEDGER_CTES + "SELECT statement_id, line_no, section, symbol, asset FROM classified"
WITHHOLDING_UNION_SQL = LEDGER_CTES + """
SELECT statement_id, line_no, section, currency, value_date, amount, symbol, country, asset FROM classified
WHERE section IN ('Withholding Tax', '871(m) Withholding')"""
DIVIDENDS_SUMMARY_SQL = LEDGER_CTES + "SELECT * FROM dividends"
WITHHOLDING_SUMMARY_SQL = LEDGER_CTES + "SELECT * FROM withholding"
INTEREST_SUMMARY_SQL = LEDGER_CTES + "SELECT * FROM interest"
INTEREST_TOTAL_COLUMN_SQL = LEDGER_CTES + "SELECT *, received + paid + received_eur + paid_eur AS total FROM interest"
WITHHOLDING_RATE_BY_COUNTRY_SQL = LEDGER_CTES + """
, d AS (SELECT country, sum(amount_eur) AS dividends_eur FROM dividends GROUP BY ALL),
w AS (SELECT country, sum(amount_eur) AS withholding_eur FROM withholding GROUP BY ALL)
SELECT coalesce(d.country, w.country) AS country, coalesce(dividends_eur, 0.0) AS dividends_eur,
       coalesce(withholding_eur, 0.0) AS withholding_eur,
       CASE WHEN coalesce(dividends_eur, 0.0) <> 0 THEN -coalesce(withholding_eur, 0.0) / dividends_eur END AS rate
FROM d FULL JOIN w ON d.country = w.country"""
FX_RATE_FILL_SQL = LEDGER_CTES + "SELECT * FROM filled"
FX_RATE_GAPS_SQL = LEDGER_CTES + """
SELECT currency, rate_date AS gap_start, d1 AS gap_end, CAST(date_diff('day', rate_date, d1) AS INTEGER) AS days
FROM nxt WHERE date_diff('day', rate_date, d1) > 4"""
UNCONVERTIBLE_ROWS_SQL = LEDGER_CTES + """
, cand AS (SELECT 'trade' AS source, statement_id, line_no, currency, CAST(trade_ts AS DATE) AS on_date FROM realized
           UNION ALL SELECT 'cash', statement_id, line_no, currency, value_date FROM bookings)
SELECT c.source, c.statement_id, c.line_no, c.currency, c.on_date,
       CASE WHEN c.currency IN (SELECT currency FROM quotes) THEN 'out_of_range' ELSE 'unknown_currency' END AS reason
FROM cand c LEFT JOIN filled f ON f.currency = c.currency AND f.rate_date = c.on_date
WHERE c.currency <> 'EUR' AND f.rate IS NULL"""
DUPLICATE_LEDGER_ROWS_SQL = """
SELECT 'trade' AS ledger, statement_id, line_no, count(*) AS copies FROM trade_ledger GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'cash', statement_id, line_no, count(*) FROM cash_ledger GROUP BY ALL HAVING count(*) > 1"""
TRADES_OUTSIDE_PERIOD_SQL = LEDGER_CTES + """
SELECT t.statement_id, t.line_no, CAST(t.trade_ts AS DATE) AS trade_date, c.period_start, c.period_end
FROM trades t JOIN (SELECT DISTINCT statement_id, period_start, period_end FROM statement_catalog) c USING (statement_id)
WHERE t.trade_ts IS NOT NULL
  AND (CAST(t.trade_ts AS DATE) < c.period_start OR CAST(t.trade_ts AS DATE) > c.period_end)"""
DIVIDEND_CALENDAR_SQL = LEDGER_CTES + """
SELECT statement_id, CAST(date_trunc('month', value_date) AS DATE) AS month, currency,
       coalesce(sum(amount_eur) FILTER (WHERE section = 'Dividends'), 0.0) AS dividends_eur,
       coalesce(sum(amount_eur) FILTER (WHERE section <> 'Dividends'), 0.0) AS withholding_eur
FROM classified_eur GROUP BY ALL"""
OPEN_DERIVATIVE_POSITIONS_SQL = LEDGER_CTES + """
SELECT statement_id, asset_class, currency, symbol, CAST(sum(quantity) AS BIGINT) AS open_quantity,
       CAST(max(trade_ts) AS DATE) AS last_trade_date
FROM trades JOIN (VALUES ('futures', 'Futures'), ('options', 'Options'), ('cfd', 'CFD')) AS c(asset_class, kw)
  ON contains(asset_category, kw)
JOIN (SELECT DISTINCT statement_id, period_end FROM statement_catalog) USING (statement_id)
WHERE symbol IS NOT NULL AND quantity IS NOT NULL AND (trade_ts IS NULL OR CAST(trade_ts AS DATE) <= period_end)
GROUP BY ALL HAVING sum(quantity) <> 0"""
