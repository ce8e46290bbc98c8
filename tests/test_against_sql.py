"""Each ledger query against its reference SQL (DuckDB over the same Parquet tables)."""

import pytest

from kapflow.plans import catalog, form, ledger, trips
from oracle_check import compare

# (query function, reference SQL): each SQL constant sits beside its query's code.
CASES = {
    "realized_rows": (ledger.realized_rows, ledger.REALIZED_ROWS_SQL),
    "asset_split": (ledger.asset_split, ledger.ASSET_SPLIT_SQL),
    "asset_class_filter": (ledger.asset_class_filter, ledger.ASSET_CLASS_FILTER_SQL),
    "close_flag": (ledger.close_flag, ledger.CLOSE_FLAG_SQL),
    "convert_currency": (ledger.convert_currency, ledger.CONVERT_CURRENCY_SQL),
    "gain_loss_split": (ledger.gain_loss_split, ledger.GAIN_LOSS_SPLIT_SQL),
    "pl_by_currency_asset": (ledger.pl_by_currency_asset, ledger.PL_BY_CURRENCY_ASSET_SQL),
    "pl_by_asset": (ledger.pl_by_asset, ledger.PL_BY_ASSET_SQL),
    "pl_by_asset_with_total": (ledger.pl_by_asset_with_total, ledger.PL_BY_ASSET_WITH_TOTAL_SQL),
    "pl_report_ordered": (ledger.pl_report_ordered, ledger.PL_REPORT_ORDERED_SQL),
    "asset_currency_pairs": (ledger.asset_currency_pairs, ledger.ASSET_CURRENCY_PAIRS_SQL),
    "monthly_realized_pl": (ledger.monthly_realized_pl, ledger.MONTHLY_REALIZED_PL_SQL),
    "symbol_realized_pl": (ledger.symbol_realized_pl, ledger.SYMBOL_REALIZED_PL_SQL),
    "currency_exposure": (ledger.currency_exposure, ledger.CURRENCY_EXPOSURE_SQL),
    "drop_summary_rows": (ledger.drop_summary_rows, ledger.DROP_SUMMARY_ROWS_SQL),
    "parse_security": (ledger.parse_security, ledger.PARSE_SECURITY_SQL),
    "classify_dividend_asset": (ledger.classify_dividend_asset, ledger.CLASSIFY_DIVIDEND_ASSET_SQL),
    "withholding_union": (ledger.withholding_union, ledger.WITHHOLDING_UNION_SQL),
    "dividends_summary": (ledger.dividends_summary, ledger.DIVIDENDS_SUMMARY_SQL),
    "withholding_summary": (ledger.withholding_summary, ledger.WITHHOLDING_SUMMARY_SQL),
    "interest_summary": (ledger.interest_summary, ledger.INTEREST_SUMMARY_SQL),
    "interest_total_column": (ledger.interest_total_column, ledger.INTEREST_TOTAL_COLUMN_SQL),
    "withholding_rate_by_country": (ledger.withholding_rate_by_country, ledger.WITHHOLDING_RATE_BY_COUNTRY_SQL),
    "fx_rate_fill": (ledger.fx_rate_fill, ledger.FX_RATE_FILL_SQL),
    "fx_rate_gaps": (ledger.fx_rate_gaps, ledger.FX_RATE_GAPS_SQL),
    "unconvertible_rows": (ledger.unconvertible_rows, ledger.UNCONVERTIBLE_ROWS_SQL),
    "duplicate_ledger_rows": (ledger.duplicate_ledger_rows, ledger.DUPLICATE_LEDGER_ROWS_SQL),
    "trades_outside_period": (ledger.trades_outside_period, ledger.TRADES_OUTSIDE_PERIOD_SQL),
    "trade_cash_flow": (trips.trade_cash_flow, trips.TRADE_CASH_FLOW_SQL),
    "running_pnl": (trips.running_pnl, trips.RUNNING_PNL_SQL),
    "round_trip_id": (trips.round_trip_id, trips.ROUND_TRIP_ID_SQL),
    "round_trips": (trips.round_trips, trips.ROUND_TRIPS_SQL),
    "round_trip_totals": (trips.round_trip_totals, trips.ROUND_TRIP_TOTALS_SQL),
    "first_trips_pnl": (trips.first_trips_pnl, trips.FIRST_TRIPS_PNL_SQL),
    "top_losing_trips": (trips.top_losing_trips, trips.TOP_LOSING_TRIPS_SQL),
    "unmatched_closes": (trips.unmatched_closes, trips.UNMATCHED_CLOSES_SQL),
    "mixed_symbol_trips": (trips.mixed_symbol_trips, trips.MIXED_SYMBOL_TRIPS_SQL),
    "trip_duration": (trips.trip_duration, trips.TRIP_DURATION_SQL),
    "trip_broker_reconciliation": (trips.trip_broker_reconciliation, trips.TRIP_BROKER_RECONCILIATION_SQL),
    "tax_line_25": (form.tax_line_25, form.TAX_LINE_25_SQL),
    "dividend_calendar": (ledger.dividend_calendar, ledger.DIVIDEND_CALENDAR_SQL),
    "open_derivative_positions": (ledger.open_derivative_positions, ledger.OPEN_DERIVATIVE_POSITIONS_SQL),
    "asset_labels": (form.asset_labels, form.ASSET_LABELS_SQL),
    "domestic_dividends": (form.domestic_dividends, form.DOMESTIC_DIVIDENDS_SQL),
    "domestic_option_pnl": (form.domestic_option_pnl, form.DOMESTIC_OPTION_PNL_SQL),
    "broker_option_gains": (form.broker_option_gains, form.BROKER_OPTION_GAINS_SQL),
    "tax_line_18": (form.tax_line_18, form.TAX_LINE_18_SQL),
    "tax_lines_20_23": (form.tax_lines_20_23, form.TAX_LINES_20_23_SQL),
    "tax_line_22": (form.tax_line_22, form.TAX_LINE_22_SQL),
    "tax_line_19": (form.tax_line_19, form.TAX_LINE_19_SQL),
    "cfd_adjustment": (form.cfd_adjustment, form.CFD_ADJUSTMENT_SQL),
    "tax_form": (form.tax_form, form.TAX_FORM_SQL),
    "tax_form_with_cfd": (form.tax_form_with_cfd, form.TAX_FORM_WITH_CFD_SQL),
    "forex_basis": (form.forex_basis, form.FOREX_BASIS_SQL),
    "forex_avg_rate": (form.forex_avg_rate, form.FOREX_AVG_RATE_SQL),
    "forex_pnl": (form.forex_pnl, form.FOREX_PNL_SQL),
    "forex_report": (form.forex_report, form.FOREX_REPORT_SQL),
    "catalog_current_statements": (catalog.catalog_current_statements, catalog.CATALOG_CURRENT_STATEMENTS_SQL),
    "catalog_coverage": (catalog.catalog_coverage, catalog.CATALOG_COVERAGE_SQL),
    "tax_form_current": (catalog.tax_form_current, catalog.TAX_FORM_CURRENT_SQL),
    "restatement_diff": (catalog.restatement_diff, catalog.RESTATEMENT_DIFF_SQL),
    "account_year_income": (catalog.account_year_income, catalog.ACCOUNT_YEAR_INCOME_SQL),
    "form_line_history": (catalog.form_line_history, catalog.FORM_LINE_HISTORY_SQL),
    "forex_exposure_by_currency": (form.forex_exposure_by_currency, form.FOREX_EXPOSURE_BY_CURRENCY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, data_dir, name):
    job, sql = CASES[name]
    folder = f"{data_dir}/odd" if not name.startswith("fx_") else f"{data_dir}/sf0.001"
    assert compare(job(spark, folder), folder, sql) == []


@pytest.mark.parametrize("name", ["tax_form", "tax_form_with_cfd", "round_trips", "running_pnl", "restatement_diff"])
def test_larger_tables(spark, data_dir, name):
    job, sql = CASES[name]
    folder = f"{data_dir}/sf0.01"
    assert compare(job(spark, folder), folder, sql) == []
