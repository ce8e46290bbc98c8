"""Sections and bound columns of a small statement, with expected rows written by hand. The statement is made up."""

from kapflow.operators.statements import promote_trade_header, section_records

LINES = [
    'Trades,Data,Stocks,EUR,early', "Trades,Header,Asset Category,Symbol,Currency,Quantity,Code",
    'Trades,Data,Stocks,"AB, C",EUR,"1,000",O', "Dividends,Header,Currency,Date,Description,Amount",
    "Trades,Header,Currency,Quantity,Symbol", "Dividends,Data,Total,,,5", "Dividends Extra,Data,x", "Trades,SubTotal,Stocks,,EUR,1000",
]


def test_sections_and_first_headers(spark):
    lines = spark.createDataFrame([(7, 10 * n, line) for n, line in enumerate(LINES)], "statement_id long, line_no long, line string")
    found = sorted(tuple(r) for r in section_records(lines, "Dividends").collect())
    assert found == [(7, 30, "Header", ["Dividends", "Header", "Currency", "Date", "Description", "Amount"]),
                     (7, 50, "Data", ["Dividends", "Data", "Total", None, None, "5"])]
    columns = ["line_no", "asset_category", "currency", "symbol", "quantity", "code", "realized_pl"]
    bound = sorted(tuple(r) for r in promote_trade_header(lines).select(columns).collect())
    assert bound == [(20, "Stocks", "EUR", "AB, C", "1,000", "O", None),
                     (40, "Currency", "Symbol", "Quantity", None, None, None),
                     (70, "Stocks", "EUR", None, "1000", None, None)]
