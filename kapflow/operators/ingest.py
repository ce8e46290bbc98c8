"""Ingesting delivered CSV statements into typed trade and cash rows.

One pass binds every record of the Trades and cash sections to its section's
first header and types it. Each Data record ends in exactly one output:

* ``trade`` - a Trades Data row whose fields parse;
* ``cash`` - a Dividends, Withholding Tax, 871(m) Withholding or Interest
  Data row (currency not containing 'Total') whose fields parse;
* ``reject`` - any other such Data row, with the reason: ``bad_quantity``
  (Quantity not a whole number), ``bad_number`` (another numeric field not a
  decimal number), ``bad_date`` (date or time does not parse).

Trades SubTotal and Total rows are kept as ``summary`` rows with only their
asset category, since categories of all Trades rows decide how asset labels
split. Repeated headers and cash summary rows are dropped. A Data row before
its section's first header has no named fields and so is rejected as well
(its date does not parse).

The outputs are written once as one table partitioned by ``kind``, so readers
prune to the part they need and the parse is never recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kapflow.functions import numbers as N
from kapflow.operators.statements import CASH_FIELDS, TRADE_FIELDS, TRADES, bound_records, field

S = "statement_id"
CASH_SECTIONS = ("Dividends", "Withholding Tax", "871(m) Withholding", "Interest")
PARSED_SCHEMA = (
    "statement_id bigint, line_no bigint, section string, asset_category string, currency string, "
    "symbol string, trade_ts timestamp_ntz, quantity bigint, trade_price double, comm_fee double, "
    "basis double, realized_pl double, code string, value_date date, description string, amount double, "
    "reason string, kind string"
)
TRADE_OUT = ["statement_id", "line_no", "asset_category", "currency", "symbol", "trade_ts", "quantity",
             "trade_price", "comm_fee", "basis", "realized_pl", "code"]
CASH_OUT = ["statement_id", "line_no", "section", "currency", "value_date", "description", "amount"]
REJECT_OUT = ["statement_id", "line_no", "section", "reason"]


def parse_statements(statement_lines: DataFrame) -> DataFrame:
    """Typed rows of all kinds (see module doc), not yet written."""
    b = bound_records(statement_lines, (TRADES,) + CASH_SECTIONS, keep_unbound=True)
    t = {name: field(src) for name, src in TRADE_FIELDS}
    c = {name: field(src) for name, src in CASH_FIELDS}
    is_trades = F.col("section") == TRADES
    kind = F.col("row_kind")

    numbers_ok = (N.decimal_ok(t["trade_price"]) & N.decimal_ok(t["comm_fee"])
                  & N.decimal_ok(t["basis"]) & N.decimal_ok(t["realized_pl"]))
    trade_reason = (F.when(~N.whole_ok(t["quantity"]), F.lit("bad_quantity"))
                    .when(~numbers_ok, F.lit("bad_number"))
                    .when(N.trade_time(t["date_time"]).isNull(), F.lit("bad_date")))
    cash_reason = (F.when(~N.decimal_ok(c["amount"]), F.lit("bad_number"))
                   .when(N.calendar_date(c["date"]).isNull(), F.lit("bad_date")))
    reason = F.when(is_trades, trade_reason).otherwise(cash_reason)

    cash_booking = F.coalesce(~c["currency"].contains("Total"), F.lit(True))
    data = kind == "Data"
    summary = is_trades & kind.isin("SubTotal", "Total")
    keep = (is_trades & (data | summary)) | (~is_trades & data & cash_booking)
    out_kind = (F.when(summary, F.lit("summary"))
                .when(F.col("reason").isNotNull(), F.lit("reject"))
                .when(is_trades, F.lit("trade"))
                .otherwise(F.lit("cash")))

    typed = b.filter(keep).select(
        S, "line_no", "section", "row_kind",
        F.when(is_trades, t["asset_category"]).alias("asset_category"),
        F.when(is_trades, t["currency"]).otherwise(c["currency"]).alias("currency"),
        F.when(is_trades, t["symbol"]).alias("symbol"),
        F.when(is_trades, N.trade_time(t["date_time"])).alias("trade_ts"),
        F.when(is_trades, N.whole(t["quantity"])).alias("quantity"),
        F.when(is_trades, N.decimal(t["trade_price"])).alias("trade_price"),
        F.when(is_trades, N.decimal(t["comm_fee"])).alias("comm_fee"),
        F.when(is_trades, N.decimal(t["basis"])).alias("basis"),
        F.when(is_trades, N.decimal(t["realized_pl"])).alias("realized_pl"),
        F.when(is_trades, t["code"]).alias("code"),
        F.when(~is_trades, N.calendar_date(c["date"])).alias("value_date"),
        F.when(~is_trades, c["description"]).alias("description"),
        F.when(~is_trades, N.decimal(c["amount"])).alias("amount"),
        F.when(data, reason).alias("reason"),
    )
    return typed.withColumn("kind", out_kind).drop("row_kind")


@dataclass
class ParsedStatements:
    """Readers over a written ingestion table."""

    table: DataFrame

    def _kind(self, kind: str) -> DataFrame:
        return self.table.filter(F.col("kind") == kind)

    @property
    def trades(self) -> DataFrame:
        return self._kind("trade").select(*TRADE_OUT)

    @property
    def cash(self) -> DataFrame:
        return self._kind("cash").select(*CASH_OUT)

    @property
    def rejects(self) -> DataFrame:
        return self._kind("reject").select(*REJECT_OUT)

    @property
    def trade_categories(self) -> DataFrame:
        """Asset categories of every Trades Data, SubTotal and Total row, rejected ones included."""
        return (self.table.filter(F.col("kind").isin("trade", "summary")
                                  | ((F.col("kind") == "reject") & (F.col("section") == TRADES)))
                .select(S, "line_no", "asset_category"))


def write_parsed(parsed: DataFrame, path: str) -> None:
    """Write the ingestion table to the new folder ``path``, partitioned by kind."""
    parsed.write.partitionBy("kind").parquet(path)


def read_parsed(spark: SparkSession, path: str) -> ParsedStatements:
    return ParsedStatements(spark.read.schema(PARSED_SCHEMA).parquet(path))


def ingest_statements(spark: SparkSession, statement_lines: DataFrame, path: str) -> ParsedStatements:
    """Parse ``statement_lines``, write the typed trade, cash and quarantine rows
    to ``path`` and return readers over the written table."""
    write_parsed(parse_statements(statement_lines), path)
    return read_parsed(spark, path)
