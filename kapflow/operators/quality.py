"""Validation reports over delivered statements, ledgers and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kapflow.functions import numbers as N
from kapflow.operators.book import LedgerBook
from kapflow.operators.cash import bookings
from kapflow.operators.fx import RateBook
from kapflow.operators.running import BLOCK_WIDTH, running_sums
from kapflow.operators.statements import TRADES, bound_records, field

S = "statement_id"


def repeated_rows(ledger: DataFrame, name: str) -> DataFrame:
    return (ledger.groupBy(S, "line_no").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(name).alias("ledger"), S, "line_no", "copies"))


def subtotal_mismatches(statement_lines: DataFrame, tolerance: float = 0.005,
                        block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Trades SubTotal records whose Realized P/L differs from the sum of the Data
    records since the previous SubTotal or Total (or the section start).

    Groups are numbered by a running count of summary records in file order,
    computed block-wise so a huge statement stays parallel.
    """
    b = bound_records(statement_lines, [TRADES])
    kind = field("Header")
    pl = F.coalesce(N.decimal(field("Realized P/L")), F.lit(0.0))
    rows = (b.select(S, "line_no", kind.alias("kind"), pl.alias("pl"),
                     field("Realized P/L").alias("pl_text"))
            .filter(F.col("kind").isin("Data", "SubTotal", "Total")))
    closes = F.when(F.col("kind").isin("SubTotal", "Total"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    grouped = running_sums(rows, [S], "line_no", {"grp": closes}, inclusive=False, block_width=block_width)
    data = (grouped.filter(F.col("kind") == "Data").groupBy(S, "grp")
            .agg(F.sum("pl").alias("computed"), F.count(F.lit(1)).alias("data_rows")))
    subs = grouped.filter(F.col("kind") == "SubTotal").select(
        S, "line_no", "grp", F.coalesce(N.decimal(F.col("pl_text")), F.lit(0.0)).alias("reported"))
    out = (subs.join(data, [S, "grp"], "left")
           .withColumn("computed", F.coalesce("computed", F.lit(0.0)))
           .withColumn("data_rows", F.coalesce("data_rows", F.lit(0)).cast("bigint")))
    return (out.filter(F.abs(F.col("reported") - F.col("computed")) > tolerance)
            .select(S, "line_no", "reported", "computed", "data_rows"))


def price_outliers(trades: DataFrame, reach: float = 3.0, accuracy: int = 10_000, spread: int = 64,
                   broadcast_rows: int = 100_000) -> DataFrame:
    """Trades priced more than ``reach`` quartile distances below the first or above the third quartile of their instrument.

    An instrument is a currency, asset and symbol. Trades without a symbol or a price above 0 don't count. Quartiles come from one
    mergeable sketch per instrument, off by at most 1/``accuracy`` of its trades in rank, and exact below some thousand trades. Only the limits of
    instruments that have outliers meet the trades again: broadcast if there are at most ``broadcast_rows``, and otherwise
    repeated ``spread`` times, so that the trades of one instrument stay in several tasks.
    """
    priced = trades.filter("symbol is not null and trade_price > 0").select(
        S, "line_no", "trade_price",
        F.struct("currency", F.btrim(F.substring_index("asset_category", "-", 1)).alias("asset"), "symbol").alias("instrument"))
    price = F.col("trade_price")
    quartiles = priced.groupBy("instrument").agg(
        F.percentile_approx(price, [0.25, 0.75], accuracy).alias("q"), F.min(price).alias("least"), F.max(price).alias("most"))
    distance = F.lit(reach) * (F.col("q")[1] - F.col("q")[0])
    limits = (quartiles.select("instrument", "least", "most", (F.col("q")[0] - distance).alias("low"), (F.col("q")[1] + distance).alias("high"))
              .filter("least < low or most > high").drop("least", "most").checkpoint())
    if limits.count() <= broadcast_rows:
        joined = priced.join(F.broadcast(limits), "instrument")
    else:
        parts = limits.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        joined = priced.withColumn("part", F.pmod(F.hash(S, "line_no"), F.lit(spread))).join(parts, ["instrument", "part"])
    return joined.filter("trade_price < low or trade_price > high").select(S, "line_no", "instrument.*", "trade_price", "low", "high")


def trades_outside_period(trades: DataFrame, catalog: DataFrame) -> DataFrame:
    periods = catalog.dropDuplicates([S]).select(S, "period_start", "period_end")
    dated = trades.filter(F.col("trade_ts").isNotNull()).withColumn("trade_date", F.to_date("trade_ts"))
    joined = dated.join(periods, S)
    outside = (F.col("trade_date") < F.col("period_start")) | (F.col("trade_date") > F.col("period_end"))
    return joined.filter(outside).select(S, "line_no", "trade_date", "period_start", "period_end")


def rows_without_rate(book: LedgerBook) -> DataFrame:
    """Realized trades and cash bookings of the book that no rate covers."""
    t = book.realized.select(F.lit("trade").alias("source"), S, "line_no", "currency",
                             F.to_date("trade_ts").alias("on_date"))
    c = bookings(book.cash_ledger).select(F.lit("cash").alias("source"), S, "line_no", "currency",
                                          F.col("value_date").alias("on_date"))
    return unconvertible(t.unionByName(c), book.rates)


def unconvertible(candidates: DataFrame, rates: RateBook) -> DataFrame:
    """Rows (source, statement_id, line_no, currency, on_date) without a EUR rate, with a reason."""
    attached = rates.attach(candidates, "currency", "on_date")
    missing = attached.filter(F.col("rate").isNull())
    known = rates.known_currencies().withColumnRenamed("currency", "_known")
    if rates.filled_rows() <= rates.broadcast_rows:
        # At most one row per currency of a table that passed the broadcast check.
        known = F.broadcast(known)
    tagged = missing.join(known, missing["currency"] == known["_known"], "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_currency")).otherwise(F.lit("out_of_range"))
    return tagged.select("source", S, "line_no", "currency", "on_date", reason.alias("reason"))
