"""The money moved on accounts: a dated journal with balances, and gains on cash in foreign currencies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kapflow.operators.fx import RateBook, to_eur
from kapflow.operators.running import running_sums

S = "statement_id"
BOOKING = ["account_ref", S, "ledger", "line_no", "booked_on"]
# So many bookings take well under 100 MB while a task sorts them.
TASK_ROWS = 250_000


def money_moved(trades: DataFrame, cash_rows: DataFrame) -> DataFrame:
    """Every trade and cash booking with its date and amount, either of which may be missing.

    Both tables carry ``account_ref``. Futures and CFDs pay only their result; other trades pay price times units, and the fee.
    A currency trade also moves the currency that its symbol names before the dot: ``other_currency`` and ``other_amount``.
    """
    category = F.col("asset_category")
    price = F.col("trade_price") * -F.col("quantity") * F.when(category.contains("Options"), 100).otherwise(1)
    amount = (F.when(category.contains("Futures") | category.contains("CFD"), F.col("realized_pl"))
              .otherwise(price + F.coalesce("comm_fee", F.lit(0.0))))
    exchanged = F.btrim(F.substring_index(category, "-", 1)) == "Forex"
    traded = trades.select(
        "account_ref", S, F.lit("trade").alias("ledger"), "line_no", F.to_date("trade_ts").alias("booked_on"), "currency", amount.alias("amount"),
        F.when(exchanged, F.substring_index("symbol", ".", 1)).alias("other_currency"), F.col("quantity").cast("double").alias("other_amount"))
    booked = cash_rows.select("account_ref", S, F.lit("cash").alias("ledger"), "line_no", F.col("value_date").alias("booked_on"), "currency", "amount")
    return traded.unionByName(booked, allowMissingColumns=True)


def incomplete(moved: DataFrame) -> DataFrame:
    """Bookings that can't enter the journal, with the reason."""
    reason = F.when(F.col("booked_on").isNull(), "no_date").when(F.col("amount").isNull(), "no_amount")
    return moved.select(*BOOKING, "currency", "amount", reason.alias("reason")).filter("reason is not null")


def cash_journal(moved: DataFrame, rates: RateBook) -> DataFrame:
    """One row per booking and currency, in whole cents, with the account's balance in that currency after it.

    Bookings of a day follow each other by ledger, statement and line. Balances are summed in cents, day by day, so the days of one
    huge account are worked on at the same time.
    """
    sides = F.array_compact(F.array(
        F.struct("currency", "amount"),
        F.when(F.col("other_currency").isNotNull(), F.struct(F.col("other_currency").alias("currency"), F.col("other_amount").alias("amount")))))
    rows = (moved.filter("booked_on is not null and amount is not null").select(*BOOKING, F.inline(sides))
            .withColumns({"amount": F.bround("amount", 2), "day": F.unix_date("booked_on"), "purse": F.struct("account_ref", "currency")}))
    summed = running_sums(rows, ["purse"], "day", {"cents": _cents()}, block_width=1, then_by=("ledger", S, "line_no"))
    return rates.attach(summed, "currency", "booked_on").select(
        *BOOKING, "currency", "amount", to_eur(F.col("amount"), F.col("rate")).alias("amount_eur"), (F.col("cents") / 100).alias("balance"))


def _cents():
    return F.round(F.col("amount") * 100).cast("bigint")


def currency_gains(journal: DataFrame, rates: RateBook, task_rows: int = TASK_ROWS) -> DataFrame:
    """EUR gains on foreign cash per account, currency and year, matching the first cent received with the first one paid.

    Each day's receipts, and each day's payments, take up one range in the count of all cents received or paid so far. Between two
    neighbouring range starts, all cents have the same day of receipt and the same day of payment. A gain belongs to
    the later of both. The ordered steps have one row a day, however many bookings a day has.

    ``journal`` should be a written table, as its rows are counted first. With more of them, accounts are dealt out to more tasks, so that
    the rows sorted in one task stay about ``task_rows``.
    """
    purse = ["account_ref", "currency"]
    cents = F.col("cents")
    foreign = journal.filter("currency <> 'EUR'")
    tasks = max(journal.sparkSession.sparkContext.defaultParallelism, math.ceil(foreign.count() / task_rows))
    days = (foreign.withColumn("cents", _cents()).groupBy(*purse, "booked_on")
            .agg(F.sum(F.greatest(cents, F.lit(0))).alias("received"), F.sum(F.greatest(-cents, F.lit(0))).alias("paid")))
    by_day = Window.partitionBy(*purse).orderBy("booked_on")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = rates.attach(days, "currency", "booked_on").repartition(tasks, *purse).withColumns({
        "both": F.least(F.sum("received").over(all_days), F.sum("paid").over(all_days)),
        "received_before": F.sum("received").over(upto) - F.col("received"), "paid_before": F.sum("paid").over(upto) - F.col("paid")})
    on, none = F.struct(F.col("booked_on").alias("day"), "rate"), F.lit(None).cast("struct<day: date, rate: double>")
    starts = counted.select(*purse, "both", F.inline(F.array(
        F.struct(F.when(F.col("received") > 0, F.col("received_before")).alias("start"), on.alias("received"), none.alias("paid")),
        F.struct(F.when(F.col("paid") > 0, F.col("paid_before")).alias("start"), none.alias("received"), on.alias("paid")))))
    # A receipt and a payment may start at the same cent: the first of them gets no cents, and the second sees both.
    by_start = Window.partitionBy(*purse).orderBy("start")
    ranges = (starts.filter("start < both")
              .select(*purse, (F.coalesce(F.lead("start").over(by_start), F.col("both")) - F.col("start")).alias("matched"),
                      *[F.last(name, ignorenulls=True).over(by_start).alias(name) for name in ("received", "paid")])
              .filter("matched > 0"))
    gain = (to_eur(F.col("matched"), F.col("paid.rate")) - to_eur(F.col("matched"), F.col("received.rate"))) / 100
    return (ranges.withColumn("gain", gain).groupBy(*purse, F.year(F.greatest("received.day", "paid.day")).alias("year"))
            .agg((F.sum("matched") / 100).alias("matched"), F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain_eur"),
                 (F.sum(F.when(F.col("gain").isNull(), F.col("matched")).otherwise(0)) / 100).alias("unrated")))
