"""Daily EUR reference rates: gap filling, lookup and conversion.

Rates are units of currency per 1 EUR, so an amount converts as
``amount / rate``; EUR converts at 1. A day without a quote takes the linear
interpolation between the surrounding quotes, counted in calendar days. There
is no rate before a currency's first quote or after its last one, and such rows
are not converted.

The filled table has one row per currency and calendar day. It does not grow
with the ledgers, and its exact size is computed from the quote table before a
join broadcasts it; above ``BROADCAST_RATE_ROWS`` the join shuffles instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest filled rate table (rows) shipped to every executor: about 125 bytes
# a row in memory, so the limit keeps the broadcast near 60 MB.
BROADCAST_RATE_ROWS = 500_000


def to_eur(amount: Column, rate: Column) -> Column:
    """``amount / rate``; null rather than a failed job when a quote is zero."""
    return F.try_divide(amount, rate)


def distinct_quotes(fx_rates: DataFrame) -> DataFrame:
    return fx_rates.select("currency", "rate_date", "rate").dropDuplicates(["currency", "rate_date"])


def fill_rates(fx_rates: DataFrame) -> DataFrame:
    """One rate per currency and calendar day from its first to its last quote."""
    w = Window.partitionBy("currency").orderBy("rate_date")
    quotes = (distinct_quotes(fx_rates)
              .withColumn("next_date", F.lead("rate_date").over(w))
              .withColumn("next_rate", F.lead("rate").over(w)))
    gap = F.coalesce(F.datediff("next_date", "rate_date"), F.lit(1))
    stepped = (quotes.withColumn("gap", gap)
               .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("gap") - 1))))
    i, g = F.col("i"), F.col("gap")
    between = (F.col("rate") * (g - i) + F.col("next_rate") * i) / g
    return stepped.select(
        "currency",
        F.date_add("rate_date", i).alias("rate_date"),
        F.when(i == 0, F.col("rate")).otherwise(between).alias("rate"),
    )


def rate_gaps(fx_rates: DataFrame, min_days: int = 5) -> DataFrame:
    """Stretches of at least ``min_days`` calendar days between consecutive quotes."""
    w = Window.partitionBy("currency").orderBy("rate_date")
    q = distinct_quotes(fx_rates).withColumn("gap_end", F.lead("rate_date").over(w))
    days = F.datediff("gap_end", "rate_date")
    return (q.filter(days >= min_days)
            .select("currency", F.col("rate_date").alias("gap_start"), "gap_end",
                    days.cast("int").alias("days")))


class RateBook:
    """Filled rates plus a size-checked join to attach a rate to ledger rows."""

    def __init__(self, fx_rates: DataFrame, broadcast_rows: int = BROADCAST_RATE_ROWS):
        self.fx_rates = fx_rates
        self.filled = fill_rates(fx_rates)
        self.broadcast_rows = broadcast_rows
        self._side: DataFrame | None = None

    def filled_rows(self) -> int:
        """Exact row count of the filled table, from one small aggregate of the quotes."""
        span = (self.fx_rates.groupBy("currency")
                .agg((F.datediff(F.max("rate_date"), F.min("rate_date")) + 1).alias("days")))
        return int(span.agg(F.coalesce(F.sum("days"), F.lit(0))).first()[0])

    def lookup_side(self) -> DataFrame:
        """The filled table renamed for joining; broadcast when its measured size allows."""
        if self._side is None:
            side = self.filled.select(F.col("currency").alias("_fx_currency"),
                                      F.col("rate_date").alias("_fx_date"),
                                      F.col("rate").alias("_fx_rate"))
            if self.filled_rows() <= self.broadcast_rows:
                side = F.broadcast(side)
            self._side = side
        return self._side

    def attach(self, df: DataFrame, currency: str, on_date: Column | str, rate_col: str = "rate") -> DataFrame:
        """Add ``rate_col``: 1 for EUR, the filled rate of (currency, date) or null."""
        day = F.col(on_date) if isinstance(on_date, str) else on_date
        keyed = df.withColumn("_fx_day", day)
        side = self.lookup_side()
        joined = keyed.join(side, (F.col(currency) == side["_fx_currency"]) & (F.col("_fx_day") == side["_fx_date"]),
                            "left")
        rate = F.when(F.col(currency) == "EUR", F.lit(1.0)).otherwise(F.col("_fx_rate"))
        keep = [F.col(c) for c in df.columns if c != rate_col]
        return joined.select(*keep, rate.alias(rate_col))

    def convert(self, df: DataFrame, currency: str, on_date: Column | str, rate_col: str = "rate") -> DataFrame:
        """Rows that have a rate, with ``rate_col`` attached."""
        return self.attach(df, currency, on_date, rate_col).filter(F.col(rate_col).isNotNull())

    def known_currencies(self) -> DataFrame:
        return self.fx_rates.select("currency").distinct()
