"""What an account held or bought around a date.

Trades are summed by account, symbol and day first. So what is sorted for a position has at most one row a
day, however many trades a day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kapflow.operators.fx import RateBook, to_eur

S = "statement_id"


def holdings_at_dividend(dividends: DataFrame, trades: DataFrame) -> DataFrame:
    """Each dividend with the units held at the end of its date, and the amount per unit.

    Both tables carry ``account_ref``; dividends also ``symbol`` and ``asset`` ('Stocks' or 'CFDs'). Trades of all years
    count whose symbol is the dividend's, spaces aside, and whose category names the same kind of asset.
    ``units`` is 0 without such trades, negative for a short position, and null without symbol or date.
    """
    position = ["account_ref", "asset", "symbol"]
    kinds = F.array_compact(F.array(*[F.when(F.col("asset_category").contains(word), asset)
                                      for word, asset in (("Stock", "Stocks"), ("CFD", "CFDs"))]))
    traded = (trades.select("account_ref", F.explode(kinds).alias("asset"), F.replace("symbol", F.lit(" "), F.lit("")).alias("symbol"),
                            F.to_date("trade_ts").alias("value_date"), "quantity")
              .groupBy(*position, "value_date").agg(F.sum("quantity").alias("quantity")).dropna())
    asked = dividends.select(*position, "value_date").distinct().dropna()
    days = traded.unionByName(asked.withColumn("quantity", F.lit(0).cast("bigint"))).groupBy(*position, "value_date").agg(F.sum("quantity").alias("quantity"))
    so_far = Window.partitionBy(*position).orderBy("value_date").rowsBetween(Window.unboundedPreceding, 0)
    held = days.select(*position, "value_date", F.sum("quantity").over(so_far).alias("units"))
    return (dividends.join(held, [*position, "value_date"], "left")
            .select("account_ref", S, "line_no", "symbol", "value_date", "currency", "amount", "units",
                    F.try_divide("amount", "units").alias("per_unit")))


def repurchased_losses(trades: DataFrame, rates: RateBook, days: int = 30) -> DataFrame:
    """Sales at a loss that the same account followed with a purchase of the same symbol within ``days`` days.

    ``trades`` has one row per stock trade with its ``account_ref``. ``bought`` counts the units of all purchases that are later than the
    sale and dated at most ``days`` days after it, even if more than were sold; ``first_buy_date`` is the earliest.
    """
    position = ["account_ref", "currency", "symbol"]
    dated = trades.withColumns({"sell_date": F.to_date("trade_ts"), "day": F.unix_date(F.to_date("trade_ts")),
                                "bought": F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(0)})
    later = Window.partitionBy(*position, "day").orderBy(F.unix_micros(F.col("trade_ts").cast("timestamp"))).rangeBetween(1, Window.unboundedFollowing)
    sales = (dated.withColumn("same_day", F.coalesce(F.sum("bought").over(later), F.lit(0)))
             .filter((F.col("quantity") < 0) & (F.col("realized_pl") < 0)))
    # One row a day: what was bought on it, and on the days after it.
    after = Window.partitionBy(*position).orderBy("day").rangeBetween(1, days)
    by_day = (dated.groupBy(*position, "day").agg(F.sum("bought").alias("units"))
              .select(*position, "day", F.coalesce(F.sum("units").over(after), F.lit(0)).alias("next_days"),
                      F.min(F.when(F.col("units") > 0, F.col("day"))).over(after).alias("next_day")))
    found = sales.join(by_day, [*position, "day"]).withColumn("bought", F.col("same_day") + F.col("next_days")).filter("bought > 0")
    first = F.when(F.col("same_day") > 0, F.col("day")).otherwise(F.col("next_day"))
    return rates.attach(found, "currency", "sell_date").select(
        "account_ref", S, "line_no", "currency", "symbol", "sell_date", (-F.col("quantity")).alias("sold"),
        to_eur(F.col("realized_pl"), F.col("rate")).alias("loss_eur"), "bought", F.date_from_unix_date(first).alias("first_buy_date"))
