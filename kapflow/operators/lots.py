"""Matching stock sales with purchases, first in first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kapflow.operators.fx import RateBook, to_eur
from kapflow.operators.running import running_sums

S = "statement_id"
POSITION = ["account_ref", "currency", "symbol"]


def match_lots(trades: DataFrame, rates: RateBook) -> DataFrame:
    """One row per buy and sale that share units, with the EUR gain on those units.

    ``trades`` has one row per trade with its ``account_ref``. Per account, currency and
    symbol, the k-th unit bought is matched with the k-th unit sold, whichever came
    first, so a later purchase closes a short sale. Units without a counterpart give no
    row. Each side converts at its own day's rate; the gain is null without a price or rate.

    A running total turns the trades of each side into adjoining ranges of unit numbers. From one start of a range to the
    next, of either side, the same buy meets the same sale. So the starts are sorted and the current
    buy and sale carried along, over blocks that split a position with very many trades.
    """
    dated = trades.filter(F.col("quantity") != 0).withColumns({
        "trade_date": F.to_date("trade_ts"), "bought": F.col("quantity") > 0, "units": F.abs("quantity")})
    flow = F.col("trade_price") * -F.col("quantity") + F.col("comm_fee")
    priced = (rates.attach(dated, "currency", "trade_date").withColumn("unit_eur", to_eur(flow, F.col("rate")) / F.col("units"))
              .withColumn("day", F.unix_date("trade_date"))
              .select(*POSITION, "bought", "day", "trade_ts", S, "line_no", "trade_date", "units", "unit_eur"))
    placed = running_sums(priced, [*POSITION, "bought"], "day", {"start": F.col("units")}, inclusive=False,
                          block_width=1, then_by=("trade_ts", S, "line_no"))
    lot = F.struct((F.col("start") + F.col("units")).alias("end"), S, "line_no", "trade_date", "unit_eur")
    starts = placed.groupBy(*POSITION, "start").agg(F.max(F.when(F.col("bought"), lot)).alias("buy"),
                                                    F.max(F.when(~F.col("bought"), lot)).alias("sell"))
    # Every partition holds a stretch of the sorted starts, so positions and partitions make the blocks.
    blocks = [*POSITION, "block"]
    ordered = starts.repartitionByRange(*POSITION, "start").withColumn("block", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy(*blocks).orderBy("start")
    across = Window.partitionBy(*POSITION).orderBy("block")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    latest = {side: F.max_by(side, F.when(F.col(side).isNotNull(), F.col("start"))).alias(side) for side in ("buy", "sell")}
    carried = ordered.groupBy(*blocks).agg(F.min("start").alias("first"), *latest.values()).select(
        *blocks, F.lead("first").over(across).alias("later"),
        *[F.last(side, ignorenulls=True).over(earlier).alias(f"{side}_before") for side in latest])
    current = (ordered.select(*blocks, "start", F.lead("start").over(inside).alias("next"),
                              *[F.last(side, ignorenulls=True).over(inside).alias(side) for side in latest])
               .join(carried, blocks)
               .withColumns({side: F.coalesce(side, f"{side}_before") for side in latest}))
    shared = F.least(F.coalesce("next", "later"), "buy.end", "sell.end") - F.col("start")
    return current.filter("buy is not null and sell is not null").withColumn("quantity", shared).filter("quantity > 0").select(
        *POSITION, *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in latest for c in (S, "line_no")], "quantity",
        F.col("buy.trade_date").alias("buy_date"), F.col("sell.trade_date").alias("sell_date"),
        ((F.col("buy.unit_eur") + F.col("sell.unit_eur")) * F.col("quantity")).alias("gain_eur"))
