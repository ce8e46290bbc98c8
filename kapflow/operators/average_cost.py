"""Gains at moving average cost.

Every trade changes a position's cost in the same way: it keeps a share of the cost so far and adds an
amount. Two such steps in a row make one step of the same kind. So each day's trades are
first combined to one step, the few steps of a position are run through in order, and each day is then
worked out from the cost it starts with, all days at the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kapflow.operators.fx import RateBook, to_eur
from kapflow.operators.running import running_sums

S = "statement_id"
POSITION = ["account_ref", "currency", "asset", "symbol"]


def _step(keep: Column, cost: Column, cost_eur: Column, unknown: Column) -> Column:
    return F.struct(keep.alias("keep"), cost.alias("cost"), cost_eur.alias("cost_eur"), unknown.alias("unknown"))


def _then(first: Column, second: Column) -> Column:
    """Two steps as one. What was unknown stays so until nothing of it is kept."""
    keep = second["keep"]
    return _step(first["keep"] * keep, first["cost"] * keep + second["cost"], first["cost_eur"] * keep + second["cost_eur"],
                 (first["unknown"] & (keep > 0)) | second["unknown"])


def _before_each(items: Column, start: Column) -> Column:
    """(item, before) for all items in order, where ``before`` combines ``start`` and all earlier steps."""
    none = F.slice(F.transform(items, lambda x: F.struct(x.alias("item"), start.alias("before"))), 1, 0)
    return F.aggregate(
        items, F.struct(start.alias("now"), none.alias("done")),
        lambda so_far, x: F.struct(
            _then(so_far["now"], x["step"]).alias("now"),
            F.concat(so_far["done"], F.array(F.struct(x.alias("item"), so_far["now"].alias("before")))).alias("done")),
        lambda so_far: so_far["done"])


def moving_average_gains(trades: DataFrame, rates: RateBook) -> DataFrame:
    """One row per trade that closes units of a position, with the EUR gain on them.

    ``trades`` has one row per trade with its ``account_ref``, ``asset`` and ``multiplier``. A trade away from zero adds
    its price and fee to the position's cost; one towards zero takes out cost in proportion to the
    units it closes; one past zero does both. Cost in EUR is taken at each purchase's own rate.
    ``currency_gain_eur`` is the part of the gain that the units' cost made by changed rates alone. Both gains are null if the trade, or
    one that added to the position since it was last zero, has no price or rate.
    """
    flow = F.col("trade_price") * -F.col("quantity") * F.col("multiplier") + F.coalesce("comm_fee", F.lit(0.0))
    dated = trades.filter(F.col("quantity") != 0).withColumn("trade_date", F.to_date("trade_ts"))
    priced = rates.attach(dated, "currency", "trade_date").select(
        *POSITION, S, "line_no", "trade_ts", F.unix_date("trade_date").alias("day"), "quantity", "rate", flow.alias("flow"),
        to_eur(flow, F.col("rate")).alias("flow_eur"))
    placed = running_sums(priced, POSITION, "day", {"held": F.col("quantity")}, inclusive=False, block_width=1,
                          then_by=("trade_ts", S, "line_no"))

    size, held = F.abs("quantity"), F.abs("held")
    closed = F.when(F.signum("held") * F.signum("quantity") < 0, F.least(size, held)).otherwise(F.lit(0).cast("bigint"))
    opened = (size - F.col("closed")) / size
    step = _step(F.when(F.col("closed") == 0, 1.0).when(F.col("closed") == held, 0.0).otherwise(1 - F.col("closed") / held),
                 F.coalesce(F.col("flow") * opened, F.lit(0.0)), F.coalesce(F.col("flow_eur") * opened, F.lit(0.0)),
                 (opened > 0) & F.col("flow_eur").isNull())
    days = placed.withColumn("closed", closed).withColumn("step", step).groupBy(*POSITION, "day").agg(F.sort_array(F.collect_list(
        F.struct("trade_ts", S, "line_no", "closed", "quantity", "held", "rate", "flow_eur", "step"))).alias("trades"))

    start = _step(F.lit(1.0), F.lit(0.0), F.lit(0.0), F.lit(False))
    whole = F.aggregate("trades", start, lambda so_far, x: _then(so_far, x["step"]))
    steps = days.select(*POSITION, F.struct("day", whole.alias("step")).alias("x")).groupBy(*POSITION).agg(F.sort_array(F.collect_list("x")).alias("days"))
    begun = steps.select(*POSITION, F.inline(_before_each(F.col("days"), start))).select(*POSITION, "item.day", F.col("before").alias("begin"))
    each = days.join(begun, [*POSITION, "day"]).select(*POSITION, F.inline(_before_each(F.col("trades"), F.col("begin"))))

    trade, share = F.col("item"), F.col("item.closed") / F.abs("item.held")
    cost, cost_eur = F.col("before.cost") * share, F.col("before.cost_eur") * share
    known = ~F.col("before.unknown") & trade["flow_eur"].isNotNull()
    by_rate = F.when(F.col("currency") == "EUR", 0.0).otherwise(cost_eur - to_eur(cost, trade["rate"]))
    return each.filter(trade["closed"] > 0).select(
        "account_ref", trade[S].alias(S), trade["line_no"].alias("line_no"), "currency", "asset", "symbol",
        trade["closed"].alias("quantity"),
        F.when(known, trade["flow_eur"] * trade["closed"] / F.abs(trade["quantity"]) + cost_eur).alias("gain_eur"),
        F.when(known, by_rate).alias("currency_gain_eur"))
