"""Round trips of futures, options and CFDs.

Each classed realized trade has a cash flow ``price * multiplier * -quantity +
fee`` in its currency, converted to EUR on its trade date. Within a statement
and class, rows in file order form trips: a closing trade (see
``functions.codes.CLOSE_CODE``) ends its own trip, so a row's trip number is
the count of closes before it. Trips ignore symbol and quantity: interleaved
symbols share a trip, every partial close ends one, and trailing opens form a
last trip. This is file-order segmentation, not FIFO lot matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kapflow.functions.codes import is_close, is_open, multiplier, sum0
from kapflow.operators.fx import RateBook, to_eur
from kapflow.operators.running import BLOCK_WIDTH, running_sums

S = "statement_id"
TRIP_KEYS = [S, "asset_class"]


def _flow_inputs(classed: DataFrame, rates: RateBook) -> DataFrame:
    dated = classed.withColumn("trade_date", F.to_date("trade_ts"))
    return rates.attach(dated, "currency", "trade_date")


def _missing_reason():
    return (F.when(F.col("quantity").isNull(), F.lit("missing_quantity"))
            .when(F.col("trade_price").isNull(), F.lit("missing_price"))
            .when(F.col("comm_fee").isNull(), F.lit("missing_fee"))
            .when(F.col("rate").isNull(), F.lit("no_rate")))


def _cash_flow(multipliers: dict[str, int] | None):
    return (F.col("trade_price") * multiplier(F.col("asset_class"), multipliers) * (-F.col("quantity").cast("double"))
            + F.col("comm_fee"))


def trade_cash_flow(classed: DataFrame, rates: RateBook, multipliers: dict[str, int] | None = None) -> DataFrame:
    """Classed rows with a complete price, quantity, fee and rate, with ``flow`` and ``pnl_eur``."""
    rows = _flow_inputs(classed, rates).filter(_missing_reason().isNull())
    return (rows.withColumn("flow", _cash_flow(multipliers))
            .withColumn("pnl_eur", to_eur(F.col("flow"), F.col("rate"))))


def trade_cash_flow_rejects(classed: DataFrame, rates: RateBook) -> DataFrame:
    """Classed rows left out of the cash flows, with the first missing input as reason."""
    rows = _flow_inputs(classed, rates)
    return (rows.withColumn("reason", _missing_reason()).filter(F.col("reason").isNotNull())
            .select(S, "asset_class", "line_no", "currency", "trade_date", "reason"))


def running_pnl(flows: DataFrame, block_width: int = BLOCK_WIDTH) -> DataFrame:
    return running_sums(flows, TRIP_KEYS, "line_no", {"running_eur": F.col("pnl_eur")},
                        inclusive=True, block_width=block_width)


def round_trip_id(flows: DataFrame, block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Add ``is_close`` and ``trip_id`` = closes of the same statement and class before the row."""
    flagged = flows.withColumn("is_close", is_close(F.col("code")))
    numbered = running_sums(flagged, TRIP_KEYS, "line_no",
                            {"trip_id": F.col("is_close").cast("bigint")},
                            inclusive=False, block_width=block_width)
    return numbered.withColumn("trip_id", F.col("trip_id").cast("bigint"))


def round_trips(trip_rows: DataFrame) -> DataFrame:
    """Per trip: symbol of its last row with a symbol, summed ``pnl_eur`` and row count."""
    last_named = F.when(F.col("symbol").isNotNull(), F.col("line_no"))
    return trip_rows.groupBy(S, "asset_class", "trip_id").agg(
        F.max_by("symbol", last_named).alias("symbol"),
        sum0(F.col("pnl_eur")).alias("pnl_eur"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def round_trip_totals(trips: DataFrame) -> DataFrame:
    """Winning and losing trips summed separately, after netting inside each trip."""
    pnl = F.col("pnl_eur")
    return trips.groupBy(S, "asset_class").agg(
        sum0(F.when(pnl > 0, pnl)).alias("gains_eur"),
        sum0(F.when(pnl < 0, pnl)).alias("losses_eur"),
        F.count(F.lit(1)).alias("trips"),
    )


def first_trips_pnl(trips: DataFrame, n: int = 3) -> DataFrame:
    """Net result of each statement's first ``n`` option trips (trip ids are dense from 0)."""
    return (trips.filter((F.col("asset_class") == "options") & (F.col("trip_id") < n))
            .groupBy(S).agg(sum0(F.col("pnl_eur")).alias("first3_eur")))


def top_losing_trips(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` worst losing trips per statement and class; ties to the smaller trip id.

    ``row_number() <= k`` lets Spark cut each group to k rows before the
    shuffle, so a statement with many trips does not move them all.
    """
    w = Window.partitionBy(*TRIP_KEYS).orderBy(F.col("pnl_eur").asc(), F.col("trip_id").asc())
    ranked = trips.filter(F.col("pnl_eur") < 0).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        S, "asset_class", F.col("rank").cast("int"), "trip_id", "symbol", "pnl_eur")


def unmatched_closes(trip_rows: DataFrame) -> DataFrame:
    """Trips that hold no opening trade (code starting with 'O')."""
    stats = trip_rows.groupBy(S, "asset_class", "trip_id").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.min("line_no").alias("first_line_no"),
        F.max(is_open(F.col("code")).cast("int")).alias("_opens"),
    )
    return stats.filter(F.col("_opens") == 0).drop("_opens")


def mixed_symbol_trips(trip_rows: DataFrame) -> DataFrame:
    """Trips whose rows name more than one symbol: positions that file order merged."""
    named = trip_rows.filter(F.col("symbol").isNotNull())
    stats = named.groupBy(S, "asset_class", "trip_id").agg(
        F.countDistinct("symbol").alias("symbols"),
        F.count(F.lit(1)).alias("named_rows"),
        F.sum("pnl_eur").alias("pnl_eur"))
    return stats.filter(F.col("symbols") > 1)


def trip_duration(trip_rows: DataFrame) -> DataFrame:
    """First and last trade date of each trip, the days between, and whether the year changes.

    File order need not be time order, so the dates are the earliest and the
    latest of all rows. Rows without a trade time do not count; a trip of only
    such rows has nulls.
    """
    spans = trip_rows.groupBy(*TRIP_KEYS, "trip_id").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))
    return spans.withColumns({"days": F.datediff("last_date", "first_date"),
                              "crosses_year": F.year("first_date") != F.year("last_date")})


def trip_broker_reconciliation(classed: DataFrame, rates: RateBook,
                               multipliers: dict[str, int] | None = None) -> DataFrame:
    """Cash-flow result against the broker's realized P/L per statement and class, in EUR.

    All trips of a class add up to its cash flows, so both sums come from one
    pass over the rows and no trip has to be numbered. ``left_out`` counts rows
    without a quantity or price, which only the broker's figure includes.
    """
    rows = _flow_inputs(classed, rates).filter(F.col("rate").isNotNull())
    sums = rows.groupBy(*TRIP_KEYS).agg(
        sum0(to_eur(F.col("realized_pl"), F.col("rate"))).alias("broker_eur"),
        sum0(to_eur(_cash_flow(multipliers), F.col("rate"))).alias("trips_eur"),
        F.count_if(F.col("quantity").isNull() | F.col("trade_price").isNull()).alias("left_out"))
    return sums.select(*TRIP_KEYS, "broker_eur", "trips_eur",
                       (F.col("trips_eur") - F.col("broker_eur")).alias("difference"), "left_out")


def option_strategies(flows: DataFrame, gap: str = "60 minutes") -> DataFrame:
    """Option legs traded together: at least two symbols of one underlying, each trade at most ``gap`` behind the one before.

    ``flows`` are cash flows of all classes. The underlying is the symbol up to its first space. Expired positions (code part 'Ep'),
    and rows without symbol or time, take no part.
    """
    expired = F.coalesce(F.array_contains(F.split("code", ";"), "Ep"), F.lit(False))
    legs = flows.filter((F.col("asset_class") == "options") & F.col("symbol").isNotNull() & F.col("trade_ts").isNotNull() & ~expired)
    session = F.session_window("trade_ts", gap)
    return (legs.withColumn("underlying", F.substring_index("symbol", " ", 1)).groupBy(S, "currency", "underlying", session).agg(
        F.min("trade_ts").alias("first_ts"), F.max("trade_ts").alias("last_ts"), F.array_sort(F.collect_set("symbol")).alias("symbols"),
        F.count("*").alias("trades"), F.sum("pnl_eur").alias("flow_eur")).drop("session_window").filter(F.size("symbols") > 1))
