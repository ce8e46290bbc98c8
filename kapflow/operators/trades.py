"""Trade ledger: clean rows, asset labels, EUR conversion and P/L summaries.

Typed trade rows carry ``statement_id`` and ``line_no`` (file order). Summary
rows (``SubTotal``/``Total``) and repeated deliveries of a row are removed
first; rows without a broker ``realized_pl`` take no part in P/L, but zero
P/L rows stay, so opening trades remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kapflow.functions.codes import asset_classes, gain_part, is_close, loss_part, sum0
from kapflow.operators.fx import RateBook, to_eur
from kapflow.operators.running import join_by_range

S = "statement_id"
TRADE_COLUMNS = ["statement_id", "line_no", "asset_category", "currency", "symbol", "trade_ts",
                 "quantity", "trade_price", "comm_fee", "basis", "realized_pl", "code"]
PL_COLUMNS = ["statement_id", "line_no", "asset_category", "currency", "trade_ts", "realized_pl"]


def trade_rows(trade_ledger: DataFrame, columns: Sequence[str] = TRADE_COLUMNS) -> DataFrame:
    """Data rows, each (statement_id, line_no) once, which must be among ``columns``.

    Repeats are identical copies, so whole rows are compared. That needs no sort, and later filters still reach the scan.
    """
    return trade_ledger.filter(F.col("row_kind") == "Data").select(*columns).distinct()


def realized_rows(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("realized_pl").isNotNull())


def category_pieces(category_rows: DataFrame) -> DataFrame:
    """Per statement, the most pieces any asset category splits into at '-'."""
    return category_rows.groupBy(S).agg(_most_pieces())


def _most_pieces() -> Column:
    return F.max(F.size(F.split("asset_category", "-", -1))).alias("_pieces")


def _with_labels(rows: DataFrame) -> DataFrame:
    cat = F.col("asset_category")
    split = (F.col("_pieces") == 2) & cat.contains("-")
    keep = [F.col(c) for c in rows.columns if c not in ("asset", "category", "_pieces")]
    return rows.select(*keep, F.when(split, F.substring_index(cat, "-", 1)).otherwise(cat).alias("asset"),
                       F.when(split, F.substring_index(cat, "-", -1)).alias("category"))


def asset_split(rows: DataFrame, category_rows: DataFrame) -> DataFrame:
    """Add ``asset`` and ``category`` from ``asset_category``.

    The category is split at '-' only in statements whose widest category has
    exactly two pieces, and the parts are not trimmed ('Stocks - Held' gives
    'Stocks ' and ' Held'); otherwise the asset is the whole category.
    ``category_rows`` are all rows whose categories decide the split, summary
    rows included.
    """
    pieces = category_rows.groupBy(S).agg(_most_pieces(), F.max("line_no").alias("last_line_no"))
    return _with_labels(join_by_range(rows, pieces, [S], "left"))


def classed_rows(realized: DataFrame) -> DataFrame:
    """One row per realized row and derivative class ('futures', 'options', 'cfd')."""
    return (realized.withColumn("asset_class", F.explode(asset_classes(F.col("asset_category")))))


def close_flags(trades: DataFrame) -> DataFrame:
    return trades.select(S, "line_no", "code", is_close(F.col("code")).alias("is_close"))


def convert_trades(realized: DataFrame, rates: RateBook) -> DataFrame:
    """Realized rows with a rate on their trade date, with ``pl_eur`` and its sign split."""
    dated = realized.withColumn("trade_date", F.to_date("trade_ts"))
    conv = rates.convert(dated, "currency", "trade_date")
    pl = to_eur(F.col("realized_pl"), F.col("rate"))
    return conv.select("*", pl.alias("pl_eur"), gain_part(pl).alias("profit_eur"), loss_part(pl).alias("loss_eur"))


def _pl_sums():
    return [sum0(F.col(c)).alias(c) for c in ("realized_pl", "pl_eur", "profit_eur", "loss_eur")]


def pl_by_currency_asset(converted: DataFrame, category_rows: DataFrame) -> DataFrame:
    """P/L per statement, currency and asset of converted rows.

    Rows are summed by category first, so a statement with a large share of all
    trades is reduced before its label rule (see ``asset_split``) is joined.
    """
    sums = converted.groupBy(S, "currency", "asset_category").agg(*_pl_sums())
    return _with_labels(sums.join(category_pieces(category_rows), S, "left")).groupBy(S, "currency", "asset").agg(*_pl_sums())


def pl_by_asset(pl_detail: DataFrame) -> DataFrame:
    """Re-aggregates the per-currency report, so native amounts add across currencies."""
    return pl_detail.groupBy(S, "asset").agg(*_pl_sums())


def asset_currency_pairs(with_asset: DataFrame) -> DataFrame:
    """Assets and currencies of each statement ranked by first appearance.

    The rank windows run over the per-statement summary (a few assets and
    currencies), never over trade rows.
    """
    pairs = with_asset.groupBy(S, "asset", "currency").agg(F.min("line_no").alias("first_line_no"))
    assets = pairs.groupBy(S, "asset").agg(F.min("first_line_no").alias("_asset_first"))
    assets = assets.withColumn("asset_rank", F.rank().over(Window.partitionBy(S).orderBy("_asset_first")))
    ranked = pairs.join(assets, [S, "asset"]).withColumn(
        "currency_rank", F.rank().over(Window.partitionBy(S, "asset").orderBy("first_line_no")))
    return ranked.select(S, "asset", "currency", "first_line_no",
                         F.col("asset_rank").cast("int"), F.col("currency_rank").cast("int"))


def open_positions(trades: DataFrame, catalog: DataFrame) -> DataFrame:
    """Futures, options and CFD positions whose quantities do not cancel out by the period's end.

    Trades after the end do not count, trades without a time do. Quantities are
    summed per day first, so a statement with a large share of all trades is small
    when its period is joined.
    """
    rows = classed_rows(trades.filter(F.col("symbol").isNotNull() & F.col("quantity").isNotNull()))
    position = [S, "asset_class", "currency", "symbol"]
    days = rows.groupBy(*position, F.to_date("trade_ts").alias("day")).agg(F.sum("quantity").alias("quantity"))
    ends = catalog.groupBy(S).agg(F.max("period_end").alias("period_end"))
    counted = days.join(ends, S).filter(F.col("day").isNull() | (F.col("day") <= F.col("period_end")))
    return (counted.groupBy(*position)
            .agg(F.sum("quantity").alias("open_quantity"), F.max("day").alias("last_trade_date"))
            .filter(F.col("open_quantity") != 0))
