"""Lines 18-23 of the German capital-income form (Anlage KAP), per statement.

All amounts are EUR, losses negative. Every part yields one row per statement
of the book, a missing input counting 0. The rules reproduce a simple,
pre-2021 reading and keep its known distortions, so the figures are not fit
for filing as they stand:

* Line 18 = interest received (all of it counts as domestic) + option trips on
  German underlyings (symbols matching ``DOMESTIC_OPTION_PATTERN``).
* Line 20 / Line 23 = broker gains / losses of the stock asset label.
* Line 22 = broker losses of the futures label + losing option trips, and 0
  altogether when the statement has no options.
* Line 19 = Line 20 + Line 22 + Line 23 + option premiums (winning option trips
  minus the domestic ones) + all dividends - German dividends.
* With CFDs switched on, CFD losses go to Line 22 and CFD gains plus CFD
  dividends to Line 19 (CFD dividends are then counted twice).

Each input is reduced to one row per statement, the reduced rows are folded
into one table of figures per statement, and the lines become
``(name, value)`` rows at the end. A single line computes only its own inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kapflow.functions.codes import LABEL_KEYWORDS, sum0
from kapflow.operators.book import LedgerBook
from kapflow.operators.trades import convert_trades

S = "statement_id"
FORM_LINES = (("Line 18", "line_18"), ("Line 19", "line_19"), ("Line 20", "line_20"),
              ("Line 22", "line_22"), ("Line 23", "line_23"))


def _zero(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return df


def _labelled_assets(book: LedgerBook) -> DataFrame:
    """Per statement: the four labels and the P/L of the assets they name.

    The labels are a per-statement aggregate joined back to the per-asset
    summary, and the labelled assets' figures a second aggregate, so no
    statement's rows are ever gathered in one place.
    """
    pl = book.pl
    labels = pl.groupBy(S).agg(*[
        F.coalesce(F.min(F.when(F.col("asset").contains(key), F.col("asset"))), F.lit("")).alias(name)
        for name, key in LABEL_KEYWORDS])

    def picked(label: str, value: str):
        return sum0(F.when(F.col("asset") == F.col(label), F.col(value)))

    return pl.join(labels, S).groupBy(S, *[name for name, _ in LABEL_KEYWORDS]).agg(
        picked("stock_label", "profit_eur").alias("line_20"),
        picked("stock_label", "loss_eur").alias("line_23"),
        picked("futures_label", "loss_eur").alias("futures_loss"),
        picked("cfd_label", "profit_eur").alias("cfd_gains"),
        picked("cfd_label", "loss_eur").alias("cfd_losses"),
    )


_LABELS = [name for name, _ in LABEL_KEYWORDS]
_FIGURES = ["line_20", "line_23", "futures_loss", "cfd_gains", "cfd_losses", "dividends_eur",
            "dividends_de_eur", "dividends_cfds", "interest_received_eur", "option_trip_gains",
            "option_trip_losses", "dom_trips"]


def _dividends(book: LedgerBook) -> DataFrame:
    amt = F.col("amount_eur")
    return book.dividends.groupBy(S).agg(
        F.sum(amt).alias("dividends_eur"),
        sum0(F.when(F.col("country") == book.home_country, amt)).alias("dividends_de_eur"),
        sum0(F.when(F.col("asset") == "CFDs", amt)).alias("dividends_cfds"))


def _interest(book: LedgerBook) -> DataFrame:
    return book.interest.groupBy(S).agg(F.sum("received_eur").alias("interest_received_eur"))


def _option_trips(book: LedgerBook, first_trips: int | None = None) -> DataFrame:
    pnl = F.col("pnl_eur")
    if first_trips is None:
        domestic = F.coalesce(F.col("symbol").rlike(book.domestic_pattern), F.lit(False))
    else:
        domestic = F.col("trip_id") < first_trips
    sums = (book.option_trips.groupBy(S).agg(
        sum0(F.when(pnl > 0, pnl)).alias("option_trip_gains"),
        sum0(F.when(pnl < 0, pnl)).alias("option_trip_losses"),
        sum0(F.when(domestic, pnl)).alias("dom_trips")))
    return sums.unionByName(book.option_statements.select(S, "has_options"), allowMissingColumns=True)


def statement_figures(book: LedgerBook, *inputs: DataFrame) -> DataFrame:
    """One row per statement with the figures of the form that ``inputs`` decide, others 0.

    The inputs have one or two rows per statement, so they are stacked and folded with a
    single aggregation on ``statement_id`` instead of a chain of joins.
    """
    stacked = book.statements.select(
        S, *[F.lit(None).cast("string").alias(c) for c in _LABELS],
        *[F.lit(None).cast("double").alias(c) for c in _FIGURES], F.lit(None).cast("boolean").alias("has_options"))
    for part in inputs:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    folded = stacked.groupBy(S).agg(
        *[F.coalesce(F.max(c), F.lit("")).alias(c) for c in _LABELS],
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in _FIGURES],
        F.coalesce(F.max("has_options"), F.lit(False)).alias("has_options"))
    has = F.col("has_options")
    dom_opt = F.when(has, F.col("dom_trips")).otherwise(F.lit(0.0))
    line_22 = F.when(has, F.col("futures_loss") + F.col("option_trip_losses")).otherwise(F.lit(0.0))
    opt_prem = F.when(has, F.col("option_trip_gains") - dom_opt).otherwise(F.lit(0.0))
    line_19 = (F.col("line_20") + line_22 + F.col("line_23") + opt_prem
               + F.col("dividends_eur") - F.col("dividends_de_eur"))
    return folded.select(
        "*", dom_opt.alias("dom_opt"),
        F.when(F.col("cfd_label") == "CFDs", F.col("dividends_cfds")).otherwise(F.lit(0.0)).alias("cfd_dividends"),
        (F.col("interest_received_eur") + dom_opt).alias("line_18"),
        line_22.alias("line_22"), opt_prem.alias("opt_prem"), line_19.alias("line_19"))


def asset_labels(book: LedgerBook) -> DataFrame:
    """Per statement, the smallest asset label containing each keyword, or ''."""
    return statement_figures(book, _labelled_assets(book)).select(S, *_LABELS)


def domestic_dividends(book: LedgerBook) -> DataFrame:
    return statement_figures(book, _dividends(book)).select(S, "dividends_eur", "dividends_de_eur")


def domestic_option_pnl(book: LedgerBook) -> DataFrame:
    return statement_figures(book, _option_trips(book)).select(S, "has_options", "dom_opt")


def broker_option_gains(book: LedgerBook) -> DataFrame:
    """Broker-reported option gains, EUR-traded and other. Informational: no line uses them."""
    labels = _labelled_assets(book).select(S, "option_label")
    rows = book.pl_detail.join(labels, S).filter(F.col("asset") == F.col("option_label"))
    g = rows.groupBy(S).agg(
        sum0(F.when(F.col("currency") == "EUR", F.col("profit_eur"))).alias("gains_eur_traded"),
        sum0(F.when(F.col("currency") != "EUR", F.col("profit_eur"))).alias("gains_other"))
    return _zero(book.statements.join(g, S, "left"), "gains_eur_traded", "gains_other")


def tax_line_18(book: LedgerBook) -> DataFrame:
    return statement_figures(book, _interest(book), _option_trips(book)).select(S, "interest_received_eur", "dom_opt", "line_18")


def tax_lines_20_23(book: LedgerBook) -> DataFrame:
    return statement_figures(book, _labelled_assets(book)).select(S, "line_20", "line_23")


def tax_line_22(book: LedgerBook) -> DataFrame:
    return statement_figures(book, _labelled_assets(book), _option_trips(book)).select(S, "futures_loss", "option_trip_losses", "line_22")


def tax_line_19(book: LedgerBook) -> DataFrame:
    return statement_figures(book, _labelled_assets(book), _dividends(book), _option_trips(book)).select(S, "opt_prem", "line_19")


def cfd_adjustment(book: LedgerBook) -> DataFrame:
    return statement_figures(book, _labelled_assets(book), _dividends(book)).select(S, "cfd_gains", "cfd_losses", "cfd_dividends")


def tax_line_25(book: LedgerBook) -> DataFrame:
    """Losses from worthless assets: realized losses of expired positions (code part 'Ep').

    Gains of expired short positions do not offset them.
    """
    expired = book.realized.filter(F.array_contains(F.split("code", ";"), "Ep"))
    losses = convert_trades(expired, book.rates).groupBy(S).agg(sum0(F.col("loss_eur")).alias("line_25"))
    return _zero(book.statements.join(losses, S, "left"), "line_25")


def form_lines(book: LedgerBook, include_cfd: bool = False, first_trips: int | None = None) -> DataFrame:
    """One row per statement with columns line_18 ... line_23.

    Domestic option income is the net result of option trips whose symbol
    matches the book's ``domestic_pattern``; with ``first_trips=n`` it is the
    net result of the statement's first n option trips instead (for
    statements whose symbols do not name the underlying).
    """
    f = statement_figures(book, _labelled_assets(book), _dividends(book), _interest(book),
                          _option_trips(book, first_trips))
    if include_cfd:
        f = f.withColumns({"line_22": F.col("line_22") + F.col("cfd_losses"),
                           "line_19": F.col("line_19") + F.col("cfd_gains") + F.col("cfd_dividends")})
    return f.select(S, *[col for _, col in FORM_LINES])


def unpivot_form(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or [S]
    rows = F.array(*[F.struct(F.lit(name).alias("name"), F.col(col).cast("double").alias("value"))
                     for name, col in FORM_LINES])
    return lines.select(*keys, F.inline(rows))


def tax_form(book: LedgerBook, include_cfd: bool = False, first_trips: int | None = None) -> DataFrame:
    """Five ``(statement_id, name, value)`` rows per statement."""
    return unpivot_form(form_lines(book, include_cfd, first_trips))
