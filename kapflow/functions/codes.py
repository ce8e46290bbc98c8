"""Small text rules: close codes, security descriptions, asset classes, signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trade closes a position when its code starts with an uppercase C that no
# word character follows: 'C', 'C;Ep' and 'C;O' close, 'Ca' and 'A;C' do not.
CLOSE_CODE = r"^C(?!\w)"

# Derivative classes used for round trips, each picked by a case-sensitive
# substring of the asset category, with its contract multiplier.
ASSET_CLASSES = (
    ("futures", "Futures"),
    ("options", "Options"),
    ("cfd", "CFD"),
)
MULTIPLIERS = {"futures": 1, "options": 100, "cfd": 1}

# Keywords that pick the asset labels counted on the tax form.
LABEL_KEYWORDS = (
    ("option_label", "Option"),
    ("stock_label", "Stock"),
    ("cfd_label", "CFD"),
    ("futures_label", "Futures"),
)

# Option symbols treated as German underlyings: an unanchored match.
DOMESTIC_OPTION_PATTERN = "FRE|SAP"
HOME_COUNTRY = "DE"


def is_close(code: Column) -> Column:
    return F.coalesce(code.rlike(CLOSE_CODE), F.lit(False))


def is_open(code: Column) -> Column:
    return F.coalesce(code.startswith("O"), F.lit(False))


def asset_classes(category: Column) -> Column:
    """Array of the derivative classes whose keyword the category contains."""
    hits = [F.when(category.contains(key), F.lit(name)) for name, key in ASSET_CLASSES]
    return F.filter(F.array(*hits), lambda c: c.isNotNull())


def multiplier(asset_class: Column, multipliers: dict[str, int] | None = None) -> Column:
    expr = None
    for name, value in (multipliers or MULTIPLIERS).items():
        expr = (F.when(asset_class == name, F.lit(value)) if expr is None
                else expr.when(asset_class == name, F.lit(value)))
    return expr


def description_compact(description: Column) -> Column:
    return F.replace(description, F.lit(" "), F.lit(""))


def security_symbol(description: Column) -> Column:
    """Text before the first '(' of the description with spaces removed."""
    return F.substring_index(description_compact(description), "(", 1)


def issuer_country(description: Column) -> Column:
    """Leading non-digits inside the first parentheses, else 'CFD'.

    'X(BMG000000003)' gives 'BMG', 'Yn(123456)' and a description without
    parentheses give 'CFD'.
    """
    s = description_compact(description)
    inner = F.regexp_extract(s, r"^[^(]*\(([^)]*)", 1)
    lead = F.regexp_extract(inner, r"^([^0-9]*)", 1)
    has_paren = F.coalesce(s.contains("("), F.lit(False))
    return F.when(has_paren & (lead != ""), lead).otherwise(F.lit("CFD"))


def dividend_asset(section: Column, symbol: Column) -> Column:
    """'CFDs' for 871(m) rows and symbols ending in a lowercase n, else 'Stocks'."""
    cfd = (section == "871(m) Withholding") | F.coalesce(symbol.endswith("n"), F.lit(False))
    return F.when(cfd, F.lit("CFDs")).otherwise(F.lit("Stocks"))


def gain_part(x: Column) -> Column:
    return F.when(x > 0, x).otherwise(F.lit(0.0))


def loss_part(x: Column) -> Column:
    return F.when(x < 0, x).otherwise(F.lit(0.0))


def sum0(x: Column) -> Column:
    """Sum that is 0, not null, over no values."""
    return F.coalesce(F.sum(x), F.lit(0.0))
