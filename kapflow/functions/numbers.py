"""Parsing numbers and dates out of statement text, and the money rounding rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}, [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _no_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(""))


def whole_ok(text: Column) -> Column:
    """True when the text is empty or a whole number once thousands separators go."""
    return text.isNull() | (_no_commas(text).rlike(_WHOLE) & _no_commas(text).try_cast("bigint").isNotNull())


def whole(text: Column) -> Column:
    return F.when(_no_commas(text).rlike(_WHOLE), _no_commas(text)).try_cast("bigint")


def decimal_ok(text: Column) -> Column:
    """True when the text is empty or a decimal number once thousands separators go."""
    return text.isNull() | _no_commas(text).rlike(_DECIMAL)


def decimal(text: Column) -> Column:
    return F.when(_no_commas(text).rlike(_DECIMAL), _no_commas(text)).try_cast("double")


def calendar_date(text: Column) -> Column:
    """``YYYY-MM-DD`` as a date; null when the text is not a real date."""
    return F.when(text.rlike(_DATE), text).try_cast("date")


def trade_time(text: Column) -> Column:
    """``YYYY-MM-DD, HH:MM:SS`` as a timestamp without zone; null when invalid."""
    joined = F.replace(text, F.lit(", "), F.lit(" "))
    return F.when(text.rlike(_DATE_TIME), joined).try_cast("timestamp_ntz")


def round_cents_half_even(x: Column) -> Column:
    """Round to two decimals, ties to the even neighbour of the scaled binary value.

    ``rint(x * 100) / 100``: 1.015 is stored just below 1.015 and 101.49999...
    goes to 101, so 1.015 gives 1.01, while ``bround`` would give 1.02.
    """
    return F.rint(x * 100.0) / 100.0
