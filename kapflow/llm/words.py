"""Native expressions over the words and lines of a text, shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def line_key(line: Column) -> Column:
    """Hash of a line, in lower case and without white space at its ends."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACES))))


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES)) != ""


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose ``line_key`` is in the array ``removed`` (null: unchanged)."""
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(removed, line_key(x)))
    return F.when(removed.isNull(), text).otherwise(F.array_join(kept, "\n"))
