"""Splitting one raw statement line into its CSV fields, as Spark expressions.

A delivered statement is a ragged CSV file: every line is one record, comma
separated, with double quotes around fields that hold commas and ``""`` for a
quote inside them. Lines are stored one per row, so a record never spans rows
and the split is a per-row expression that runs inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# One field, preceded by its separator. A quoted field must end at a comma or
# at the end of the line; anything else is taken as unquoted text.
_FIELD = r',("[^"]*(?:""[^"]*)*"(?=,|$)|[^,]*)'


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substr(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def leading_field_in(clean: Column, names) -> Column:
    """Cheap test that the first field may be one of ``names`` (a superset of the
    exact test on the parsed record, used to skip parsing other lines)."""
    alts = "|".join(re.escape(n) for n in names)
    return clean.rlike(f'^"?(?:{alts})"?(?:,|$)')


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    text = F.when(quoted, inner).otherwise(field)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def csv_fields(clean: Column) -> Column:
    """``array<string>`` of the record's fields: quotes removed, not trimmed, empty as null.

    The array has one element per field, so ``a,`` gives two.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


def comma_pieces(line: Column) -> Column:
    """Pieces of the raw line split at every comma, quoted ones included."""
    return F.size(F.split(line, ",", -1))
