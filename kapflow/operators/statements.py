"""Delivered CSV statements: records, sections and header binding.

A statement is many small tables stacked in one ragged CSV file. Field 0 of a
record names its section and field 1 its row kind (``Header``, ``Data``,
``SubTotal``, ``Total``). The first ``Header`` record of a section (lowest
line number) names the section's columns; later headers repeat it and rename
nothing. Column order differs between statements, so fields are looked up by
name per statement.

Lines arrive one per row with their statement id and line number, so records
parse in parallel with no ordering step; file order is ``line_no``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kapflow.functions.csvtext import clean_line, comma_pieces, csv_fields, leading_field_in
from kapflow.operators.running import join_by_range
from kapflow.session import shared_dir

S = "statement_id"
# The positions of a header's columns take some 100 bytes, so this many stay under 50 MB.
BROADCAST_HEADERS = 500_000
TRADES = "Trades"


def scan_records(statement_lines: DataFrame, keep: Column | None = None) -> DataFrame:
    """``(statement_id, line_no, fields)`` for every non-blank line.

    ``keep`` is an optional cheap test on the cleaned line (column ``_line``)
    applied before the split. The split runs inside a generator, so later
    filters on the fields stay above it and each line is split exactly once.
    """
    cleaned = (statement_lines.select(S, "line_no", clean_line(F.col("line")).alias("_line"))
               .filter(F.col("_line") != ""))
    if keep is not None:
        cleaned = cleaned.filter(keep)
    one = F.array(F.struct(csv_fields(F.col("_line")).alias("fields")))
    return cleaned.select(S, "line_no", F.inline(one))


def section_lines(statement_lines: DataFrame, sections: Sequence[str], headers_only: bool = False) -> DataFrame:
    """Records of the named sections, each with ``section`` and ``row_kind``."""
    keep = leading_field_in(F.col("_line"), sections)
    if headers_only:
        keep = keep & F.col("_line").contains("Header")
    r = with_section(scan_records(statement_lines, keep)).filter(F.col("section").isin(*sections))
    return r.filter(F.col("row_kind") == "Header") if headers_only else r


def with_section(records: DataFrame) -> DataFrame:
    return (records.withColumn("section", F.get(F.col("fields"), 0))
            .withColumn("row_kind", F.get(F.col("fields"), 1)))


def statement_width(statement_lines: DataFrame) -> DataFrame:
    """Widest line per statement, counting every comma (quoted ones overcount)."""
    return (statement_lines.groupBy(S)
            .agg(F.max(comma_pieces(F.col("line"))).cast("int").alias("max_fields")))


def section_records(statement_lines: DataFrame, name: str) -> DataFrame:
    return section_lines(statement_lines, [name]).select(S, "line_no", "row_kind", "fields")


def prune_empty_columns(records: DataFrame) -> DataFrame:
    """Per statement and section, the field positions holding a value in some record."""
    r = with_section(records)
    filled = (r.select(S, "section", F.posexplode("fields").alias("pos", "value"))
              .filter(F.col("value").isNotNull())
              .select(S, "section", F.col("pos").cast("int").alias("pos"))
              .distinct())
    kept = filled.groupBy(S, "section").agg(F.array_sort(F.collect_list("pos")).alias("kept"))
    return kept.withColumn("width", F.size("kept").cast("int"))


def first_headers(statement_lines: DataFrame, sections: Sequence[str]) -> DataFrame:
    """First header record per (statement_id, section)."""
    heads = section_lines(statement_lines, sections, headers_only=True)
    return heads.groupBy(S, "section").agg(
        F.min("line_no").alias("header_line_no"),
        F.min_by("fields", F.col("line_no")).alias("header"))


def bound_records(statement_lines: DataFrame, sections: Sequence[str], keep_unbound: bool = False) -> DataFrame:
    """Records after their section's first header, with the positions (``at``) of the columns that it names.

    The headers are found first. Up to ``BROADCAST_HEADERS`` of them are sent to every executor. More are joined by statement,
    section and line range. Either way, a statement with a large share of all lines is spread over many tasks. With
    ``keep_unbound``, records before the first header (or in a section without
    one) stay too, without positions, so every record is accounted for.
    """
    r = section_lines(statement_lines, sections)
    shared_dir(statement_lines.sparkSession)
    names = {name: (F.array_position("header", F.lit(name)) - 1).cast("int") for _, name in (*TRADE_FIELDS, *CASH_FIELDS)}
    heads = (first_headers(statement_lines, sections)
             .select(S, "section", "header_line_no", F.struct(*[at.alias(name) for name, at in names.items()]).alias("at")).checkpoint())
    how = "left" if keep_unbound else "inner"
    if heads.count() <= BROADCAST_HEADERS:
        joined = r.join(F.broadcast(heads), [S, "section"], how)
    else:
        last = statement_lines.groupBy(S).agg(F.max("line_no").alias("last_line_no"))
        joined = join_by_range(r, heads.join(last, S), [S, "section"], how)
    if not keep_unbound:
        return joined.filter(F.col("line_no") > F.col("header_line_no"))
    later = F.col("line_no") > F.col("header_line_no")
    return (joined.filter(F.col("header_line_no").isNull() | (F.col("line_no") != F.col("header_line_no")))
            .withColumn("at", F.when(later, F.col("at"))))


def field(name: str) -> Column:
    """Text of the named column of a bound record."""
    return F.get(F.col("fields"), F.col("at")[name])


# Names of the Trades columns read from the first header.
TRADE_FIELDS = (
    ("row_kind", "Header"),
    ("asset_category", "Asset Category"),
    ("currency", "Currency"),
    ("symbol", "Symbol"),
    ("date_time", "Date/Time"),
    ("quantity", "Quantity"),
    ("trade_price", "T. Price"),
    ("comm_fee", "Comm/Fee"),
    ("basis", "Basis"),
    ("realized_pl", "Realized P/L"),
    ("code", "Code"),
)

# Names of the cash section columns read from each section's first header.
CASH_FIELDS = (
    ("currency", "Currency"),
    ("date", "Date"),
    ("description", "Description"),
    ("amount", "Amount"),
)


def promote_trade_header(statement_lines: DataFrame) -> DataFrame:
    """Trades records after the first header with their fields bound by name (raw text)."""
    b = bound_records(statement_lines, [TRADES])
    names = ["row_kind", "asset_category", "currency", "symbol", "date_time", "quantity", "realized_pl", "code"]
    lookup = dict(TRADE_FIELDS)
    return b.select(S, "line_no", *[field(lookup[n]).alias(n) for n in names])


def section_profile(records: DataFrame) -> DataFrame:
    r = with_section(records)
    return r.groupBy(S, "section", "row_kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"))
