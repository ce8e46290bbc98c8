"""Presentation helpers: total rows and columns, ordering, and dataset export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

S = "statement_id"
_written: set[str] = set()  # datasets that this session made


def with_total_row(summary: DataFrame, group: Sequence[str], labels: Sequence[str],
                   values: Sequence[str], label: str = "Sum", flag: str | None = None) -> DataFrame:
    """Append, per ``group`` (the statement), one grand total of ``values`` with
    every ``labels`` column set to ``label``. No subtotals.

    The summary is already one row per key, so the total is a second, small
    aggregate over it rather than a rollup over the detail rows.
    """
    totals = summary.groupBy(*group).agg(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(v) for v in values])
    for col in labels:
        totals = totals.withColumn(col, F.lit(label))
    cols = list(group) + list(labels) + list(values)
    if flag:
        return (summary.select(*cols, F.lit(0).alias(flag))
                .unionByName(totals.select(*cols, F.lit(1).alias(flag))))
    return summary.select(*cols).unionByName(totals.select(*cols))


def with_total_column(df: DataFrame, values: Sequence[str], name: str = "total") -> DataFrame:
    """Add a column adding up each row's ``values`` (nulls as 0)."""
    expr = None
    for v in values:
        term = F.coalesce(F.col(v), F.lit(0.0))
        expr = term if expr is None else expr + term
    return df.withColumn(name, expr)


def ordered_report(summary: DataFrame, keys: Sequence[str], values: Sequence[str],
                   label: str = "Sum") -> DataFrame:
    """Summary plus its total row, numbered per statement: rows by keys (code point
    order), the total last. The window covers one statement's summary rows only."""
    full = with_total_row(summary, [S], keys, values, label, flag="_is_total")
    w = Window.partitionBy(S).orderBy("_is_total", *keys)
    return full.withColumn("position", F.row_number().over(w).cast("int")).drop("_is_total")


def export_reports(reports: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each report as a Parquet dataset ``<out_dir>/<name>`` and return the paths.

    The executors write the files, with ``statement_id`` as a column (not a folder level: one statement can be large
    and there are many). A dataset that this session wrote before is replaced; any other is left alone and raises an error.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in reports}
    for name, path in paths.items():
        reports[name].write.mode("overwrite" if path in _written else "error").parquet(path)
        _written.add(path)
    return paths
