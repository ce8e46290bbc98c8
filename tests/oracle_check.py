"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("statement_lines", "trade_ledger", "cash_ledger", "fx_rates", "statement_catalog")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if type(v).__name__ == "datetime" and v.hour == v.minute == v.second == v.microsecond == 0:
        return v.date()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and math.isinf(a) and math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if type(a).__name__ in ("datetime", "date") or type(b).__name__ in ("datetime", "date"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def compare(spark_df, folder: str, sql: str, float_cols: set | None = None) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    got = spark_df.toPandas()
    want = duckdb_frame(folder, sql)
    cols = list(got.columns)
    if list(want.columns) != cols:
        return [f"columns differ: {cols} vs {list(want.columns)}"]
    numeric = {c for c, t in spark_df.dtypes if t in ("double", "float")}
    exact = [c for c in cols if c not in numeric]
    g = sorted(rows_of(got, cols), key=lambda r: _key([r[cols.index(c)] for c in exact]))
    w = sorted(rows_of(want, cols), key=lambda r: _key([r[cols.index(c)] for c in exact]))
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} vs {len(w)}")
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems
