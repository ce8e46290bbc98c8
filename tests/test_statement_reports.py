"""Statement profiling and validation reports against plain-Python versions."""

import duckdb
import pytest

import brute_force
from kapflow.plans import statements


@pytest.fixture(scope="module")
def lines(data_dir):
    return duckdb.sql(f"SELECT statement_id, line_no, line FROM '{data_dir}/sf0.001/statement_lines.parquet'").fetchall()


def test_statement_width(spark, data_dir, lines):
    want = {}
    for sid, _, line in lines:
        want[sid] = max(want.get(sid, 0), len(line.split(",")))
    got = {r[0]: r[1] for r in statements.statement_width(spark, f"{data_dir}/sf0.001").collect()}
    assert got == want


def test_section_profile(spark, data_dir, lines):
    want = {}
    for sid, ln, f in brute_force.records(lines):
        key = (sid, f[0], f[1] if len(f) > 1 else None)
        n, lo, hi = want.get(key, (0, ln, ln))
        want[key] = (n + 1, min(lo, ln), max(hi, ln))
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in statements.section_profile(spark, f"{data_dir}/sf0.001").collect()}
    assert got == want


def test_prune_empty_columns(spark, data_dir, lines):
    want = {}
    for sid, _, f in brute_force.records(lines):
        want.setdefault((sid, f[0]), set()).update(i for i, v in enumerate(f) if v is not None)
    got = {(r[0], r[1]): list(r[2]) for r in statements.prune_empty_columns(spark, f"{data_dir}/sf0.001").collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


def test_subtotal_check(spark, data_dir, lines):
    heads, groups, want = {}, {}, {}
    for sid, ln, f in sorted(brute_force.records(lines), key=lambda r: (r[0], r[1])):
        if f[0] != "Trades":
            continue
        kind = f[1] if len(f) > 1 else None
        if sid not in heads:
            if kind == "Header":
                heads[sid] = f
            continue
        head = heads[sid]
        i = head.index("Realized P/L")
        text = f[i] if i < len(f) else None
        ok, value = brute_force._num(text)
        value = value if ok and value is not None else 0.0
        total, count = groups.get(sid, (0.0, 0))
        if kind == "Data":
            groups[sid] = (total + value, count + 1)
        elif kind in ("SubTotal", "Total"):
            if kind == "SubTotal" and abs(value - total) > 0.005:
                want[(sid, ln)] = (value, count)
            groups[sid] = (0.0, 0)
    got = {(r[0], r[1]): (r[2], r[4]) for r in statements.trade_subtotal_check(spark, f"{data_dir}/sf0.001").collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0]) and got[k][1] == want[k][1]
