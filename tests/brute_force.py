"""Plain-Python versions of the statement rules, used as independent checks."""

import csv
import datetime
import re

CASH_SECTIONS = ("Dividends", "Withholding Tax", "871(m) Withholding", "Interest")


def records(rows):
    """(statement_id, line_no, fields) per non-blank line, parsed by the csv module."""
    out = []
    for sid, ln, line in rows:
        text = line[1:] if line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        if text == "":
            continue
        fields = next(csv.reader([text]))
        out.append((sid, ln, [None if f == "" else f for f in fields]))
    return out


def _num(text):
    if text is None:
        return True, None
    t = text.replace(",", "")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return True, float(t)
    return False, None


def _whole(text):
    if text is None:
        return True, None
    t = text.replace(",", "")
    return (True, int(t)) if re.fullmatch(r"[+-]?[0-9]+", t) else (False, None)


def _stamp(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}, \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%d, %H:%M:%S")
    except ValueError:
        return None


def _date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def ingest(rows):
    """(trades, cash, rejects) dicts keyed by (statement_id, line_no)."""
    heads, trades_, cash_, rejects = {}, {}, {}, {}
    for sid, ln, f in sorted(records(rows), key=lambda r: (r[0], r[1])):
        section, kind = f[0], (f[1] if len(f) > 1 else None)
        if section not in ("Trades",) + CASH_SECTIONS:
            continue
        if (sid, section) not in heads and kind == "Header":
            heads[(sid, section)] = f
            continue
        head = heads.get((sid, section), [])

        def get(name):
            if name not in head:
                return None
            i = head.index(name)
            return f[i] if i < len(f) else None

        if kind != "Data":
            continue
        if section == "Trades":
            ok_q, qty = _whole(get("Quantity"))
            nums = [_num(get(n)) for n in ("T. Price", "Comm/Fee", "Basis", "Realized P/L")]
            ts = _stamp(get("Date/Time"))
            if not ok_q:
                rejects[(sid, ln)] = "bad_quantity"
            elif not all(ok for ok, _ in nums):
                rejects[(sid, ln)] = "bad_number"
            elif ts is None:
                rejects[(sid, ln)] = "bad_date"
            else:
                trades_[(sid, ln)] = (get("Asset Category"), get("Currency"), get("Symbol"), ts, qty,
                                      *[v for _, v in nums], get("Code"))
        else:
            cur = get("Currency")
            if cur is not None and "Total" in cur:
                continue
            ok_a, amount = _num(get("Amount"))
            day = _date(get("Date"))
            if not ok_a:
                rejects[(sid, ln)] = "bad_number"
            elif day is None:
                rejects[(sid, ln)] = "bad_date"
            else:
                cash_[(sid, ln)] = (section, cur, day, get("Description"), amount)
    return trades_, cash_, rejects
