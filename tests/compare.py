"""Comparing a Spark result with expected rows, as a multiset or in order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_cell(v) for v in r) for r in rows]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_equal(actual, expected, ordered: bool = False) -> None:
    a = normalise(actual)
    e = normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"row {i}: {len(ra)} columns, expected {len(re)}"
        assert all(_close(x, y) for x, y in zip(ra, re)), f"row {i}: {ra} != {re}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()
