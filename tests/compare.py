"""Comparing a Spark result with an expected table, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def assert_same_rows(actual, expected, rel=1e-9, ordered=False):
    """Equal multisets of rows; floats equal within ``rel``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"row {i}: {ra} != {re_}"
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"row {i}: {ra} != {re_}"
            else:
                assert x == y, f"row {i}: {ra} != {re_}"


def check_against_sql(df, con, sql, ordered=False, rel=1e-9):
    """Run ``sql`` in DuckDB and compare it with the Spark DataFrame ``df``."""
    columns = df.columns
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == columns, f"{names} != {columns}"
    exp_rows = rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)
    act_rows = rows_of([r.asDict() for r in df.collect()], columns)
    assert_same_rows(act_rows, exp_rows, rel=rel, ordered=ordered)
