"""Comparison helpers for tests."""

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return ("f", v) if not math.isnan(v) else ("nan",)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None))
    return (type(v).__name__ if v is not None else "", v)


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got = rows_of(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
