"""Comparison helpers for tests."""

from __future__ import annotations

import decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    if got != expected:
        only_got = [r for r in got if r not in expected][:5]
        only_exp = [r for r in expected if r not in got][:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in result: {only_got}; only expected: {only_exp}")
