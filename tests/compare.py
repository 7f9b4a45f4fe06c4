"""Comparison of a Spark result with a reference result: column names, and rows in any order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    """Normalised rows, sorted; numbers that differ in late digits only sort alike."""

    def place(x):
        return (x is None, f"{x:.9g}" if isinstance(x, float) else str(x))

    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda row: tuple(place(x) for x in row))


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str):
    return rows_of(con.execute(sql).fetchall())


def assert_same(spark_df, con, sql: str):
    assert spark_df.columns == [c[0] for c in con.execute(f"DESCRIBE {sql}").fetchall()]
    assert_rows(spark_rows(spark_df), duck_rows(con, sql))


def assert_rows(got: list[tuple], want: list[tuple]):
    """Both hold the same rows; numbers may differ in their last digits."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"column count {len(g)} != {len(w)}"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
                assert math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
