"""Helpers shared by the tests: DuckDB views over a table folder, and order-free frame comparison."""

from __future__ import annotations

import decimal
import json
import os

import duckdb
import pandas as pd

TABLES = ["topup_messages", "province_lines", "offset_ledger", "counter_snapshot"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v).isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(_plain).astype(object)
        out[c] = out[c].where(out[c].notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(lambda v: json.dumps(v, default=str))).reset_index(
        drop=True
    )


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats compare within ``rel``."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    a, b = normalise(left), normalise(right)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, i, x, y)
                else:
                    assert abs(float(x) - float(y)) <= rel * max(1.0, abs(float(y))), (c, i, x, y)
            else:
                assert x == y, (c, i, a.iloc[i].to_dict(), b.iloc[i].to_dict())
