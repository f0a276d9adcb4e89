"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "shop_users",
    "shop_products",
    "shop_sessions",
    "shop_events",
    "shop_orders",
    "order_updates",
    "experiment_assignments",
    "channel_spend",
    "order_lines",
    "referral_rewards",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _same(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _rounded_key(row):
    out = []
    for v in row:
        if isinstance(v, float) and not isinstance(v, bool):
            out.append((False, f"{v:.6g}"))
        else:
            out.append((v is None, str(v)))
    return tuple(out)


def assert_same_rows(df: DataFrame, folder: str, sql: str, rel: float = 1e-9) -> int:
    """Both sides hold the same multiset of rows, floats within ``rel``.

    Returns the number of rows compared.
    """
    cols, expected = duckdb_rows(folder, sql)
    got_cols = df.columns
    assert got_cols == cols, f"columns differ: {got_cols} != {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_rounded_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_rounded_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w, rel), f"rows differ:\n spark  {g}\n duckdb {w}"
    return len(got)
