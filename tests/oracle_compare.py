"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["price_bars", "bar_feed", "price_history", "watch_entries", "events", "lineitem",
          "pages", "customer", "supplier", "orders", "corporate_actions"]


def duckdb_result(sql: str, folder: str):
    """(column names, rows) of the SQL over the folder's tables."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            # Materialized: DuckDB mishandles isnan() on Parquet-backed views.
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sortable(x):
    if x is None:
        return (0, "", 0)
    if isinstance(x, bool):
        return (1, "b", int(x))
    if isinstance(x, (int, float)):
        return (1, "n", round(float(x), 3))
    if isinstance(x, dt.datetime):
        return (1, "d", x.isoformat())
    if isinstance(x, dt.date):
        return (1, "d", dt.datetime(x.year, x.month, x.day).isoformat())
    return (1, "s", str(x))


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        a = a.date() if isinstance(a, dt.datetime) else a
        b = b.date() if isinstance(b, dt.datetime) else b
    return a == b


def _one_unit(a, b) -> bool:
    """Values one unit apart in the 2nd or 4th decimal: a rounding tie."""
    if not (isinstance(a, float) and isinstance(b, float)):
        return False
    d = abs(a - b)
    return any(abs(d - u) < u * 1e-3 for u in (1e-4, 1e-2))


def mismatches(spark_df, sql: str, folder: str, tol: float = 1e-9, key=None):
    """Rows that differ between the Spark result and the SQL result.

    Both sides are sorted on ``key`` (else on all columns) and compared row by
    row; doubles compare with a relative tolerance. Returns (rows, differences).
    """
    cols = spark_df.columns
    g = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    wcols, w = duckdb_result(sql, folder)
    w = [tuple(_norm(v) for v in r) for r in w]
    assert list(cols) == list(wcols), (cols, wcols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    g.sort(key=lambda r: [_sortable(r[i]) for i in idx])
    w.sort(key=lambda r: [_sortable(r[i]) for i in idx])
    bad = []
    for a, b in zip(g, w):
        diff = {c: (x, y) for c, x, y in zip(cols, a, b) if not _close(x, y, tol)}
        if diff:
            bad.append(({cols[i]: a[i] for i in idx[:3]}, diff))
    return len(g), bad


def assert_matches(spark_df, sql: str, folder: str, key=None, tie_share: float = 0.002, allow_empty=False):
    """Equal up to rounding ties: a few rows may differ by one unit in the last
    rounded place (and in labels read from those values)."""
    n, bad = mismatches(spark_df, sql, folder, key=key)
    assert n > 0 or allow_empty, "empty result proves nothing"
    hard = [b for b in bad if not any(_one_unit(x, y) for x, y in b[1].values())]
    assert not hard, hard[:3]
    assert len(bad) <= max(2, tie_share * n), (len(bad), bad[:3])
    return n
