"""Comparing a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

BANK_TABLES = [
    "customer_snapshots", "enrollment_history", "interaction_history", "transaction_history",
    "customer_extract", "enrollment_extract", "interaction_extract", "transaction_extract", "suite_results",
]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BANK_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, sql: str, root: str) -> None:
    cols, expected = duckdb_rows(sql, root)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs reference {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for c, a, b in zip(cols, g, e):
            assert _close(a, b), f"column {c}: spark {a!r} vs reference {b!r}\nrow spark {g}\nrow ref   {e}"
