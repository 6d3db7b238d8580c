"""Compare a Spark result with an SQL oracle run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("raw_customers", "raw_orders", "raw_payments", "order_updates", "preorder_updates", "customer_updates",
          "user_seed", "payment_methods", "customer", "orders", "lineitem", "events", "part")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    names, expected = duckdb_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names]
    got = as_multiset(tuple(r) for r in df.collect())
    want = as_multiset(expected)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"


def to_date(v):
    return v.date() if isinstance(v, dt.datetime) else v
