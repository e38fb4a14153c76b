"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from crawlframe.sources.tables import TABLES, table_path


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(table_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if v is None:
        return ("null",)
    return ("v", v)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple(("f", round(x[1], 6)) if x[0] == "f" else x for x in row)


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def assert_same(df, con, sql, max_show: int = 5):
    cols, a = spark_rows(df)
    b = duck_rows(con, sql, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    a.sort(key=lambda r: repr(_key(r)))
    b.sort(key=lambda r: repr(_key(r)))
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_show]}"
