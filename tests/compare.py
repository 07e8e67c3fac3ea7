"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb


def duckdb_rows(tables_dir: str, sql: str, tables=("feed_files", "listing_rows", "feed_lines")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    out = {}
    for r in rows:
        key = tuple(_norm(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def diff(spark_rows, duck_rows, limit=5):
    a, b = multiset(spark_rows), multiset(duck_rows)
    only_a = [k for k in a if a[k] != b.get(k, 0)]
    only_b = [k for k in b if b[k] != a.get(k, 0)]
    return only_a[:limit], only_b[:limit], len(only_a), len(only_b)
