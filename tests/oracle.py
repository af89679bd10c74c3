"""Comparing a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    import datetime

    rows = df.collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, datetime.datetime) and v.tzinfo is None:
                vals.append(v)
            elif hasattr(v, "asDict"):
                vals.append(tuple(v))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return list(df.columns), out


def assert_same(df, sql: str, data_dir: str):
    """Same columns and the same multiset of rows (floats to 6 places)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols]
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = list((s - d).items())[:5]
    only_d = list((d - s).items())[:5]
    assert s == d, f"rows differ: spark-only {only_s} duckdb-only {only_d}"
