"""Compare a Spark result with a DuckDB statement over the same extract tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def diff(df, con, sql: str, columns=None, show: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    cols = columns or df.columns
    a = spark_rows(df, cols)
    b = duck_rows(con, sql, cols)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:show]
    only_duck = list((b - a).elements())[:show]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"  only in spark: {only_spark}\n  only in duckdb: {only_duck}")
