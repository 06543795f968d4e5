"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["sensor_pings", "field_pings", "landing_lines", "yield_source", "warehouse_readings"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (3, f"{f:.6g}", f)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, repr([_norm(x) for x in v]))
    return (7, str(v))


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: [x[:2] for x in t])


def _same(x, y) -> bool:
    for u, v in zip(x, y):
        if u[0] == 3 and v[0] == 3:
            if not math.isclose(u[2], v[2], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return len(x) == len(y)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both give the same multiset of rows (and column count), else a description."""
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_rel = con.sql(sql)
    d_rows = d_rel.fetchall()
    if len(spark_df.columns) != len(d_rel.columns):
        return f"columns differ: {spark_df.columns} vs {d_rel.columns}"
    a, b = normalized(s_rows), normalized(d_rows)
    if len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)):
        return None
    ka = {tuple(x[:2] for x in r) for r in a}
    kb = {tuple(x[:2] for x in r) for r in b}
    only_s = [r for r in ka if r not in kb][:limit]
    only_d = [r for r in kb if r not in ka][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}"
