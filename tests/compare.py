"""Order-insensitive comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "admins", "users", "profiles", "videos", "watch_history", "watchlist", "comments", "video_analytics",
    "playback_events", "live_events", "asset_objects", "change_requests",
]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_rows, duck_rows, columns) -> list[str]:
    """Differences between two row sets (as lists of tuples); empty when they agree."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        bad = [c for c, x, y in zip(columns, ra, rb) if not _close(x, y)]
        if bad:
            out.append(f"{bad}: spark={ra} duck={rb}")
        if len(out) > 5:
            break
    return out


def compare(spark_df, sql: str, root: str) -> list[str]:
    cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    con = duck(root)
    res = con.execute(sql)
    d_cols = [d[0] for d in res.description]
    d_rows = res.fetchall()
    if d_cols != cols:
        return [f"columns differ: spark={cols} duck={d_cols}"]
    return diff(s_rows, d_rows, cols)
