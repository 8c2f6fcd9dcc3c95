"""Compare a job's rows with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("trades", "feed_frames", "raw_bars", "instruments", "watchlist",
          "daily_responses", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_sql(con, sql: str, columns: list[str]):
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return [tuple(norm(v) for v in r) for r in rel.fetchall()]


def rows_of_df(df, columns: list[str]):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def differences(got, want, limit: int = 5):
    """Rows only in ``got`` and only in ``want`` (multiset difference)."""
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())
    missing = list((w - g).elements())
    return extra[:limit], missing[:limit], len(list((g - w).elements())), len(list((w - g).elements()))
