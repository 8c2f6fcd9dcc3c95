"""Small synthetic bar series with known indicator values."""

from __future__ import annotations

import datetime as dt

START = dt.datetime(2024, 1, 1)


def zigzag(n: int = 40, sym: str = "ZIG"):
    rows = []
    for i in range(n):
        c = 100 + (7 * i % 11) + i / 4
        rows.append({"s": START + dt.timedelta(seconds=i), "o": c, "h": c + 1 + (i % 3) / 2,
                     "l": c - 1 - (i % 4) / 4, "c": c, "sym": sym})
    return rows


def rising(n: int = 40, sym: str = "UP"):
    return [{"s": START + dt.timedelta(seconds=i), "o": 100.0 + i, "h": 101.0 + i,
             "l": 99.0 + i, "c": 100.0 + i, "sym": sym} for i in range(n)]


def falling(n: int = 40, sym: str = "DOWN"):
    return [{"s": START + dt.timedelta(seconds=i), "o": 100.0 - i, "h": 101.0 - i,
             "l": 99.0 - i, "c": 100.0 - i, "sym": sym} for i in range(n)]


def flat(n: int = 40, sym: str = "FLAT"):
    return [{"s": START + dt.timedelta(seconds=i), "o": 100.0, "h": 100.0, "l": 100.0,
             "c": 100.0, "sym": sym} for i in range(n)]


def flat_then_rising(n: int = 40, sym: str = "FR"):
    rows = flat(30, sym)
    for i in range(30, n):
        v = 71.0 + i
        rows.append({"s": START + dt.timedelta(seconds=i), "o": v, "h": v, "l": v, "c": v,
                     "sym": sym})
    return rows


def bars_df(spark, rows):
    return spark.createDataFrame(
        [(r["s"], r["o"], r["h"], r["l"], r["c"], r["sym"]) for r in rows],
        "s timestamp, o double, h double, l double, c double, sym string")
