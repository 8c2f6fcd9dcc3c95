"""Volume-weighted bars, daily returns and signal crossings against hand-worked values."""

import datetime as dt
import math

import pytest

from tickframe.operators import bars as B

T0 = dt.datetime(2024, 3, 4, 23, 59, tzinfo=dt.timezone.utc)


def test_vwap_bars(spark):
    at = lambda sec: T0 + dt.timedelta(seconds=sec)
    rows = [(1, "A", at(1), 10.0, 100, 2), (1, "A", at(1), 10.0, 100, 2), (2, "A", at(5), 12.0, 300, 1), (3, "A", at(3), 9.0, None, 3),
            (4, "A", at(61), 5.0, 0, 1), (5, "A", at(2), -1.0, 10, 1), (6, "A", at(2), None, 10, 1)]
    got = {r.s.minute: r for r in B.vwap_bars(spark.createDataFrame(
        rows, "trade_id long, sym string, ts timestamp, price double, size long, venue_id int")).collect()}
    r = got[59]
    assert (r.o, r.h, r.l, r.c, r.volume, r.n_trades, r.vwap) == (10.0, 12.0, 9.0, 12.0, 400, 3, 11.5)
    assert [tuple(v) for v in r.venues] == [(1, 300, 0.75), (2, 100, 0.25)]
    assert (got[0].vwap, got[0].venues, got[0].volume) == (None, [], 0)


def test_intraday_returns(spark):
    rows = [("A", T0 + dt.timedelta(seconds=s), c, c, c, c) for s, c in [(0, 10.0), (1, 20.0), (5, 10.0), (70, 30.0)]]
    got = sorted(B.intraday_returns(spark.createDataFrame(rows, "sym string, s timestamp, o double, h double, l double, c double")).collect(),
                 key=lambda r: r.date)
    assert (got[0].day_return, got[0].n_returns) == (0.0, 2) and got[0].realised_vol == pytest.approx(math.sqrt(2) * math.log(2))
    assert (got[1].open, got[1].day_return, got[1].realised_vol, got[1].n_returns) == (30.0, 0.0, None, 0)


def test_signal_crossings(spark):
    # touching the signal line is no crossing, midnight is no break
    gaps = [(0, 1.0, 0.0), (20, 0.0, 0.0), (40, 0.5, 0.0), (70, -0.5, 0.0), (80, -0.5, 1.0), (90, 0.0004, 1.0), (95, 2.0, 0.0)]
    rows = [("A", T0 + dt.timedelta(seconds=s), 1.0, m, 0.0, 50.0, z) for s, m, z in gaps]
    got = B.signal_crossings(spark.createDataFrame(
        rows, "sym string, s timestamp, c double, MACD double, Sig9 double, RSI double, RSIOVERLINE double")).orderBy("s").collect()
    assert [(r.s.second, r.macd_cross, r.zone_before, r.zone) for r in got] == [
        (10, "down", 0, 0), (20, None, 0, 1), (35, "up", 1, 0)]
