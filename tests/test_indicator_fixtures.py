"""Indicator values on small series whose results are known in closed form
or were derived by hand from the definitions."""

import math
import random

import pytest

import bars_fixtures as BF
import sequential as SQ
from tickframe.operators import indicators as I

ZIGZAG = {  # position: {column: value}
    0: {"EMA12": 100, "MACD": 0, "Sig9": 0, "RSI": None, "TR": None, "ATR": None,
        "PDMI14": 0, "TR14": None, "ADX": None},
    1: {"EMA12": 101.115, "EMA26": 100.537, "MACD": 0.578, "Sig9": 0.116, "TR": 8.75,
        "ATR": 8.75, "PDMI14": 7.75},
    13: {"RSI": 52.570587, "ATR": 6.637577, "NDMI14": 4},
    14: {"TR14": 92, "PDMI14": 40.5, "NDMI14": 30, "PDI14": 44.021739, "DX": 14.893617},
    19: {"BBandUp": 114.563961, "BBandDown": 99.986039, "BBandBasis": 107.275},
    27: {"ADX": 8.294613, "DX": 2.958208},
    28: {"ADX": 8.648751, "TR14": 92.829974},
    39: {"EMA12": 113.883, "EMA26": 111.785, "MACD": 2.098, "Sig9": 1.9, "Diff": 0.198,
         "RSI": 55.641055, "BBandUp": 119.927228, "TR": 8.25, "ATR": 6.550677,
         "TR14": 91.200694, "PDMI14": 39.196496, "NDMI14": 32.470099, "PDI14": 42.978287,
         "NDI14": 35.602908, "DI14Diff": 7.375379, "DI14Sum": 78.581195, "DX": 9.385679,
         "ADX": 7.555245, "RSIOVERLINE": 0},
}


def table(spark, rows, **kw):
    out = I.compute(BF.bars_df(spark, rows), **kw).orderBy("sym", "s").collect()
    return [r.asDict() for r in out]


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_zigzag_known_values(spark):
    rows = table(spark, BF.zigzag())
    assert len(rows) == 40
    for i, expected in ZIGZAG.items():
        for col, want in expected.items():
            assert close(rows[i][col], want), (i, col, rows[i][col], want)


def test_zigzag_causal_adx(spark):
    rows = table(spark, BF.zigzag(), params=I.IndicatorParams(adx_seed=I.CAUSAL))
    assert close(rows[27]["ADX"], 7.940476)
    assert close(rows[28]["ADX"], 8.319909)
    assert close(rows[39]["ADX"], 7.409715)
    assert rows[26]["ADX"] is None


def test_closed_form_series(spark):
    rows = table(spark, BF.rising() + BF.falling() + BF.flat() + BF.flat_then_rising())
    by = {}
    for r in rows:
        by.setdefault(r["sym"], []).append(r)
    up, down, flat, fr = by["UP"], by["DOWN"], by["FLAT"], by["FR"]
    for i, r in enumerate(up):
        assert close(r["EMA12"], SQ.r3(100 + i - 5.5 * (1 - (11 / 13) ** i)))
        if i >= 1:
            assert close(r["TR"], 2) and close(r["ATR"], 2)
        if i >= 13:
            assert close(r["RSI"], 100) and r["RSIOVERLINE"] == 2
        if i >= 14:
            assert close(r["TR14"], 28) and close(r["PDMI14"], 14)
            assert close(r["PDI14"], 50) and close(r["NDI14"], 0) and close(r["DX"], 100)
        if i >= 19:
            assert close(r["BBandBasis"], 100 + i - 9.5)
            assert close(r["BBandUp"] - r["BBandBasis"], 2 * math.sqrt(35))
        if i >= 27:
            assert close(r["ADX"], 100)
    for i, r in enumerate(down):
        if i >= 13:
            assert close(r["RSI"], 0) and r["RSIOVERLINE"] == 1
        if i >= 14:
            assert close(r["PDI14"], 0) and close(r["NDI14"], 50) and close(r["DX"], 100)
    for i, r in enumerate(flat):
        assert r["MACD"] == 0 and r["RSI"] is None and r["RSIOVERLINE"] == 0
        assert r["DX"] is None and r["ADX"] is None and r["PDI14"] is None
        if i >= 14:
            assert r["TR14"] == 0
        if i >= 19:
            assert r["BBandUp"] == r["BBandDown"] == r["BBandBasis"] == 100
    for i, r in enumerate(fr):
        if i >= 30:
            assert close(r["DX"], 100)
        assert r["ADX"] is None


def test_short_series_one_row_per_bar(spark):
    for n in (1, 2, 14, 20, 28, 29):
        rows = table(spark, BF.zigzag(n))
        assert len(rows) == n
        # The ADX seed at bar 27 needs bar 28.
        assert all(r["ADX"] is None for r in rows[:27])
        assert all((r["ADX"] is None) == (n < 29) for r in rows[27:])


def test_long_series_crosses_blocks(spark):
    """A 3,000-bar series with 64-row blocks matches a row-by-row loop."""
    rows = BF.zigzag(3000)
    got = table(spark, rows, block_cap=64)
    want = SQ.indicator_rows(rows)
    for r in got:
        e = want[(r["sym"], r["s"])]
        for col in SQ.COLUMNS:
            assert close(r[col], e[col], 1e-6 * max(1.0, abs(e[col] or 0))), (r["s"], col)


def test_order_and_partitioning_do_not_matter(spark):
    rows = BF.rising(50) + BF.falling(70) + BF.zigzag(90)
    random.Random(7).shuffle(rows)
    df = BF.bars_df(spark, rows).repartition(5)
    got = {(r.sym, r.s): r.asDict() for r in I.compute(df, block_cap=64).collect()}
    alone = {}
    for part in (BF.rising(50), BF.falling(70), BF.zigzag(90)):
        for r in I.compute(BF.bars_df(spark, part)).collect():
            alone[(r.sym, r.s)] = r.asDict()
    assert got.keys() == alone.keys()
    for k, r in got.items():
        for col in SQ.COLUMNS:
            assert close(r[col], alone[k][col], 1e-9 * max(1.0, abs(alone[k][col] or 0)))


@pytest.mark.parametrize("bound", ["RSI", "DX", "ADX"])
def test_ratios_stay_within_0_and_100(spark, bound):
    rows = BF.zigzag(300) + BF.rising(60) + BF.falling(60)
    for r in table(spark, rows):
        if r[bound] is not None:
            assert -1e-9 <= r[bound] <= 100 + 1e-9
