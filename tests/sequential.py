"""Row-by-row indicator definitions, used as the brute-force check.

Straight loops over one series at a time, written from the definitions of
the indicator table and independent of the windowed Spark implementation.
"""

from __future__ import annotations

import math

import numpy as np

COLUMNS = ["EMA12", "EMA26", "MACD", "Sig9", "Diff", "RSI", "BBandUp", "BBandDown",
           "BBandBasis", "TR", "ATR", "RSIOVERLINE", "TR14", "PDMI14", "NDMI14", "PDI14",
           "NDI14", "DI14Diff", "DI14Sum", "DX", "ADX"]


def r3(x):
    return float(np.rint(x * 1000.0) / 1000.0)


def div(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b


def series_indicators(h, lo_, c, seed="lookahead"):
    n = len(c)
    out = {k: [None] * n for k in COLUMNS}
    e12 = e26 = z = None
    a12, a26, a9, atr_a = 2 / 13, 2 / 27, 2 / 10, 2 / 15
    d = 13 / 14
    sg = sl = 0.0
    atr = None
    tr = [None] * n
    pdm = [0.0] * n
    ndm = [0.0] * n
    for i in range(n):
        e12 = c[i] if i == 0 else a12 * c[i] + (1 - a12) * e12
        e26 = c[i] if i == 0 else a26 * c[i] + (1 - a26) * e26
        out["EMA12"][i] = r3(e12)
        out["EMA26"][i] = r3(e26)
        macd = out["EMA12"][i] - out["EMA26"][i]
        out["MACD"][i] = macd
        z = macd if i == 0 else a9 * macd + (1 - a9) * z
        out["Sig9"][i] = r3(z)
        out["Diff"][i] = macd - out["Sig9"][i]
        ch = 0.0 if i == 0 else c[i] - c[i - 1]
        sg = d * sg + max(ch, 0.0)
        sl = d * sl + max(-ch, 0.0)
        w = (1 - d ** (i + 1)) / (1 - d)
        if i >= 13:
            g, lo = sg / w, sl / w
            out["RSI"][i] = None if g + lo == 0 else 100 * g / (g + lo)
        rsi = out["RSI"][i]
        out["RSIOVERLINE"][i] = 0.0 if rsi is None else (1.0 if rsi <= 30 else (2.0 if rsi >= 70 else 0.0))
        if i >= 19:
            win = c[i - 19:i + 1]
            m = sum(win) / 20
            sd = math.sqrt(sum((x - m) ** 2 for x in win) / 19)
            out["BBandBasis"][i] = m
            out["BBandUp"][i] = m + 2 * sd
            out["BBandDown"][i] = m - 2 * sd
        if i >= 1:
            tr[i] = max(h[i] - lo_[i], abs(h[i] - c[i - 1]), abs(lo_[i] - c[i - 1]))
            up = h[i] - h[i - 1]
            dn = lo_[i - 1] - lo_[i]
            pdm[i] = up if (up > 0 and up > dn) else 0.0
            ndm[i] = dn if (dn > 0 and dn > up) else 0.0
            atr = tr[i] if i == 1 else atr_a * tr[i] + (1 - atr_a) * atr
            out["ATR"][i] = atr
        out["TR"][i] = tr[i]
    tr14 = p14 = n14 = None
    for i in range(n):
        if i < 14:
            out["PDMI14"][i] = pdm[i]
            out["NDMI14"][i] = ndm[i]
            continue
        if i == 14:
            tr14 = sum(tr[1:15])
            p14 = sum(pdm[0:15])
            n14 = sum(ndm[0:15])
        else:
            tr14 = tr14 - tr14 / 14 + tr[i]
            p14 = p14 - p14 / 14 + pdm[i]
            n14 = n14 - n14 / 14 + ndm[i]
        out["TR14"][i], out["PDMI14"][i], out["NDMI14"][i] = tr14, p14, n14
        pdi = div(p14, tr14)
        ndi = div(n14, tr14)
        pdi = None if pdi is None else pdi * 100
        ndi = None if ndi is None else ndi * 100
        out["PDI14"][i], out["NDI14"][i] = pdi, ndi
        if pdi is not None:
            out["DI14Diff"][i] = abs(pdi - ndi)
            out["DI14Sum"][i] = pdi + ndi
            dx = div(out["DI14Diff"][i], out["DI14Sum"][i])
            out["DX"][i] = None if dx is None else dx * 100
    adx = None
    last = 28 if seed == "lookahead" else 27
    for i in range(27, n):
        if i == 27:
            if last >= n:
                adx = None
            else:
                vals = [out["DX"][k] for k in range(14, last + 1) if out["DX"][k] is not None]
                adx = sum(vals) / len(vals) if vals else None
        else:
            dx = out["DX"][i]
            adx = None if (adx is None or dx is None) else (13 * adx + dx) / 14
        out["ADX"][i] = adx
    return out


def indicator_rows(bars, key="sym", seed="lookahead"):
    """bars: iterable of dicts with s, o, h, l, c and the key; returns a dict
    keyed by (key, s) of dicts of the 21 indicators."""
    by_key = {}
    for b in bars:
        by_key.setdefault(b[key], []).append(b)
    result = {}
    for k, rows in by_key.items():
        rows.sort(key=lambda r: r["s"])
        vals = series_indicators([r["h"] for r in rows], [r["l"] for r in rows],
                                 [r["c"] for r in rows], seed=seed)
        for idx, r in enumerate(rows):
            result[(k, r["s"])] = {col: vals[col][idx] for col in COLUMNS}
    return result
