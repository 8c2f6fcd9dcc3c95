"""Approximate reports stay within their stated error."""


import compare as C
from tickframe.plans import batch


def test_active_symbols_within_five_percent(spark, sf001):
    got = {r.date: r for r in batch.approx_active_symbols(spark, sf001).collect()}
    exact = C.duck(sf001).execute(
        "SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT sym), count(DISTINCT trade_id) "
        "FROM trades GROUP BY 1").fetchall()
    assert len(exact) == len(got)
    for date, n_sym, n_trades in exact:
        r = got[date]
        assert abs(r.n_symbols - n_sym) <= 0.05 * n_sym and r.n_trades == n_trades


def test_price_quantile_ranks(spark, sf001):
    got = batch.approx_trade_price_quantiles(spark, sf001).collect()
    prices = {}
    for sym, date, price in C.duck(sf001).execute(
            "SELECT sym, CAST(timezone('UTC', ts) AS DATE), price FROM (SELECT DISTINCT ON "
            "(trade_id) * FROM trades WHERE price > 0) t").fetchall():
        prices.setdefault((sym, date), []).append(price)
    for r in got:
        ps = sorted(prices[(r.sym, r.date)])
        n = len(ps)
        assert r.n_trades == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, p in enumerate(ps) if p == v]
            assert ranks and min(abs(k / n - q) for k in ranks) <= 0.01 + 1 / n
