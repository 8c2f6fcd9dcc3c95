-- Each trade with the newest indicator row of its symbol whose second had ended.
SELECT t.trade_id, t.sym, t.ts, t.price, t.size, b.s AS bar_s, b.c AS bar_c, b.MACD, b.Sig9, b.RSI, b.RSIOVERLINE, b.ATR
FROM (SELECT DISTINCT ON (trade_id) trade_id, sym, timezone('UTC', ts) AS ts, price, size FROM trades) t
ASOF LEFT JOIN (SELECT *, s + INTERVAL 1 SECOND AS ended FROM ({table}) x) b ON b.sym = t.sym AND b.ended <= t.ts
