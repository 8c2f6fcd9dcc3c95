-- Per symbol, the running values at its last clean bar and its last 19 closes.
WITH t AS (
    SELECT *, row_number() OVER (PARTITION BY sym ORDER BY s DESC) AS back
    FROM ({table}) q
),
closes AS (
    SELECT sym, list(c ORDER BY s) AS last_closes FROM t WHERE back <= 19 GROUP BY sym
)
SELECT t.sym, CAST(t.i + 1 AS BIGINT) AS n_bars, t.s AS last_s, t.h AS last_h, t.l AS last_l,
       t.c AS last_c, y_ema12 AS ema12, y_ema26 AS ema26, y_sig9 AS sig9, avg_gain, avg_loss,
       ATR AS atr, TR14 AS tr14, PDMI14 AS pdmi14, NDMI14 AS ndmi14, ADX AS adx,
       closes.last_closes
FROM t JOIN closes ON closes.sym = t.sym
WHERE t.back = 1
