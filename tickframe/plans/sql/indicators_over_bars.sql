-- Indicators over a relation named bars_input(s, o, h, l, c, sym), one
-- series per sym ordered by s; every recursion is a row-by-row recursive CTE.
b AS (
    SELECT *, CAST(row_number() OVER w - 1 AS BIGINT) AS i,
           lag(c) OVER w AS pc, lag(h) OVER w AS ph, lag(l) OVER w AS pl,
           avg(c) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma,
           stddev_samp(c) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
    FROM bars_input
    WINDOW w AS (PARTITION BY sym ORDER BY s)
),
f AS (
    SELECT *,
           CASE WHEN pc IS NULL THEN NULL ELSE greatest(h - l, abs(h - pc), abs(l - pc)) END AS tr,
           coalesce(c - pc, 0.0) AS chg,
           CASE WHEN (h - ph) > 0 AND (h - ph) > (pl - l) THEN h - ph ELSE CAST(0 AS DOUBLE) END AS pdm,
           CASE WHEN (pl - l) > 0 AND (pl - l) > (h - ph) THEN pl - l ELSE CAST(0 AS DOUBLE) END AS ndm
    FROM b
),
g AS (
    SELECT *,
           CASE WHEN chg > 0 THEN chg ELSE CAST(0 AS DOUBLE) END AS gain,
           CASE WHEN chg < 0 THEN -chg ELSE CAST(0 AS DOUBLE) END AS loss,
           sum(tr) OVER (PARTITION BY sym ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS tr_seed,
           sum(pdm) OVER (PARTITION BY sym ORDER BY i ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS pdm_seed,
           sum(ndm) OVER (PARTITION BY sym ORDER BY i ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS ndm_seed
    FROM f
),
rec(sym, i, e12, e26, z, sg, sl, atr, tr14, p14, n14) AS (
    SELECT sym, i, c, c, CAST(0 AS DOUBLE), gain, loss, CAST(NULL AS DOUBLE),
           CAST(NULL AS DOUBLE), pdm, ndm
    FROM g WHERE i = 0
    UNION ALL
    SELECT g.sym, g.i,
           (2.0 / 13) * g.c + (1 - 2.0 / 13) * rec.e12,
           (2.0 / 27) * g.c + (1 - 2.0 / 27) * rec.e26,
           0.2 * (round_even(((2.0 / 13) * g.c + (1 - 2.0 / 13) * rec.e12) * 1000, 0) / 1000
                  - round_even(((2.0 / 27) * g.c + (1 - 2.0 / 27) * rec.e26) * 1000, 0) / 1000)
             + 0.8 * rec.z,
           (13.0 / 14) * rec.sg + g.gain,
           (13.0 / 14) * rec.sl + g.loss,
           CASE WHEN g.i = 1 THEN g.tr ELSE (2.0 / 15) * g.tr + (1 - 2.0 / 15) * rec.atr END,
           CASE WHEN g.i < 14 THEN NULL WHEN g.i = 14 THEN g.tr_seed
                ELSE rec.tr14 - rec.tr14 / 14 + g.tr END,
           CASE WHEN g.i < 14 THEN g.pdm WHEN g.i = 14 THEN g.pdm_seed
                ELSE rec.p14 - rec.p14 / 14 + g.pdm END,
           CASE WHEN g.i < 14 THEN g.ndm WHEN g.i = 14 THEN g.ndm_seed
                ELSE rec.n14 - rec.n14 / 14 + g.ndm END
    FROM rec JOIN g ON g.sym = rec.sym AND g.i = rec.i + 1
),
v AS (
    SELECT g.s, g.o, g.h, g.l, g.c, g.sym, g.i, g.sma, g.sd, g.tr, g.pc, g.ph, g.pl,
           g.chg, g.gain, g.loss, g.pdm, g.ndm,
           round_even(rec.e12 * 1000, 0) / 1000 AS EMA12,
           round_even(rec.e26 * 1000, 0) / 1000 AS EMA26,
           round_even(rec.z * 1000, 0) / 1000 AS Sig9,
           rec.sg, rec.sl, rec.atr, rec.tr14, rec.p14, rec.n14,
           rec.e12 AS y_ema12, rec.e26 AS y_ema26, rec.z AS y_sig9,
           (1 - pow(13.0 / 14, g.i + 1)) / (1 - 13.0 / 14) AS wsum
    FROM g JOIN rec ON rec.sym = g.sym AND rec.i = g.i
),
w AS (
    SELECT *,
           CASE WHEN i >= 13 THEN sg / wsum END AS avg_gain,
           CASE WHEN i >= 13 THEN sl / wsum END AS avg_loss,
           100 * p14 / nullif(tr14, 0) AS PDI14,
           100 * n14 / nullif(tr14, 0) AS NDI14
    FROM v
),
x AS (
    SELECT *,
           100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS RSI,
           abs(PDI14 - NDI14) AS DI14Diff,
           PDI14 + NDI14 AS DI14Sum,
           100 * abs(PDI14 - NDI14) / nullif(PDI14 + NDI14, 0) AS DX
    FROM w
),
y AS (
    SELECT *,
           avg(DX) OVER (PARTITION BY sym ORDER BY i ROWS BETWEEN 13 PRECEDING AND 1 FOLLOWING) AS adx_seed,
           count(*) OVER (PARTITION BY sym ORDER BY i ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING) AS ahead
    FROM x
),
adxr(sym, i, adx) AS (
    SELECT sym, i, CASE WHEN ahead = 2 THEN adx_seed END FROM y WHERE i = 27
    UNION ALL
    SELECT y.sym, y.i, (13 * adxr.adx + y.DX) / 14
    FROM adxr JOIN y ON y.sym = adxr.sym AND y.i = adxr.i + 1
)
SELECT y.s, y.o, y.h, y.l, y.c, y.sym, EMA12, EMA26, EMA12 - EMA26 AS MACD, Sig9,
       EMA12 - EMA26 - Sig9 AS Diff, RSI,
       CASE WHEN y.i >= 19 THEN sma + 2 * sd END AS BBandUp,
       CASE WHEN y.i >= 19 THEN sma - 2 * sd END AS BBandDown,
       CASE WHEN y.i >= 19 THEN sma END AS BBandBasis,
       tr AS TR, atr AS ATR,
       CAST(CASE WHEN RSI <= 30 THEN 1 WHEN RSI >= 70 THEN 2 ELSE 0 END AS DOUBLE) AS RSIOVERLINE,
       tr14 AS TR14, p14 AS PDMI14, n14 AS NDMI14, PDI14, NDI14, DI14Diff, DI14Sum, DX,
       adxr.adx AS ADX,
       y.i, CASE WHEN y.i >= 19 THEN sma END AS sma20, CASE WHEN y.i >= 19 THEN sd END AS sd20,
       avg_gain, avg_loss, pc, ph, pl, chg AS change, gain, loss, pdm, ndm,
       y_ema12, y_ema26, y_sig9
FROM y LEFT JOIN adxr ON adxr.sym = y.sym AND adxr.i = y.i
