-- Bars whose MACD crosses its signal line or whose RSI changes zone.
WITH sides AS (
    SELECT *, CAST(coalesce(RSIOVERLINE, 0) AS INTEGER) AS zone,
           CASE WHEN round(MACD - Sig9, 3) > 0 THEN 1 WHEN round(MACD - Sig9, 3) < 0 THEN -1 END AS side
    FROM ({table}) t
),
before AS (
    SELECT *, lag(zone) OVER (PARTITION BY sym ORDER BY s) AS zone_before,
           last_value(side IGNORE NULLS) OVER (PARTITION BY sym ORDER BY s
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was
    FROM sides
)
SELECT * FROM (
    SELECT sym, s, c, MACD, Sig9, RSI, zone_before, zone,
           CASE WHEN was < 0 AND side > 0 THEN 'up' WHEN was > 0 AND side < 0 THEN 'down' END AS macd_cross
    FROM before WHERE zone_before IS NOT NULL
) x WHERE macd_cross IS NOT NULL OR zone <> zone_before
