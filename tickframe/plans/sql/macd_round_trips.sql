-- Purchases on the bar after an upward MACD crossing, sold on the bar after the next downward one.
WITH bars AS (SELECT sym, s, o, row_number() OVER (PARTITION BY sym ORDER BY s) AS n FROM ({bars}) b),
fills AS (
    SELECT x.sym, x.macd_cross, x.s AS crossed, f.s, f.o, f.n
    FROM ({crossings}) x JOIN bars b ON b.sym = x.sym AND b.s = x.s
    LEFT JOIN bars f ON f.sym = b.sym AND f.n = b.n + 1
    WHERE x.macd_cross IS NOT NULL
),
sales AS (
    SELECT u.sym, u.crossed, min(d.crossed) AS sold
    FROM fills u JOIN fills d ON d.sym = u.sym AND d.crossed > u.crossed AND d.macd_cross = 'down'
    GROUP BY 1, 2
)
SELECT u.sym, u.s AS entry_s, u.o AS entry_price, d.s AS exit_s, d.o AS exit_price,
       CAST(d.n - u.n AS BIGINT) AS bars_held, CASE WHEN u.o > 0 AND d.o > 0 THEN d.o / u.o - 1 END AS ret
FROM fills u LEFT JOIN sales x ON x.sym = u.sym AND x.crossed = u.crossed
LEFT JOIN fills d ON d.sym = u.sym AND d.crossed = x.sold
WHERE u.macd_cross = 'up' AND u.s IS NOT NULL
