-- Clean bars: valid raw rows, one per (sym, s), first arrival wins.
SELECT s, o, h, l, c, sym, batch_id, landed_at
FROM (
    SELECT timezone('UTC', s) AS s, o, h, l, c, sym, batch_id,
           timezone('UTC', landed_at) AS landed_at,
           row_number() OVER (PARTITION BY sym, s ORDER BY landed_at, batch_id, o, h, l, c) AS rn
    FROM raw_bars
    WHERE s IS NOT NULL AND sym IS NOT NULL
      AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND l <= h
) t
WHERE rn = 1
