-- Open of each UTC day's earliest clean bar and close of its latest.
SELECT sym, CAST(s AS DATE) AS date, arg_min(o, s) AS open, arg_max(c, s) AS close
FROM (
    SELECT timezone('UTC', s) AS s, o, c, sym,
           row_number() OVER (PARTITION BY sym, s ORDER BY landed_at, batch_id, o, h, l, c) AS rn
    FROM raw_bars
    WHERE s IS NOT NULL AND sym IS NOT NULL
      AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND l <= h
) t
WHERE rn = 1
GROUP BY sym, CAST(s AS DATE)
