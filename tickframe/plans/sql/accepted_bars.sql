-- Valid raw rows accepted into their symbol's series: in (batch_id, s, o, h, l, c)
-- order, a row is accepted when it is newer than every earlier valid row.
SELECT s, o, h, l, c, sym, batch_id FROM (
    SELECT timezone('UTC', s) AS s, o, h, l, c, sym, batch_id,
           max(s) OVER (PARTITION BY sym ORDER BY batch_id, s, o, h, l, c, landed_at
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM raw_bars
    WHERE s IS NOT NULL AND sym IS NOT NULL
      AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND l <= h
) t
WHERE prev IS NULL OR timezone('UTC', prev) < s
