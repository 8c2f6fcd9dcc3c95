-- Valid raw rows that are not accepted into their series: 'duplicate' when an
-- accepted bar has the same time, else 'late'.
WITH v AS (
    SELECT timezone('UTC', s) AS s, o, h, l, c, sym, batch_id,
           timezone('UTC', landed_at) AS landed_at,
           max(s) OVER (PARTITION BY sym ORDER BY batch_id, s, o, h, l, c, landed_at
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM raw_bars
    WHERE s IS NOT NULL AND sym IS NOT NULL
      AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND l <= h
),
acc AS (SELECT DISTINCT sym, s FROM v WHERE prev IS NULL OR timezone('UTC', prev) < s)
SELECT v.s, v.o, v.h, v.l, v.c, v.sym, v.batch_id, v.landed_at,
       CASE WHEN acc.sym IS NOT NULL THEN 'duplicate' ELSE 'late' END AS status
FROM v LEFT JOIN acc ON acc.sym = v.sym AND acc.s = v.s
WHERE NOT (v.prev IS NULL OR timezone('UTC', v.prev) < v.s)
