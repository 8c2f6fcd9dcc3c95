-- Raw rows that repeat an earlier (sym, s) or arrive behind a newer bar of their symbol.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY sym, s ORDER BY batch_id, landed_at,
                                 o ASC NULLS LAST, h ASC NULLS LAST, l ASC NULLS LAST,
                                 c ASC NULLS LAST) AS rn
    FROM raw_bars WHERE sym IS NOT NULL AND s IS NOT NULL
),
g AS (
    SELECT sym, batch_id, landed_at,
           max(max(s)) OVER (PARTITION BY sym ORDER BY batch_id, landed_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM r GROUP BY sym, batch_id, landed_at
)
SELECT timezone('UTC', r.s) AS s, r.o, r.h, r.l, r.c, r.sym, r.batch_id,
       timezone('UTC', r.landed_at) AS landed_at,
       CASE WHEN rn > 1 THEN 'duplicate' ELSE 'late' END AS status
FROM r JOIN g ON g.sym = r.sym AND g.batch_id = r.batch_id AND g.landed_at = r.landed_at
WHERE rn > 1 OR r.s < g.prev_max
