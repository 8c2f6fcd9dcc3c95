-- For each symbol with 29 accepted bars: the batch and time of its 29th, and
-- how many accepted bars it had by the end of that batch.
WITH a AS (
    SELECT sym, s, batch_id, row_number() OVER (PARTITION BY sym ORDER BY s) AS n
    FROM (
        SELECT timezone('UTC', s) AS s, sym, batch_id,
               max(s) OVER (PARTITION BY sym ORDER BY batch_id, s, o, h, l, c, landed_at
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM raw_bars
        WHERE s IS NOT NULL AND sym IS NOT NULL
          AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND l <= h
    ) t
    WHERE prev IS NULL OR timezone('UTC', prev) < s
),
r AS (SELECT sym, batch_id AS ready_batch_id, s AS ready_s FROM a WHERE n = 29)
SELECT r.sym, r.ready_batch_id, r.ready_s, CAST(count(*) AS BIGINT) AS released_rows
FROM r JOIN a ON a.sym = r.sym AND a.batch_id <= r.ready_batch_id
GROUP BY r.sym, r.ready_batch_id, r.ready_s
