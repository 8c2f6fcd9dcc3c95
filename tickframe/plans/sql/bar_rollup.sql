-- Clean one-second bars rolled up into one-minute buckets counted from the epoch.
SELECT sym, make_timestamp(CAST(floor(epoch_us(s) / 60000000) * 60000000 AS BIGINT)) AS s,
       first(o ORDER BY s) AS o, max(h) AS h, min(l) AS l, last(c ORDER BY s) AS c,
       CAST(count(*) AS BIGINT) AS n_bars
FROM (
    SELECT timezone('UTC', s) AS s, o, h, l, c, sym,
           row_number() OVER (PARTITION BY sym, s ORDER BY landed_at, batch_id, o, h, l, c) AS rn
    FROM raw_bars
    WHERE s IS NOT NULL AND sym IS NOT NULL
      AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND l <= h
) t
WHERE rn = 1
GROUP BY 1, 2
