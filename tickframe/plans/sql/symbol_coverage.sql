-- Every symbol seen anywhere, with where it appears.
WITH clean AS (
    SELECT sym, s FROM (
        SELECT sym, s, row_number() OVER (PARTITION BY sym, s ORDER BY landed_at) AS rn
        FROM raw_bars
        WHERE s IS NOT NULL AND sym IS NOT NULL
          AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c) AND l <= h) t
    WHERE rn = 1
),
summary AS (
    SELECT DISTINCT upper(trim(sym)) AS sym, day
    FROM daily_responses
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_extract_string(body, '$.status') = 'OK'
),
active AS (SELECT DISTINCT list_id, sym FROM watchlist WHERE removed_at IS NULL),
every AS (
    SELECT sym FROM instruments UNION SELECT sym FROM trades UNION SELECT sym FROM raw_bars
    UNION SELECT upper(trim(sym)) FROM daily_responses UNION SELECT sym FROM active
)
SELECT e.sym, i.sym IS NOT NULL AS listed, i.delisted_on,
       CAST(coalesce(t.n, 0) AS BIGINT) AS n_trades, CAST(coalesce(b.n, 0) AS BIGINT) AS n_bars,
       CAST(coalesce(d.n, 0) AS BIGINT) AS n_days_reported,
       CAST(coalesce(w.n, 0) AS BIGINT) AS n_lists
FROM every e
LEFT JOIN instruments i ON i.sym = e.sym
LEFT JOIN (SELECT sym, count(DISTINCT trade_id) AS n FROM trades GROUP BY sym) t ON t.sym = e.sym
LEFT JOIN (SELECT sym, count(*) AS n FROM clean GROUP BY sym) b ON b.sym = e.sym
LEFT JOIN (SELECT sym, count(*) AS n FROM summary GROUP BY sym) d ON d.sym = e.sym
LEFT JOIN (SELECT sym, count(DISTINCT list_id) AS n FROM active GROUP BY sym) w ON w.sym = e.sym
WHERE e.sym IS NOT NULL
