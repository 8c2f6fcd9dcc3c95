-- Counting daily replies (status 200, JSON object with status OK), the newest
-- request per normalised symbol and day; non-numbers decode as NULL.
SELECT sym, date,
       CASE WHEN json_type(body, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.open') AS DOUBLE) END AS open,
       CASE WHEN json_type(body, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.high') AS DOUBLE) END AS high,
       CASE WHEN json_type(body, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.low') AS DOUBLE) END AS low,
       CASE WHEN json_type(body, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.close') AS DOUBLE) END AS close,
       CASE WHEN json_type(body, '$.volume') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.volume') AS BIGINT) END AS volume,
       request_id
FROM (
    SELECT upper(trim(sym)) AS sym, day AS date, body, request_id,
           row_number() OVER (PARTITION BY upper(trim(sym)), day ORDER BY request_id DESC) AS rn
    FROM daily_responses
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_extract_string(body, '$.status') = 'OK'
) t
WHERE rn = 1
