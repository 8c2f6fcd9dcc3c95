-- One row per event of every frame that is a JSON array of objects; fields of
-- the wrong JSON type decode as NULL.
WITH frames AS (
    SELECT received_at, conn_id, seq, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY'
                THEN from_json(value, '["JSON"]') END AS events
    FROM feed_frames
),
good AS (
    SELECT * FROM frames
    WHERE events IS NOT NULL
      AND coalesce(list_bool_and(list_transform(events, lambda e: json_type(e) = 'OBJECT')), true)
),
ev AS (
    SELECT received_at, conn_id, seq, unnest(events) AS e,
           unnest(generate_series(0, len(events) - 1)) AS pos
    FROM good
)
SELECT conn_id, seq, timezone('UTC', received_at) AS received_at, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(e, '$.ev') = 'VARCHAR' THEN json_extract_string(e, '$.ev') END AS ev,
       CASE WHEN json_type(e, '$.sym') = 'VARCHAR' THEN json_extract_string(e, '$.sym') END AS sym,
       CASE WHEN json_type(e, '$.s') IN ('BIGINT', 'UBIGINT')
                 AND CAST(json_extract(e, '$.s') AS HUGEINT) BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(CAST(json_extract(e, '$.s') AS BIGINT)) END AS s,
       CASE WHEN json_type(e, '$.o') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.o') AS DOUBLE) END AS o,
       CASE WHEN json_type(e, '$.h') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.h') AS DOUBLE) END AS h,
       CASE WHEN json_type(e, '$.l') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.l') AS DOUBLE) END AS l,
       CASE WHEN json_type(e, '$.c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.c') AS DOUBLE) END AS c
FROM ev
