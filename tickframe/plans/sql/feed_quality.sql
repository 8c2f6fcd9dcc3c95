-- Per feed connection: frames, malformed and empty frames, and event counts.
WITH frames AS (
    SELECT conn_id, received_at,
           CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(from_json(value, '["JSON"]'),
                                                           lambda e: json_type(e) = 'OBJECT')), true)
                THEN json_array_length(value) END AS n_events
    FROM feed_frames
),
per_frame AS (
    SELECT conn_id, CAST(count(*) AS BIGINT) AS n_frames,
           CAST(count(*) FILTER (WHERE n_events IS NULL) AS BIGINT) AS n_malformed,
           CAST(count(*) FILTER (WHERE n_events = 0) AS BIGINT) AS n_empty,
           timezone('UTC', min(received_at)) AS first_received,
           timezone('UTC', max(received_at)) AS last_received
    FROM frames GROUP BY conn_id
),
events AS (SELECT conn_id, sym, s, o, h, l, c FROM ({decoded}) d),
per_event AS (
    SELECT conn_id,
           count(*) FILTER (WHERE sym IS NULL AND s IS NULL) AS n_control,
           count(*) FILTER (WHERE NOT (sym IS NULL AND s IS NULL)) AS n_bar_events,
           count(*) FILTER (WHERE NOT (sym IS NULL AND s IS NULL) AND NOT ok) AS n_rejected,
           count(*) FILTER (WHERE ok) AS n_accepted,
           count(DISTINCT CASE WHEN ok THEN sym || '|' || CAST(s AS VARCHAR) END) AS n_distinct_bars
    FROM (SELECT *, coalesce(s IS NOT NULL AND sym IS NOT NULL AND isfinite(o) AND isfinite(h)
                             AND isfinite(l) AND isfinite(c) AND l <= h, false) AS ok
          FROM events) x
    GROUP BY conn_id
)
SELECT f.conn_id, n_frames, n_malformed, n_empty,
       CAST(coalesce(n_control, 0) AS BIGINT) AS n_control,
       CAST(coalesce(n_bar_events, 0) AS BIGINT) AS n_bar_events,
       CAST(coalesce(n_rejected, 0) AS BIGINT) AS n_rejected,
       CAST(coalesce(n_accepted, 0) AS BIGINT) AS n_accepted,
       CAST(coalesce(n_distinct_bars, 0) AS BIGINT) AS n_distinct_bars,
       first_received, last_received
FROM per_frame f LEFT JOIN per_event e ON e.conn_id = f.conn_id
