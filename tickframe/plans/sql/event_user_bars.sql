-- One bar per user event (the smallest event id, then value, per user and time).
SELECT ts AS s, value AS o, value AS h, value AS l, value AS c, CAST(user_id AS VARCHAR) AS sym
FROM (
    SELECT user_id, ts, value,
           row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id, value) AS rn
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL
) t
WHERE rn = 1
