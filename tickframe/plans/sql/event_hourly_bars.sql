-- Hourly OHLC bars per event type; an event is a tick priced by value.
SELECT date_trunc('hour', ts) AS s,
       first(value ORDER BY ts, event_id, value) AS o, max(value) AS h, min(value) AS l,
       last(value ORDER BY ts, event_id, value) AS c, event_type AS sym
FROM events
WHERE ts IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL
GROUP BY date_trunc('hour', ts), event_type
