-- Symbols currently on each watchlist, as entered, with the latest open add time.
SELECT list_id, sym, timezone('UTC', max(added_at)) AS added_at
FROM watchlist
WHERE removed_at IS NULL
GROUP BY list_id, sym
