-- Signal crossings for every watchlist that holds the symbol at that time.
SELECT DISTINCT w.list_id, x.sym, x.s, x.c, x.macd_cross, x.zone_before, x.zone
FROM ({crossings}) x JOIN watchlist w ON w.sym = x.sym AND timezone('UTC', w.added_at) <= x.s
    AND (w.removed_at IS NULL OR timezone('UTC', w.removed_at) > x.s)
