-- Feed bars, and bars from trades for the seconds that the feed has none.
WITH feed AS ({feed}), traded AS ({traded})
SELECT sym, s, o, h, l, c, 'feed' AS source FROM feed
UNION ALL
SELECT sym, s, o, h, l, c, 'trades' FROM traded
WHERE sym IN (SELECT sym FROM feed) AND NOT EXISTS (SELECT 1 FROM feed f WHERE f.sym = traded.sym AND f.s = traded.s)
