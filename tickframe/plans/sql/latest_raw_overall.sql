-- The newest 100 stored raw rows by a total order.
SELECT * FROM (
    SELECT timezone('UTC', s) AS s, o, h, l, c, sym, batch_id, timezone('UTC', landed_at) AS landed_at
    FROM raw_bars
    ORDER BY s DESC NULLS LAST, sym ASC NULLS LAST, batch_id ASC NULLS LAST,
             landed_at ASC NULLS LAST, o ASC NULLS LAST, h ASC NULLS LAST, l ASC NULLS LAST,
             c ASC NULLS LAST
    LIMIT 100
) t ORDER BY s
