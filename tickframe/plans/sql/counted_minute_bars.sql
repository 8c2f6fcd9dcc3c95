-- One-minute bars of valid trades that arrived within 10 minutes of their time.
SELECT sym, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) * 60000000 AS BIGINT)) AS s,
       first(price ORDER BY ts, trade_id) AS o, max(price) AS h, min(price) AS l,
       last(price ORDER BY ts, trade_id) AS c,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS n_trades
FROM (
    SELECT DISTINCT ON (trade_id) trade_id, sym, timezone('UTC', ts) AS ts, price, size
    FROM trades
    WHERE price IS NOT NULL AND price > 0
      AND epoch_us(received_at) - epoch_us(ts) <= 600000000
) t
GROUP BY 1, 2
