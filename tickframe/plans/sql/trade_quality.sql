-- Per symbol and UTC day: rows, distinct trades, copies, bad prices, missing
-- sizes, trades over 10 minutes late and the largest delay in seconds.
SELECT sym, date,
       CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_trades,
       CAST(sum(n) - count(*) AS BIGINT) AS n_copies,
       CAST(sum(bad) AS BIGINT) AS n_bad_price, CAST(sum(nosize) AS BIGINT) AS n_null_size,
       CAST(count(*) FILTER (WHERE delay_us > 600000000) AS BIGINT) AS n_late,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s
FROM (
    SELECT sym, CAST(timezone('UTC', ts) AS DATE) AS date, trade_id, count(*) AS n,
           max(CASE WHEN price IS NULL OR price <= 0 THEN 1 ELSE 0 END) AS bad,
           max(CASE WHEN size IS NULL THEN 1 ELSE 0 END) AS nosize,
           max(epoch_us(received_at) - epoch_us(ts)) AS delay_us
    FROM trades
    GROUP BY 1, 2, 3
) t
GROUP BY sym, date
