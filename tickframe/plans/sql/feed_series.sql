-- Accepted feed bars that join their symbol's series: taken in
-- (received_at, conn_id, seq, pos) order, a bar joins when it is newer than
-- every earlier accepted bar of its symbol.
SELECT s, o, h, l, c, sym FROM (
    SELECT *, max(s) OVER (PARTITION BY sym ORDER BY received_at, conn_id, seq, pos
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM ({checked}) k
    WHERE reject_reason IS NULL
) t
WHERE prev IS NULL OR s > prev
