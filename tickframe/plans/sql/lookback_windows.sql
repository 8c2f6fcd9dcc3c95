-- For every batch after the one in which a symbol reaches 29 accepted bars,
-- the bars of its recompute window (positions max(0, a-k-29) .. a+k-1), keyed
-- 'sym|batch_id' so that each window is a series of its own.
WITH acc AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY sym ORDER BY s) - 1 AS BIGINT) AS i
    FROM ({accepted}) a
),
b AS (SELECT sym, batch_id, min(i) AS a, count(*) AS k FROM acc GROUP BY sym, batch_id),
r AS (SELECT sym, batch_id AS ready FROM acc WHERE i = 28),
later AS (
    SELECT b.sym, b.batch_id, b.a, b.k, greatest(0, b.a - b.k - 29) AS i0
    FROM b JOIN r ON r.sym = b.sym
    WHERE b.batch_id > r.ready
)
SELECT acc.s, acc.o, acc.h, acc.l, acc.c,
       later.sym || '|' || CAST(later.batch_id AS VARCHAR) AS sym
FROM later JOIN acc ON acc.sym = later.sym AND acc.i BETWEEN later.i0 AND later.a + later.k - 1
