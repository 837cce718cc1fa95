-- most statements running at one instant per warehouse and UTC date, the earliest such instant, and busy time
WITH runs AS (
    SELECT warehouse_id, epoch_us(start_time) AS s, epoch_us(end_time) AS e FROM query_history
    WHERE warehouse_id IS NOT NULL AND end_time > start_time
), pieces AS (
    SELECT warehouse_id, d, greatest(s, d * 86400000000) AS s, least(e, (d + 1) * 86400000000) AS e
    FROM (SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM runs)
), moments AS (
    SELECT warehouse_id, d, t, sum(c) AS c
    FROM (SELECT warehouse_id, d, s AS t, 1 AS c FROM pieces UNION ALL SELECT warehouse_id, d, e, -1 FROM pieces)
    GROUP BY ALL
), levels AS (
    SELECT warehouse_id, d, t, sum(c) OVER w AS n, lead(t) OVER w - t AS lasts FROM moments
    WINDOW w AS (PARTITION BY warehouse_id, d ORDER BY t)
), peaks AS (
    SELECT warehouse_id, d, CAST(max(n) AS BIGINT) AS peak, arg_max(t, (n, -t)) AS reached,
           coalesce(sum(lasts) FILTER (WHERE n > 0), 0) / 1000000 AS busy
    FROM levels GROUP BY ALL
)
SELECT warehouse_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS usage_date, statements, peak AS peak_statements,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(reached) AS peak_at, CAST(busy AS DOUBLE) AS busy_seconds
FROM peaks JOIN (SELECT warehouse_id, d, count(*) AS statements FROM pieces GROUP BY ALL) USING (warehouse_id, d)
