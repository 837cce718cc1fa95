-- metered hours with credits but no statement busy in them, per warehouse and UTC day
WITH h AS (
  SELECT * FROM warehouse_metering_history WHERE warehouse_id IS NOT NULL AND start_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, start_time ORDER BY credits_used DESC NULLS LAST,
          credits_used_compute DESC NULLS LAST, credits_used_cloud_services DESC NULLS LAST,
          warehouse_name NULLS LAST, end_time NULLS LAST) = 1
), q AS (
  SELECT warehouse_id, epoch_us(end_time) - execution_time * 1000 AS b0, epoch_us(end_time) AS b1
  FROM query_history WHERE warehouse_id IS NOT NULL AND end_time IS NOT NULL AND execution_time > 0
), idle AS (
  SELECT h.* FROM h
  WHERE h.credits_used > 0 AND NOT EXISTS (
    SELECT 1 FROM q WHERE q.warehouse_id = h.warehouse_id
      AND q.b0 < epoch_us(h.start_time) - epoch_us(h.start_time) % 3600000000 + 3600000000
      AND q.b1 > epoch_us(h.start_time) - epoch_us(h.start_time) % 3600000000)
)
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date, warehouse_id, min(warehouse_name) AS warehouse_name,
       count(*) AS idle_hours, sum(credits_used) AS idle_credits
FROM idle GROUP BY ALL
