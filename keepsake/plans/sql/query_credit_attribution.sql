-- compute credits per warehouse-hour split by busy-interval overlap, per user and UTC day
WITH h AS (
  SELECT warehouse_id, epoch_us(start_time) AS h0, epoch_us(start_time) + 3600000000 AS h1,
         credits_used_compute AS credits
  FROM warehouse_metering_history WHERE warehouse_id IS NOT NULL AND start_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, start_time ORDER BY credits_used_compute DESC NULLS LAST,
          credits_used DESC NULLS LAST, credits_used_cloud_services DESC NULLS LAST, warehouse_name NULLS LAST, end_time NULLS LAST) = 1
), q AS (
  SELECT user_name, warehouse_id, epoch_us(end_time) - execution_time * 1000 AS b0, epoch_us(end_time) AS b1
  FROM query_history WHERE warehouse_id IS NOT NULL AND end_time IS NOT NULL AND execution_time > 0
), j AS (
  SELECT q.user_name, h.warehouse_id, h.h0, h.credits, least(q.b1, h.h1) - greatest(q.b0, h.h0) AS ov
  FROM q JOIN h ON h.warehouse_id = q.warehouse_id AND h.h0 < q.b1 AND h.h1 > q.b0
), t AS (SELECT *, sum(ov) OVER (PARTITION BY warehouse_id, h0) AS tot FROM j WHERE ov > 0)
SELECT user_name, CAST(make_timestamp(h0) AS DATE) AS usage_date, sum(CAST(credits AS DOUBLE) * ov / tot) AS attributed_credits
FROM t GROUP BY ALL
