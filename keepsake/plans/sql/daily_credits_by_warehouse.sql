-- daily credits per warehouse, one row per warehouse-hour (largest credits_used)
WITH h AS (
  SELECT * FROM warehouse_metering_history WHERE warehouse_id IS NOT NULL AND start_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, start_time ORDER BY credits_used DESC NULLS LAST,
          credits_used_compute DESC NULLS LAST, credits_used_cloud_services DESC NULLS LAST,
          warehouse_name NULLS LAST, end_time NULLS LAST) = 1
)
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date, warehouse_id, min(warehouse_name) AS warehouse_name,
       count(*) AS hours, sum(credits_used) AS credits_used, sum(credits_used_compute) AS credits_used_compute,
       sum(credits_used_cloud_services) AS credits_used_cloud_services
FROM h GROUP BY ALL
