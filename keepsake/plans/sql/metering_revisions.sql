-- warehouse-hours reported more than once
SELECT warehouse_id, start_time, count(*) AS versions,
       count(DISTINCT (start_time, end_time, warehouse_id, warehouse_name, credits_used, credits_used_compute,
                       credits_used_cloud_services, credits_attributed_compute_queries)) AS distinct_versions,
       min(credits_used) AS min_credits_used, max(credits_used) AS max_credits_used
FROM warehouse_metering_history GROUP BY warehouse_id, start_time HAVING count(*) > 1
