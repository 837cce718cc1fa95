-- statements, failures, execution and queue time per warehouse and UTC hour
SELECT warehouse_id, date_trunc('hour', start_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS statements,
       count(*) FILTER (WHERE execution_status <> 'SUCCESS') AS failed,
       CAST(sum(execution_time) AS BIGINT) AS execution_ms,
       CAST(sum(coalesce(queued_overload_time, 0) + coalesce(queued_provisioning_time, 0) + coalesce(queued_repair_time, 0)) AS BIGINT) AS queued_ms,
       CAST(sum(bytes_scanned) AS BIGINT) AS bytes_scanned
FROM query_history WHERE warehouse_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
