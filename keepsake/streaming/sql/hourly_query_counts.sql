-- statements and failures per UTC hour window and warehouse
SELECT date_trunc('hour', start_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, warehouse_name,
       count(*) AS statements, count(*) FILTER (WHERE execution_status <> 'SUCCESS') AS failed
FROM query_history WHERE start_time IS NOT NULL GROUP BY ALL
