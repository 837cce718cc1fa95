-- failed statements per UTC day and error code
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS query_date, error_code, count(*) AS failures,
       count(DISTINCT user_name) AS users, min(error_message) AS sample_message
FROM query_history WHERE execution_status <> 'SUCCESS' AND start_time IS NOT NULL GROUP BY ALL
