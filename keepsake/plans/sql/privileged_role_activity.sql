-- statements under administrative roles per user, role and UTC day
SELECT user_name, role_name, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS query_date, count(*) AS statements,
       list_sort(list(DISTINCT query_type) FILTER (WHERE query_type IS NOT NULL)) AS query_types,
       count(*) FILTER (WHERE execution_status <> 'SUCCESS') AS failed
FROM query_history
WHERE role_name IN ('ACCOUNTADMIN', 'SECURITYADMIN', 'SYSADMIN', 'USERADMIN') AND start_time IS NOT NULL
GROUP BY ALL
