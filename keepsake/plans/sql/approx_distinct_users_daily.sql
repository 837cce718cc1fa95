-- statements and distinct users per UTC day and warehouse (exact; the query may approximate users)
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS query_date, warehouse_name, count(*) AS statements,
       count(DISTINCT user_name) AS users
FROM query_history WHERE start_time IS NOT NULL AND user_name IS NOT NULL GROUP BY ALL
