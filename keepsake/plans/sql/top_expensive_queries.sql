-- the 20 longest statements per UTC day
SELECT * FROM (
  SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS query_date,
         CAST(row_number() OVER (PARTITION BY CAST(start_time AT TIME ZONE 'UTC' AS DATE)
                                 ORDER BY total_elapsed_time DESC, query_id ASC NULLS LAST) AS INTEGER) AS rank,
         query_id, user_name, warehouse_name, total_elapsed_time, bytes_scanned
  FROM query_history WHERE start_time IS NOT NULL AND total_elapsed_time IS NOT NULL
) WHERE rank <= 20
