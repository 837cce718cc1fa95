-- sessions and durations per user and authentication method
WITH s AS (
  SELECT * FROM sessions WHERE session_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY created_on NULLS LAST, access_time DESC NULLS LAST) = 1
  UNION ALL SELECT * FROM sessions WHERE session_id IS NULL
)
SELECT user_name, authentication_method, count(*) AS sessions,
       count(*) FILTER (WHERE is_open) AS open_sessions,
       CAST(coalesce(sum(trunc((epoch_us(access_time) - epoch_us(created_on)) / 1000000.0)), 0) AS BIGINT) AS total_seconds,
       CAST(max(trunc((epoch_us(access_time) - epoch_us(created_on)) / 1000000.0)) AS BIGINT) AS max_seconds
FROM s GROUP BY ALL
