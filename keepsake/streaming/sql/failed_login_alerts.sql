-- users with 5 or more failed logins in a 15-minute UTC window
WITH f AS (
  SELECT * FROM login_history WHERE is_success = 'NO' AND event_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp) = 1
)
SELECT user_name, make_timestamptz((epoch_us(event_timestamp) // 900000000) * 900000000) AS window_start,
       count(*) AS failures, count(DISTINCT client_ip) AS addresses
FROM f GROUP BY ALL HAVING count(*) >= 5
