-- addresses with 10 or more failures inside some [failure, failure + 10 minutes) window
WITH f AS (
  SELECT * FROM login_history
  WHERE is_success = 'NO' AND event_timestamp IS NOT NULL AND client_ip IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp, client_ip, user_name) = 1
), w AS (
  SELECT a.client_ip, a.event_timestamp AS start, count(*) AS n
  FROM f a JOIN f b ON b.client_ip = a.client_ip
   AND b.event_timestamp >= a.event_timestamp AND b.event_timestamp < a.event_timestamp + INTERVAL 10 MINUTE
  GROUP BY a.client_ip, a.event_id, a.event_timestamp
)
SELECT w.client_ip, min(start) FILTER (WHERE n >= 10) AS first_window_start, max(n) AS max_failures,
       (SELECT count(DISTINCT user_name) FROM f WHERE f.client_ip = w.client_ip) AS users
FROM w GROUP BY w.client_ip HAVING max(n) >= 10
