-- source logins at or before the mark that the archive lacks
WITH m AS (SELECT coalesce(max(event_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS m FROM stg_login_history)
SELECT s.event_id, s.event_timestamp, s.user_name,
       CAST(trunc((epoch_us(m.m) - epoch_us(s.event_timestamp)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM login_history s, m
WHERE s.event_timestamp IS NOT NULL AND s.event_timestamp <= m.m
  AND NOT EXISTS (SELECT 1 FROM stg_login_history t WHERE t.event_id = s.event_id)
