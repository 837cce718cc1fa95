-- logins from 3 days before the mark whose event_id the archive's tail lacks
WITH lo AS (SELECT max(event_timestamp) - INTERVAL 72 HOUR AS lo FROM stg_login_history)
SELECT s.*, TIMESTAMPTZ '2027-01-01 02:00:00+00' AS archived_at
FROM login_history s, lo
WHERE s.event_timestamp >= lo.lo
  AND NOT EXISTS (SELECT 1 FROM stg_login_history t WHERE t.event_timestamp >= lo.lo AND t.event_id = s.event_id)
