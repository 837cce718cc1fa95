-- the login archive after one more load: old rows unchanged plus the new batch
SELECT * FROM stg_login_history
UNION ALL
SELECT *, TIMESTAMPTZ '2027-01-01 02:00:00+00' AS archived_at FROM login_history
WHERE event_timestamp > (SELECT coalesce(max(event_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM stg_login_history)
