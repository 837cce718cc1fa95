-- login rows strictly after the archive's latest event time
SELECT event_id, event_timestamp, user_name, is_success
FROM login_history
WHERE event_timestamp > (SELECT coalesce(max(event_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM stg_login_history)
