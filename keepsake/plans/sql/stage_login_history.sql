-- the login load: rows after the archive's mark, stamped
SELECT *, TIMESTAMPTZ '2027-01-01 02:00:00+00' AS archived_at FROM login_history
WHERE event_timestamp > (SELECT coalesce(max(event_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM stg_login_history)
