-- users with an active grant and no successful login in the 30 days before 2027-01-01
WITH act AS (
  SELECT grantee_name, count(DISTINCT role) AS active_roles FROM grants_to_users
  WHERE deleted_on IS NULL OR deleted_on > TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY grantee_name
), ok AS (
  SELECT user_name, max(event_timestamp) AS last_login FROM (
    SELECT user_name, event_timestamp, is_success FROM stg_login_history
    UNION ALL SELECT user_name, event_timestamp, is_success FROM login_history) x
  WHERE is_success = 'YES' GROUP BY user_name
)
SELECT a.grantee_name, o.last_login, a.active_roles
FROM act a LEFT JOIN ok o ON o.user_name = a.grantee_name
WHERE o.last_login IS NULL OR o.last_login < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 720 HOUR
