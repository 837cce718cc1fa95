-- each session with the login attempt that opened it (archive and source, one per event_id)
WITH u AS (
  SELECT event_id, event_timestamp, user_name, is_success, client_ip, reported_client_type,
         first_authentication_factor, second_authentication_factor, 0 AS src FROM stg_login_history
  UNION ALL
  SELECT event_id, event_timestamp, user_name, is_success, client_ip, reported_client_type,
         first_authentication_factor, second_authentication_factor, 1 FROM login_history
), l AS (
  SELECT * FROM u WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY src, event_timestamp NULLS LAST, user_name NULLS LAST,
          is_success NULLS LAST, client_ip NULLS LAST, reported_client_type NULLS LAST,
          first_authentication_factor NULLS LAST, second_authentication_factor NULLS LAST) = 1
)
SELECT s.session_id, s.created_on, s.user_name, s.authentication_method, s.login_event_id,
       l.event_id IS NOT NULL AS login_found, l.event_timestamp AS login_time, l.client_ip, l.reported_client_type,
       l.first_authentication_factor, l.second_authentication_factor
FROM sessions s LEFT JOIN l ON l.event_id = s.login_event_id
