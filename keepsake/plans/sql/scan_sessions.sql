-- sessions with the declared column list
SELECT session_id, created_on, user_name, authentication_method, login_event_id, client_application_version,
       client_application_id, client_environment, client_build_id, client_version, access_time, is_open, closed_reason
FROM sessions
