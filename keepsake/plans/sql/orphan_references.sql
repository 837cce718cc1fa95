-- references to sessions, logins and statements that no table holds
WITH logins AS (SELECT event_id FROM login_history UNION SELECT event_id FROM stg_login_history)
SELECT 'query_session' AS check_name, count(*) AS "references",
       count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL)) AS orphans
FROM query_history WHERE session_id IS NOT NULL
UNION ALL
SELECT 'query_login', count(*), count(*) FILTER (WHERE authn_event_id NOT IN (SELECT event_id FROM logins WHERE event_id IS NOT NULL))
FROM query_history WHERE authn_event_id IS NOT NULL
UNION ALL
SELECT 'session_login', count(*), count(*) FILTER (WHERE login_event_id NOT IN (SELECT event_id FROM logins WHERE event_id IS NOT NULL))
FROM sessions WHERE login_event_id IS NOT NULL
UNION ALL
SELECT 'access_query', count(*), count(*) FILTER (WHERE query_id NOT IN (SELECT query_id FROM query_history WHERE query_id IS NOT NULL))
FROM access_history WHERE query_id IS NOT NULL
