-- per session: statements, first and last statement, cloud-services credits
WITH s AS (
  SELECT session_id, user_name, authentication_method FROM sessions WHERE session_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY created_on NULLS LAST, user_name NULLS LAST) = 1
), q AS (
  SELECT session_id, count(*) AS n, min(start_time) AS f, max(start_time) AS l, sum(credits_used_cloud_services) AS c
  FROM query_history GROUP BY session_id
)
SELECT s.session_id, s.user_name, s.authentication_method, coalesce(q.n, 0) AS statements,
       q.f AS first_statement, q.l AS last_statement,
       CAST(coalesce(q.c, 0) AS DECIMAL(38,9)) AS credits_cloud_services
FROM s LEFT JOIN q ON q.session_id = s.session_id
