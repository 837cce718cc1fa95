-- every statement with its session (begun at most 7 days before), and every session without a statement
SELECT q.query_id, coalesce(q.session_id, s.session_id) AS session_id, coalesce(q.user_name, s.user_name) AS user_name,
       q.start_time, s.created_on, s.authentication_method, s.client_application_id,
       (epoch_us(q.start_time) - epoch_us(s.created_on)) // 1000000 AS seconds_in
FROM (SELECT * FROM query_history WHERE start_time IS NOT NULL) q
FULL JOIN sessions s ON q.session_id = s.session_id AND q.start_time >= s.created_on AND q.start_time <= s.created_on + INTERVAL 168 HOUR
