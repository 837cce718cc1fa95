-- client addresses behind the reads of each object
WITH r AS (
  SELECT query_id, user_name, query_start_time, unnest(CASE WHEN json_valid(direct_objects_accessed) THEN from_json(direct_objects_accessed, '[{"objectId":"BIGINT","objectName":"VARCHAR"}]') END) AS e FROM access_history
), named AS (SELECT e.objectId AS object_id, min(e.objectName) AS object_name FROM r GROUP BY ALL),
live AS (SELECT event_id, min(client_ip) AS ip FROM login_history GROUP BY ALL),
kept AS (SELECT event_id, min(client_ip) AS ip FROM stg_login_history GROUP BY ALL)
SELECT r.e.objectId AS object_id, coalesce(live.ip, kept.ip) AS client_ip, min(named.object_name) AS object_name,
       count(DISTINCT r.query_id) AS statements, count(DISTINCT r.user_name) AS users,
       min(r.query_start_time) AS first_read, max(r.query_start_time) AS last_read
FROM r JOIN named ON named.object_id = r.e.objectId
LEFT JOIN query_history q ON q.query_id = r.query_id
LEFT JOIN live ON live.event_id = q.authn_event_id
LEFT JOIN kept ON kept.event_id = q.authn_event_id
GROUP BY r.e.objectId, coalesce(live.ip, kept.ip)
