-- statements that read one object and changed another, per pair of objects
WITH a AS (SELECT row_number() OVER () AS n, * FROM access_history),
s AS (SELECT n, unnest(CASE WHEN json_valid(base_objects_accessed) THEN from_json(base_objects_accessed, '[{"objectId":"BIGINT","objectName":"VARCHAR"}]') END) AS e FROM a),
t AS (SELECT n, unnest(CASE WHEN json_valid(objects_modified) THEN from_json(objects_modified, '[{"objectId":"BIGINT","objectName":"VARCHAR"}]') END) AS e FROM a),
named AS (SELECT e.objectId AS id, min(e.objectName) AS name FROM (FROM s UNION ALL FROM t) GROUP BY ALL)
SELECT s.e.objectId AS source_id, t.e.objectId AS target_id, min(x.name) AS source_name, min(y.name) AS target_name,
       count(DISTINCT a.query_id) AS statements, count(DISTINCT a.user_name) AS users,
       min(a.query_start_time) AS first_moved, max(a.query_start_time) AS last_moved
FROM a JOIN s ON s.n = a.n JOIN t ON t.n = a.n AND t.e.objectId <> s.e.objectId
JOIN named x ON x.id = s.e.objectId JOIN named y ON y.id = t.e.objectId
GROUP BY s.e.objectId, t.e.objectId
