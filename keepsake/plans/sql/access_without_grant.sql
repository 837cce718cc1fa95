-- objects read under a role that held no privilege on them at that time
WITH r AS (
  SELECT query_id, query_start_time, user_name, unnest(CASE WHEN json_valid(direct_objects_accessed) THEN from_json(direct_objects_accessed, '[{"objectId":"BIGINT","objectName":"VARCHAR"}]') END).objectName AS object_name
  FROM access_history
)
SELECT DISTINCT r.query_id, r.object_name, r.query_start_time, r.user_name, q.role_name
FROM r JOIN query_history q ON q.query_id = r.query_id
WHERE r.object_name IS NOT NULL AND q.role_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM grants_to_roles g
  WHERE g.granted_to = 'ROLE' AND g.grantee_name = q.role_name
    AND g.table_catalog || '.' || g.table_schema || '.' || g.name = r.object_name
    AND g.created_on <= r.query_start_time AND (g.deleted_on IS NULL OR g.deleted_on > r.query_start_time))
