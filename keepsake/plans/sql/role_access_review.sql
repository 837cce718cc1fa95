-- current privileges per role and object, with the statements that used the object under the role
WITH grants AS (
SELECT privilege, granted_on, table_catalog, table_schema, name, grantee_name, grant_option, granted_by, created_on, modified_on
FROM (
  SELECT * FROM grants_to_roles
  QUALIFY row_number() OVER (PARTITION BY privilege, granted_on, table_catalog, table_schema, name, grantee_name
          ORDER BY modified_on DESC NULLS LAST, (deleted_on IS NULL) ASC, created_on DESC NULLS LAST,
                   grant_option DESC NULLS LAST, granted_by ASC NULLS LAST) = 1
) WHERE deleted_on IS NULL
), held AS (
  SELECT grantee_name AS role_name, table_catalog, table_schema, name,
         list_sort(list(DISTINCT privilege) FILTER (privilege IS NOT NULL)) AS privileges
  FROM grants GROUP BY ALL
), touched AS (
  SELECT query_id, query_start_time, unnest(CASE WHEN json_valid(direct_objects_accessed) THEN from_json(direct_objects_accessed, '[{"objectId":"BIGINT","objectName":"VARCHAR"}]') END) AS e FROM access_history
  UNION ALL SELECT query_id, query_start_time, unnest(CASE WHEN json_valid(objects_modified) THEN from_json(objects_modified, '[{"objectId":"BIGINT","objectName":"VARCHAR"}]') END) FROM access_history
), used AS (
  SELECT q.role_name, t.e.objectName AS object_name, count(DISTINCT t.query_id) AS statements,
         max(t.query_start_time) AS last_used
  FROM touched t JOIN query_history q ON q.query_id = t.query_id GROUP BY ALL
)
SELECT h.role_name, table_catalog, table_schema, name, privileges, coalesce(statements, 0) AS statements, last_used
FROM held h LEFT JOIN used u
  ON u.role_name = h.role_name AND u.object_name = table_catalog || '.' || table_schema || '.' || name
