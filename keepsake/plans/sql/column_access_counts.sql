-- column-level reads over the whole period
WITH o AS (
  SELECT query_id, user_name, query_start_time, unnest(CASE WHEN json_valid(direct_objects_accessed) THEN from_json(direct_objects_accessed, '[{"objectDomain":"VARCHAR","objectId":"BIGINT","objectName":"VARCHAR","columns":[{"columnId":"BIGINT","columnName":"VARCHAR"}]}]') END) AS e FROM access_history
), c AS (
  SELECT query_id, user_name, query_start_time, e.objectId AS object_id, unnest(e.columns) AS c FROM o
)
SELECT c.columnId AS column_id, min(object_id) AS object_id, min(c.columnName) AS column_name,
       count(DISTINCT query_id) AS queries, count(DISTINCT user_name) AS users, max(query_start_time) AS last_read
FROM c WHERE c.columnId IS NOT NULL GROUP BY ALL
