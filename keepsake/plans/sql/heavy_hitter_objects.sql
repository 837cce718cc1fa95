-- the 50 most-read objects (exact counts)
WITH o AS (
  SELECT query_id, user_name, query_start_time, unnest(CASE WHEN json_valid(direct_objects_accessed) THEN from_json(direct_objects_accessed, '[{"objectDomain":"VARCHAR","objectId":"BIGINT","objectName":"VARCHAR","columns":[{"columnId":"BIGINT","columnName":"VARCHAR"}]}]') END) AS e FROM access_history
)
SELECT e.objectId AS object_id, count(*) AS estimated_reads FROM o WHERE e.objectId IS NOT NULL
GROUP BY ALL ORDER BY estimated_reads DESC, object_id LIMIT 50
