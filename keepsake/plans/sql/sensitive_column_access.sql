-- readers of columns with a live PII tag
WITH o AS (
  SELECT query_id, user_name, query_start_time, unnest(CASE WHEN json_valid(direct_objects_accessed) THEN from_json(direct_objects_accessed, '[{"objectDomain":"VARCHAR","objectId":"BIGINT","objectName":"VARCHAR","columns":[{"columnId":"BIGINT","columnName":"VARCHAR"}]}]') END) AS e FROM access_history
), c AS (
  SELECT query_id, user_name, query_start_time, e.objectId AS object_id, unnest(e.columns) AS c FROM o
), pii AS (
  SELECT column_id, min(upper(regexp_replace(tag_value, '^\s+|\s+$', '', 'g'))) AS tag_value FROM tag_references
  WHERE tag_name = 'PII' AND domain = 'COLUMN' AND object_deleted IS NULL AND column_id IS NOT NULL GROUP BY column_id
)
SELECT c.user_name, c.c.columnId AS column_id, min(pii.tag_value) AS tag_value, count(DISTINCT c.query_id) AS reads,
       min(c.query_start_time) AS first_read, max(c.query_start_time) AS last_read
FROM c JOIN pii ON pii.column_id = c.c.columnId GROUP BY ALL
