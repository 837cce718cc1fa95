-- direct reads per object and UTC day
WITH o AS (
  SELECT query_id, user_name, query_start_time, unnest(CASE WHEN json_valid(direct_objects_accessed) THEN from_json(direct_objects_accessed, '[{"objectDomain":"VARCHAR","objectId":"BIGINT","objectName":"VARCHAR","columns":[{"columnId":"BIGINT","columnName":"VARCHAR"}]}]') END) AS e FROM access_history
)
SELECT CAST(query_start_time AT TIME ZONE 'UTC' AS DATE) AS access_date, e.objectId AS object_id,
       min(e.objectName) AS object_name, count(*) AS accesses, count(DISTINCT query_id) AS queries,
       count(DISTINCT user_name) AS users
FROM o WHERE query_start_time IS NOT NULL AND e.objectId IS NOT NULL
GROUP BY ALL
