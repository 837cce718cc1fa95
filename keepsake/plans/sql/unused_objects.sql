-- known objects that no statement read or changed
WITH known AS (
  SELECT object_id, object_name FROM tag_references WHERE object_deleted IS NULL
  UNION ALL SELECT referenced_object_id, referenced_object_name FROM object_dependencies
  UNION ALL SELECT referencing_object_id, referencing_object_name FROM object_dependencies
), used AS (SELECT unnest(CASE WHEN json_valid(direct_objects_accessed) THEN from_json(direct_objects_accessed, '[{"objectDomain":"VARCHAR","objectId":"BIGINT","objectName":"VARCHAR","columns":[{"columnId":"BIGINT","columnName":"VARCHAR"}]}]') END).objectId AS object_id FROM access_history UNION ALL SELECT unnest(CASE WHEN json_valid(base_objects_accessed) THEN from_json(base_objects_accessed, '[{"objectDomain":"VARCHAR","objectId":"BIGINT","objectName":"VARCHAR","columns":[{"columnId":"BIGINT","columnName":"VARCHAR"}]}]') END).objectId AS object_id FROM access_history UNION ALL SELECT unnest(CASE WHEN json_valid(objects_modified) THEN from_json(objects_modified, '[{"objectDomain":"VARCHAR","objectId":"BIGINT","objectName":"VARCHAR","columns":[{"columnId":"BIGINT","columnName":"VARCHAR"}]}]') END).objectId AS object_id FROM access_history)
SELECT object_id, min(object_name) AS object_name FROM known
WHERE object_id IS NOT NULL AND object_id NOT IN (SELECT object_id FROM used WHERE object_id IS NOT NULL)
GROUP BY object_id
