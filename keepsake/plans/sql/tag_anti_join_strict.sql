-- tag rows with no archived row equal on all 14 columns under plain equality
SELECT s.* FROM tag_references s
WHERE NOT EXISTS (SELECT 1 FROM stg_tag_references t WHERE t.tag_database = s.tag_database AND t.tag_schema = s.tag_schema AND t.tag_id = s.tag_id AND t.tag_name = s.tag_name AND t.tag_value = s.tag_value AND t.object_database = s.object_database AND t.object_schema = s.object_schema AND t.object_id = s.object_id AND t.object_name = s.object_name AND t.object_deleted = s.object_deleted AND t.domain = s.domain AND t.column_id = s.column_id AND t.column_name = s.column_name AND t.apply_method = s.apply_method)
