-- edges whose referenced object has no id
SELECT referencing_object_id, referenced_database, referenced_schema, referenced_object_name,
       min(referencing_object_name) AS referencing_object_name, count(*) AS edge_rows
FROM object_dependencies WHERE referenced_object_id IS NULL
GROUP BY referencing_object_id, referenced_database, referenced_schema, referenced_object_name
