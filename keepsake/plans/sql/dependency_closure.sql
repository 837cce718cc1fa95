-- transitive lineage with the fewest edges per (object, ancestor)
WITH RECURSIVE e AS (
  SELECT DISTINCT referencing_object_id AS object_id, referenced_object_id AS ancestor_id FROM object_dependencies
  WHERE referencing_object_id IS NOT NULL AND referenced_object_id IS NOT NULL
), r(object_id, ancestor_id, depth) AS (
  SELECT object_id, ancestor_id, 1 FROM e
  UNION
  SELECT r.object_id, e.ancestor_id, r.depth + 1 FROM r JOIN e ON e.object_id = r.ancestor_id
  WHERE r.depth < (SELECT count(*) FROM e)
)
SELECT object_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY object_id, ancestor_id
