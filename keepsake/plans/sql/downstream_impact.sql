-- per referenced object: distinct direct and transitive dependents and the deepest one
WITH RECURSIVE e AS (
  SELECT DISTINCT referencing_object_id AS object_id, referenced_object_id AS ancestor_id FROM object_dependencies
  WHERE referencing_object_id IS NOT NULL AND referenced_object_id IS NOT NULL
), r(object_id, ancestor_id, depth) AS (
  SELECT object_id, ancestor_id, 1 FROM e
  UNION
  SELECT r.object_id, e.ancestor_id, r.depth + 1 FROM r JOIN e ON e.object_id = r.ancestor_id
  WHERE r.depth < (SELECT count(*) FROM e)
), c AS (SELECT object_id, ancestor_id, min(depth) AS depth FROM r GROUP BY ALL),
n AS (SELECT referenced_object_id AS object_id, min(referenced_object_name) AS object_name FROM object_dependencies
      WHERE referenced_object_id IS NOT NULL AND referencing_object_id IS NOT NULL GROUP BY ALL)
SELECT n.object_id, n.object_name, count(*) AS dependents, CAST(max(c.depth) AS INTEGER) AS max_depth
FROM n JOIN c ON c.ancestor_id = n.object_id GROUP BY ALL
