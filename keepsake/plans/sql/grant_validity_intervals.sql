-- per user and role, merged intervals in which a grant was in force (open end as NULL)
WITH g AS (
  SELECT grantee_name, role, created_on, coalesce(epoch_us(deleted_on), 9223372036854775807) AS e
  FROM grants_to_users WHERE created_on IS NOT NULL
), w AS (
  SELECT *, max(e) OVER (PARTITION BY grantee_name, role ORDER BY created_on, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM g
), i AS (
  SELECT *, sum(CASE WHEN pe IS NULL OR epoch_us(created_on) > pe THEN 1 ELSE 0 END)
              OVER (PARTITION BY grantee_name, role ORDER BY created_on, e
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM w
)
SELECT grantee_name, role, min(created_on) AS valid_from,
       CASE WHEN max(e) = 9223372036854775807 THEN NULL ELSE make_timestamptz(max(e)) END AS valid_to,
       count(*) AS grants
FROM i GROUP BY grantee_name, role, island
