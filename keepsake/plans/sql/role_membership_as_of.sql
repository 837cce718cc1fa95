-- users holding roles on 2026-11-15 00:00 UTC
SELECT grantee_name, role, max(created_on) AS granted_since FROM grants_to_users
WHERE created_on <= TIMESTAMPTZ '2026-11-15 00:00:00+00'
  AND (deleted_on IS NULL OR deleted_on > TIMESTAMPTZ '2026-11-15 00:00:00+00')
GROUP BY grantee_name, role
