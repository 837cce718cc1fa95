-- newest version of each role grant identity, revoked ones dropped
SELECT privilege, granted_on, table_catalog, table_schema, name, grantee_name, grant_option, granted_by, created_on, modified_on
FROM (
  SELECT * FROM grants_to_roles
  QUALIFY row_number() OVER (PARTITION BY privilege, granted_on, table_catalog, table_schema, name, grantee_name
          ORDER BY modified_on DESC NULLS LAST, (deleted_on IS NULL) ASC, created_on DESC NULLS LAST,
                   grant_option DESC NULLS LAST, granted_by ASC NULLS LAST) = 1
) WHERE deleted_on IS NULL
