-- grants and revocations of the three grant tables as one event log
SELECT * FROM (
  SELECT created_on AS event_time, 'GRANT' AS action, granted_to AS grantee_type, grantee_name, role AS privilege,
         CAST(NULL AS VARCHAR) AS object_name, 'grants_to_users' AS source_table FROM grants_to_users
  UNION ALL
  SELECT deleted_on, 'REVOKE', granted_to, grantee_name, role, NULL, 'grants_to_users' FROM grants_to_users
  UNION ALL
  SELECT created_on, 'GRANT', granted_to, grantee_name, privilege, concat_ws('.', table_catalog, table_schema, name), 'grants_to_roles' FROM grants_to_roles
  UNION ALL
  SELECT deleted_on, 'REVOKE', granted_to, grantee_name, privilege, concat_ws('.', table_catalog, table_schema, name), 'grants_to_roles' FROM grants_to_roles
  UNION ALL
  SELECT created_on, 'GRANT', granted_to, grantee_name, privilege, concat_ws('.', table_catalog, table_schema, name), 'grants_to_database_roles' FROM grants_to_database_roles
  UNION ALL
  SELECT deleted_on, 'REVOKE', granted_to, grantee_name, privilege, concat_ws('.', table_catalog, table_schema, name), 'grants_to_database_roles' FROM grants_to_database_roles
) WHERE event_time IS NOT NULL
