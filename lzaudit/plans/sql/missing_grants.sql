WITH needs AS (
    SELECT DISTINCT
           CASE WHEN account_type IN ('user', 'servicePrincipal') AND object_id IS NOT NULL THEN object_id END AS principal,
           scope, required_role AS role
    FROM sign_ins
)
SELECT principal, scope, role, 'missing' AS status FROM needs n
WHERE principal IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM role_grants g WHERE g.principal_id = n.principal AND g.scope = n.scope AND g.role_name = n.role)
UNION ALL
SELECT DISTINCT NULL, scope, role, 'unresolved' FROM needs WHERE principal IS NULL
