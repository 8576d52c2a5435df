WITH s AS (
    SELECT CASE WHEN account_type IN ('user', 'servicePrincipal') AND object_id IS NOT NULL THEN object_id END AS principal,
           scope, required_role AS role, ts
    FROM sign_ins
),
needs AS (
    SELECT principal, scope, role, count(*) AS sign_ins, max(ts) AS last_ts FROM s GROUP BY ALL
)
SELECT principal, scope, role,
       CASE WHEN principal IS NULL THEN 'unresolved' ELSE 'missing' END AS status, sign_ins, last_ts
FROM needs n
WHERE principal IS NULL
   OR NOT EXISTS (SELECT 1 FROM role_grants g WHERE g.principal_id = n.principal AND g.scope = n.scope AND g.role_name = n.role)
