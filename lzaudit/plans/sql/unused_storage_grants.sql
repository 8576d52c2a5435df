SELECT principal_id, role_name, scope, count(DISTINCT assignment_id) AS assignments, min(created_at) AS created_at
FROM role_grants g
WHERE contains(role_name, 'Storage Blob Data') AND contains(scope, '/storageAccounts/')
  AND NOT EXISTS (SELECT 1 FROM sign_ins s WHERE s.object_id = g.principal_id AND s.scope = g.scope)
GROUP BY ALL
