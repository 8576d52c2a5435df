SELECT principal_id, role_name, scope, count(*) AS row_count, count(DISTINCT assignment_id) AS assignments,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM role_grants d
                    WHERE d.principal_id = g.principal_id AND d.role_name = g.role_name AND d.scope = g.scope)) AS exact_copies
FROM role_grants g GROUP BY principal_id, role_name, scope HAVING count(*) > 1
