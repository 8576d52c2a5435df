WITH snap AS (SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots),
days AS (SELECT DISTINCT snapshot_date FROM snap),
pairs AS (SELECT snapshot_date AS d0, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS d1 FROM days),
removed AS (
    SELECT p.d0, p.d1, s.* FROM pairs p JOIN snap s ON s.snapshot_date = p.d0
    WHERE p.d1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snap n WHERE n.snapshot_date = p.d1 AND n.resource_id = s.resource_id)
),
placed AS (
    SELECT r.*, CASE r.kind WHEN 'resource_group' THEN r.name
                            WHEN 'subnet' THEN split_part(r.parent, '/', 1)
                            WHEN 'container' THEN (SELECT min(a.parent) FROM snap a WHERE a.kind = 'storage' AND a.snapshot_date = r.d0
                                                   AND a.deployment_id = r.deployment_id AND a.name = r.parent)
                            ELSE r.parent END AS scope_name
    FROM removed r
),
deletes AS (
    SELECT DISTINCT activity_id, ts, scope, caller FROM activity_log
    WHERE status = 'Succeeded' AND operation LIKE '%/delete' AND operation <> 'Microsoft.Authorization/locks/delete'
)
SELECT p.d0, p.d1, p.resource_id, p.deployment_id, p.kind, p.name, count(d.activity_id) AS deletes, max(d.ts) AS last_delete,
       arg_max(d.caller, (d.ts, d.activity_id)) AS last_caller
FROM placed p LEFT JOIN deletes d ON d.scope = p.scope_name AND d.ts::DATE BETWEEN p.d0 AND p.d1
GROUP BY p.d0, p.d1, p.resource_id, p.deployment_id, p.kind, p.name
