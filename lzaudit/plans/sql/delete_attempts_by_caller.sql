WITH acts AS (
    SELECT DISTINCT * FROM activity_log
),
ops AS (
    SELECT scope, lock_name, ts, activity_id,
           CASE operation WHEN 'Microsoft.Authorization/locks/write' THEN 1 ELSE -1 END AS op
    FROM acts
    WHERE status = 'Succeeded' AND lock_name IS NOT NULL
      AND operation IN ('Microsoft.Authorization/locks/write', 'Microsoft.Authorization/locks/delete')
),
marked AS (
    SELECT *, coalesce(lag(op) OVER (PARTITION BY scope, lock_name ORDER BY ts, activity_id), -1) AS prev_op FROM ops
),
deltas AS (
    SELECT scope, ts, activity_id, op AS delta FROM marked WHERE op <> prev_op
),
attempts AS (
    SELECT scope, ts, activity_id, status, caller FROM acts
    WHERE operation LIKE '%/delete' AND operation <> 'Microsoft.Authorization/locks/delete'
),
judged AS (
    SELECT a.*,
           (SELECT coalesce(sum(d.delta), 0) FROM deltas d WHERE d.scope = a.scope AND (d.ts, d.activity_id) < (a.ts, a.activity_id)) > 0 AS blocked
    FROM attempts a
)
SELECT caller, count(*) AS attempts, count(*) FILTER (WHERE blocked) AS blocked,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE blocked AND status = 'Succeeded') AS blocked_succeeded, count(DISTINCT scope) AS scopes
FROM judged GROUP BY caller
