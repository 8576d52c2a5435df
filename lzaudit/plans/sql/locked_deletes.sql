WITH acts AS (
    SELECT DISTINCT * FROM activity_log
),
ops AS (
    SELECT scope, lock_name, ts, activity_id,
           CASE operation WHEN 'Microsoft.Authorization/locks/write' THEN 'put' ELSE 'lift' END AS op
    FROM acts
    WHERE status = 'Succeeded' AND lock_name IS NOT NULL
      AND operation IN ('Microsoft.Authorization/locks/write', 'Microsoft.Authorization/locks/delete')
),
marked AS (
    SELECT *, lag(op) OVER (PARTITION BY scope, lock_name ORDER BY ts, activity_id) AS prev_op FROM ops
),
changes AS (
    SELECT * FROM marked
    WHERE (op = 'put' AND coalesce(prev_op, 'lift') = 'lift') OR (op = 'lift' AND prev_op = 'put')
),
stands AS (
    SELECT scope, ts AS from_ts, activity_id AS from_id,
           lead(ts) OVER w AS to_ts, lead(activity_id) OVER w AS to_id, op
    FROM changes WINDOW w AS (PARTITION BY scope, lock_name ORDER BY ts, activity_id)
),
attempts AS (
    SELECT activity_id, ts, scope, operation, status FROM acts
    WHERE operation LIKE '%/delete' AND operation <> 'Microsoft.Authorization/locks/delete'
)
SELECT a.activity_id, a.ts, a.scope, a.operation, a.status,
       count(s.scope)::INTEGER AS live_locks, count(s.scope) > 0 AS blocked
FROM attempts a
LEFT JOIN stands s
  ON s.scope = a.scope AND s.op = 'put'
 AND (s.from_ts, s.from_id) < (a.ts, a.activity_id)
 AND (s.to_ts IS NULL OR (s.to_ts, s.to_id) > (a.ts, a.activity_id))
GROUP BY a.activity_id, a.ts, a.scope, a.operation, a.status
