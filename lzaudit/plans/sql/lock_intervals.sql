WITH acts AS (
    SELECT DISTINCT * FROM activity_log
),
ops AS (
    SELECT scope, lock_name, lock_type, ts, activity_id,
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
paired AS (
    SELECT *, lead(ts) OVER (PARTITION BY scope, lock_name ORDER BY ts, activity_id) AS next_ts FROM changes
)
SELECT scope, lock_name, lock_type, ts AS valid_from, next_ts AS valid_to
FROM paired WHERE op = 'put' AND (next_ts IS NULL OR next_ts <> ts)
