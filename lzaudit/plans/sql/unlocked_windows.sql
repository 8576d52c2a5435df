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
, intervals AS (
    SELECT scope, lock_name, lock_type, ts AS valid_from, next_ts AS valid_to
    FROM paired WHERE op = 'put' AND (next_ts IS NULL OR next_ts <> ts)
)
, edges AS (
    SELECT scope, valid_from AS t FROM intervals
    UNION SELECT scope, least(coalesce(valid_to, TIMESTAMP '2026-03-08 00:00:00'), TIMESTAMP '2026-03-08 00:00:00') FROM intervals
    UNION SELECT scope, TIMESTAMP '2026-03-08 00:00:00' FROM intervals
),
horizon AS (SELECT scope, min(valid_from) AS h0 FROM intervals GROUP BY scope),
pieces AS (
    SELECT e.scope, e.t AS lo, lead(e.t) OVER (PARTITION BY e.scope ORDER BY e.t) AS hi
    FROM edges e JOIN horizon h USING (scope) WHERE e.t >= h.h0 AND e.t <= TIMESTAMP '2026-03-08 00:00:00'
),
free AS (
    SELECT p.* FROM pieces p
    WHERE p.hi IS NOT NULL AND p.lo < p.hi
      AND NOT EXISTS (SELECT 1 FROM intervals i WHERE i.scope = p.scope AND i.valid_from <= p.lo
                      AND (i.valid_to IS NULL OR i.valid_to >= p.hi))
),
grouped AS (
    SELECT *, sum(CASE WHEN lo = prev_hi THEN 0 ELSE 1 END) OVER (PARTITION BY scope ORDER BY lo) AS g
    FROM (SELECT *, lag(hi) OVER (PARTITION BY scope ORDER BY lo) AS prev_hi FROM free)
),
windows AS (
    SELECT scope, min(lo) AS window_start, max(hi) AS window_end FROM grouped GROUP BY scope, g
),
attempts AS (
    SELECT scope, ts FROM acts WHERE operation LIKE '%/delete' AND operation <> 'Microsoft.Authorization/locks/delete'
)
SELECT w.scope, w.window_start, w.window_end, epoch(w.window_end) - epoch(w.window_start) AS duration_s,
       (SELECT count(*) FROM attempts a WHERE a.scope = w.scope AND a.ts >= w.window_start AND a.ts < w.window_end) AS deletes
FROM windows w
