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
, scopes AS (
    SELECT license_plate || '-' || coalesce(environment, 'dev') || '-networking' AS scope, count(*) AS deployments
    FROM deployments GROUP BY ALL
),
clipped AS (
    SELECT scope, greatest(valid_from, TIMESTAMP '2026-03-01 00:00:00') AS lo,
           least(coalesce(valid_to, TIMESTAMP '2026-03-08 00:00:00'), TIMESTAMP '2026-03-08 00:00:00') AS hi
    FROM intervals
),
points AS (
    SELECT scope, lo AS t FROM clipped WHERE lo < hi UNION SELECT scope, hi FROM clipped WHERE lo < hi
),
segments AS (
    SELECT scope, t AS lo, lead(t) OVER (PARTITION BY scope ORDER BY t) AS hi FROM points
),
covered AS (
    SELECT g.scope, sum(epoch_us(g.hi) - epoch_us(g.lo)) AS us FROM segments g
    WHERE g.hi IS NOT NULL AND EXISTS (SELECT 1 FROM clipped c WHERE c.scope = g.scope AND c.lo <= g.lo AND c.hi >= g.hi)
    GROUP BY g.scope
)
SELECT s.scope, s.deployments,
       coalesce((SELECT bool_or(i.valid_from <= TIMESTAMP '2026-03-08 00:00:00' AND (i.valid_to IS NULL OR i.valid_to > TIMESTAMP '2026-03-08 00:00:00'))
                 FROM intervals i WHERE i.scope = s.scope), false) AS locked_at_end,
       coalesce(c.us, 0) / (7 * 86400.0 * 1e6) AS locked_share,
       (SELECT count(DISTINCT lock_name) FROM intervals i WHERE i.scope = s.scope) AS locks
FROM scopes s LEFT JOIN covered c USING (scope)
