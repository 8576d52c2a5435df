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
    SELECT *, lead(ts) OVER w AS next_ts, lead(activity_id) OVER w AS next_id FROM changes
    WINDOW w AS (PARTITION BY scope, lock_name ORDER BY ts, activity_id)
),
stays AS (
    SELECT scope, lock_type, ts AS lo, activity_id AS lo_id, next_ts AS hi, next_id AS hi_id,
           least(coalesce(next_ts, TIMESTAMP '2026-03-08'), TIMESTAMP '2026-03-08') AS stop
    FROM paired WHERE op = 'put'
),
instants AS (
    SELECT scope, lock_type, lo AS t FROM stays UNION SELECT scope, lock_type, stop FROM stays
),
steps AS (
    SELECT *, lead(t) OVER (PARTITION BY scope, lock_type ORDER BY t) AS u FROM instants
),
held AS (
    SELECT scope, lock_type, sum(epoch_us(u) - epoch_us(t)) / 1e6 AS s FROM steps p
    WHERE EXISTS (
        SELECT 1 FROM stays s
        WHERE s.scope = p.scope AND s.lock_type = p.lock_type AND s.lo <= p.t AND s.stop >= p.u
    )
    GROUP BY scope, lock_type
),
writes AS (
    SELECT scope, count(*) AS n, count(*) FILTER (WHERE status = 'Succeeded') AS ok FROM acts a
    WHERE operation LIKE '%/write' AND operation <> 'Microsoft.Authorization/locks/write' AND EXISTS (
        SELECT 1 FROM stays s
        WHERE s.scope = a.scope AND s.lock_type = 'ReadOnly' AND (s.lo, s.lo_id) < (a.ts, a.activity_id)
          AND (s.hi IS NULL OR (a.ts, a.activity_id) < (s.hi, s.hi_id))
    )
    GROUP BY scope
)
SELECT scope,
       coalesce((SELECT s FROM held h WHERE h.scope = a.scope AND lock_type = 'CanNotDelete'), 0)::DOUBLE AS cannotdelete_s,
       coalesce((SELECT s FROM held h WHERE h.scope = a.scope AND lock_type = 'ReadOnly'), 0)::DOUBLE AS readonly_s,
       coalesce((SELECT n FROM writes w WHERE w.scope = a.scope), 0) AS readonly_writes,
       coalesce((SELECT ok FROM writes w WHERE w.scope = a.scope), 0) AS readonly_writes_succeeded
FROM (SELECT DISTINCT scope FROM acts) a
