WITH edits AS (
    SELECT store_id, trim(ip) AS ip, ts, edit_id, action FROM firewall_edits
    WHERE ts <= TIMESTAMP '2026-03-08 00:00:00' AND action IN ('add', 'remove')
),
last_edit AS (
    SELECT store_id, ip, arg_max(action, (ts, edit_id)) AS action FROM edits GROUP BY store_id, ip
),
effective_adds AS (
    SELECT store_id, ip, ts, edit_id,
           lag(action) OVER (PARTITION BY store_id, ip ORDER BY ts, edit_id) AS prev
    FROM edits
)
SELECT a.store_id, a.ip, max(a.ts) AS since
FROM effective_adds a JOIN last_edit l USING (store_id, ip)
WHERE l.action = 'add' AND a.prev IS DISTINCT FROM 'add'
  AND (SELECT count(*) FROM edits e WHERE e.store_id = a.store_id AND e.ip = a.ip AND (e.ts, e.edit_id) > (a.ts, a.edit_id) AND e.action = 'remove') = 0
  AND EXISTS (SELECT 1 FROM edits e WHERE e.store_id = a.store_id AND e.ip = a.ip AND e.edit_id = a.edit_id AND e.action = 'add')
GROUP BY a.store_id, a.ip
