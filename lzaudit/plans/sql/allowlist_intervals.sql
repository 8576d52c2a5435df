WITH edits AS (
    SELECT store_id, trim(ip) AS ip, ts, edit_id, action FROM firewall_edits
),
marked AS (
    SELECT *,
           last_value(CASE WHEN action IN ('add', 'remove') THEN action END IGNORE NULLS)
               OVER (PARTITION BY store_id, ip ORDER BY ts, edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM edits
),
changes AS (
    SELECT store_id, ip, ts, edit_id, action FROM marked
    WHERE (action = 'add' AND coalesce(before, 'remove') <> 'add')
       OR (action = 'remove' AND before = 'add')
),
paired AS (
    SELECT *, lead(ts) OVER (PARTITION BY store_id, ip ORDER BY ts, edit_id) AS next_ts FROM changes
)
SELECT store_id, ip, ts AS valid_from, next_ts AS valid_to
FROM paired
WHERE action = 'add' AND (next_ts IS NULL OR next_ts <> ts)
