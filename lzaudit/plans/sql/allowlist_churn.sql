WITH edits AS (
    SELECT store_id, trim(ip) AS ip, ts, edit_id, action FROM firewall_edits
),
marked AS (
    SELECT *,
           last_value(CASE WHEN action IN ('add', 'remove') THEN action END IGNORE NULLS)
               OVER (PARTITION BY store_id, ip ORDER BY ts, edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM edits
)
SELECT store_id, CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE action = 'add' AND coalesce(before, 'remove') <> 'add') AS adds,
       count(*) FILTER (WHERE action = 'remove' AND coalesce(before, '') = 'add') AS removes,
       count(*) FILTER (WHERE NOT ((action = 'add' AND coalesce(before, '') <> 'add') OR (action = 'remove' AND coalesce(before, '') = 'add'))) AS noops,
       count(DISTINCT ip) AS addresses
FROM marked GROUP BY ALL
