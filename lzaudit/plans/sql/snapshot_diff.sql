WITH snap AS (SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots),
days AS (SELECT DISTINCT snapshot_date FROM snap),
pairs AS (SELECT lag(snapshot_date) OVER (ORDER BY snapshot_date) AS d0, snapshot_date AS d1 FROM days),
p AS (SELECT * FROM pairs WHERE d0 IS NOT NULL),
newer AS (SELECT p.d0, p.d1, s.* FROM p JOIN snap s ON s.snapshot_date = p.d1),
older AS (SELECT p.d0, p.d1, s.* FROM p JOIN snap s ON s.snapshot_date = p.d0),
cmp AS (
    SELECT coalesce(n.d0, o.d0) AS d0, coalesce(n.d1, o.d1) AS d1, coalesce(n.resource_id, o.resource_id) AS resource_id,
           coalesce(n.deployment_id, o.deployment_id) AS deployment_id,
           n.resource_id IS NOT NULL AS has_n, o.resource_id IS NOT NULL AS has_o,
           o.name AS o_name, o.parent AS o_parent, n.name AS n_name, n.parent AS n_parent,
           list_sort(map_entries(o.settings)) AS o_s, list_sort(map_entries(n.settings)) AS n_s,
           list_sort(map_entries(o.links)) AS o_l, list_sort(map_entries(n.links)) AS n_l
    FROM newer n FULL JOIN older o ON n.d1 = o.d1 AND n.resource_id = o.resource_id
)
SELECT d0, d1, resource_id, deployment_id, 'added' AS change, NULL AS old_value, NULL AS new_value FROM cmp WHERE has_n AND NOT has_o
UNION ALL
SELECT d0, d1, resource_id, deployment_id, 'removed', NULL, NULL FROM cmp WHERE has_o AND NOT has_n
UNION ALL
SELECT d0, d1, resource_id, deployment_id, 'renamed', o_name || '|' || o_parent, n_name || '|' || n_parent FROM cmp
WHERE has_n AND has_o AND (o_name <> n_name OR o_parent <> n_parent)
UNION ALL
SELECT d0, d1, resource_id, deployment_id, 'settings_changed', NULL, NULL FROM cmp WHERE has_n AND has_o AND o_s <> n_s
UNION ALL
SELECT d0, d1, resource_id, deployment_id, 'links_changed', NULL, NULL FROM cmp WHERE has_n AND has_o AND o_l <> n_l
