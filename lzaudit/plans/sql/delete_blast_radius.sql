WITH RECURSIVE snap AS (SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots),
depends AS (
    SELECT DISTINCT s.snapshot_date, s.resource_id AS child, t.target AS parent
    FROM snap s, unnest(map_values(s.links)) t(target)
    WHERE EXISTS (SELECT 1 FROM snap x WHERE x.snapshot_date = s.snapshot_date AND x.resource_id = t.target)
    UNION
    SELECT c.snapshot_date, c.resource_id, p.resource_id
    FROM snap c JOIN snap p ON p.snapshot_date = c.snapshot_date AND p.deployment_id = c.deployment_id AND p.name = c.parent
    WHERE c.parent <> ''
),
walk(snapshot_date, root, dependent) AS (
    SELECT snapshot_date, parent, child FROM depends WHERE parent <> child
    UNION
    SELECT w.snapshot_date, w.root, d.child
    FROM walk w JOIN depends d ON d.snapshot_date = w.snapshot_date AND d.parent = w.dependent
    WHERE d.child <> w.root
)
SELECT w.snapshot_date, w.root AS resource_id,
       (SELECT count(DISTINCT d.child) FROM depends d WHERE d.snapshot_date = w.snapshot_date AND d.parent = w.root AND d.child <> w.root) AS direct,
       count(DISTINCT w.dependent) AS dependents
FROM walk w GROUP BY ALL
