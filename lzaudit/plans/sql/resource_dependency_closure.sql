WITH RECURSIVE snap AS (SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots),
edges AS (
    SELECT DISTINCT s.snapshot_date, s.resource_id AS src, t.target AS dst
    FROM snap s, unnest(map_values(s.links)) t(target)
    WHERE EXISTS (SELECT 1 FROM snap x WHERE x.snapshot_date = s.snapshot_date AND x.resource_id = t.target)
),
walk(snapshot_date, src, dst, hops) AS (
    SELECT snapshot_date, src, dst, 1 FROM edges WHERE src <> dst
    UNION
    SELECT w.snapshot_date, w.src, e.dst, w.hops + 1
    FROM walk w JOIN edges e ON e.snapshot_date = w.snapshot_date AND e.src = w.dst
    WHERE e.dst <> w.src AND w.hops < 20
)
SELECT snapshot_date, src AS resource_id, dst AS depends_on, min(hops)::INTEGER AS hops FROM walk GROUP BY ALL
