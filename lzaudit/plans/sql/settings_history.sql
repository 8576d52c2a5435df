WITH snap AS (SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots),
days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS i FROM (SELECT DISTINCT snapshot_date FROM snap)),
s AS (
    SELECT snap.*, days.i, (kind, name, parent, list_sort(map_entries(settings)), list_sort(map_entries(links))) AS attrs
    FROM snap JOIN days USING (snapshot_date)
),
flagged AS (
    SELECT *, CASE WHEN lag(i) OVER w IS NULL OR i <> lag(i) OVER w + 1 OR attrs <> lag(attrs) OVER w THEN 1 ELSE 0 END AS starts
    FROM s WINDOW w AS (PARTITION BY resource_id ORDER BY snapshot_date)
),
versioned AS (
    SELECT *, sum(starts) OVER (PARTITION BY resource_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM flagged
),
runs AS (
    SELECT resource_id, version, arg_min(deployment_id, snapshot_date) AS deployment_id, arg_min(kind, snapshot_date) AS kind,
           arg_min(name, snapshot_date) AS name, arg_min(parent, snapshot_date) AS parent,
           arg_min(settings, snapshot_date) AS settings, arg_min(links, snapshot_date) AS links,
           min(snapshot_date) AS valid_from, max(i) AS last_i
    FROM versioned GROUP BY resource_id, version
)
SELECT r.resource_id, r.version::INTEGER AS version, r.deployment_id, r.kind, r.name, r.parent, r.settings, r.links, r.valid_from,
       d.snapshot_date AS valid_to
FROM runs r LEFT JOIN days d ON d.i = r.last_i + 1
