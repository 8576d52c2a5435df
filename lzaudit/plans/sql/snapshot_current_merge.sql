WITH snap AS (SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots),
last_day AS (SELECT max(snapshot_date) AS d FROM snap),
seen AS (
    SELECT *, (kind, name, parent, list_sort(map_entries(settings)), list_sort(map_entries(links))) AS attrs FROM snap
),
changes AS (
    SELECT *, CASE WHEN lag(attrs) OVER w IS NOT NULL AND lag(attrs) OVER w <> attrs THEN 1 ELSE 0 END AS changed
    FROM seen WINDOW w AS (PARTITION BY resource_id ORDER BY snapshot_date)
)
SELECT resource_id, arg_max(deployment_id, snapshot_date) AS deployment_id, arg_max(kind, snapshot_date) AS kind,
       arg_max(name, snapshot_date) AS name, arg_max(parent, snapshot_date) AS parent,
       arg_max(settings, snapshot_date) AS settings, arg_max(links, snapshot_date) AS links,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       max(snapshot_date) < (SELECT d FROM last_day) AS deleted, (1 + sum(changed))::INTEGER AS version
FROM changes GROUP BY resource_id
