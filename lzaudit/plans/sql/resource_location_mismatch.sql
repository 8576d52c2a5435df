WITH snap AS (SELECT DISTINCT ON (snapshot_date, resource_id) * FROM resource_snapshots)
SELECT s.snapshot_date, s.resource_id, s.deployment_id, s.kind, s.name, s.location, coalesce(d.location, 'Canada Central') AS expected_location
FROM snap s JOIN deployments d USING (deployment_id)
WHERE s.location IS DISTINCT FROM coalesce(d.location, 'Canada Central')
